"""Helpers for running vectorised kernels on a text or binary column in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kernels need scratch memory proportional to their input, so this size (or the longest value) bounds task memory.
SLICE_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, spark: SparkSession | None = None
) -> Callable[..., Column]:
    """Create a UDF that calls `kernel` on slices of about `SLICE_BYTES` of its first argument, which must be non-null.

    The JVM and the Python worker each hold a full Arrow batch and its result, so batches get the same size limit. Spark
    reads that setting at execution time, so it stays set on `spark` (the active session by default). A value already
    configured on the session is not overwritten.
    """
    conf = (spark or SparkSession.active()).conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)

    def apply_in_slices(values: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        # As in Spark's batching, the value that crosses the size limit is the last one in its slice.
        lengths = pc.binary_length(values).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
        return pa.concat_arrays(
            [
                kernel(*[array[start:end] for array in (values, *other_arrays)])
                for start, end in pairwise(bounds)
            ]
        )

    # Kernels are deterministic, but this flag stops the optimiser from duplicating the call wherever its result is used.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive offsets, given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def concat_binary_runs(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive boundaries into one binary value."""
    data, offsets = flatten_bytes(values)
    return to_binary_array(data, offsets[boundaries])


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts in order, dictionary-encoded so that each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on whitespace. `codes` are indices into `distinct`, and `owners` are indices into `texts`."""
        # Arrow decodes one character too many after trailing whitespace, so append a valid sentinel after the last text.
        word_lists = pc.utf8_split_whitespace(
            pa.concat_arrays([texts, pa.array(["."], texts.type)])
        )[:-1]
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices[non_empty],
        )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
