"""Conversion of Arrow batches to NumPy arrays, and distributed sums over those batches."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.session import default_setting

# Data that is scanned repeatedly is partitioned across all cores, within these per-task row limits.
MIN_TASK_ROWS, MAX_TASK_ROWS = 2**12, 2**19

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Arrays = dict[str, np.ndarray]


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one scalar, list or nested list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, to_arrow_lists(values.reshape(-1, *values.shape[2:]))
    )


def to_arrays(rows: pa.StructArray) -> Arrays:
    return {field.name: to_numpy(rows.field(field.name)) for field in rows.type}


def repartition_evenly(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Hash-partition rows by key. A partition count above the core count is rounded up to a multiple of it."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        math.ceil(row_count / MAX_TASK_ROWS),
        min(num_cores, math.ceil(row_count / MIN_TASK_ROWS)),
    )
    return df.repartition(
        (
            num_tasks
            if num_tasks <= num_cores
            else num_cores * math.ceil(num_tasks / num_cores)
        ),
        key,
    )


def serialize_blocks(df: DataFrame) -> DataFrame:
    """Serialize each batch to one binary `block`, so later scans avoid value-by-value conversion to Arrow."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_batches, "block binary")


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    """Deserialize each block from `serialize_blocks` into NumPy column arrays. Runs on executors."""
    for batch in batches:
        for block in batch["block"]:
            yield to_arrays(
                pa.ipc.open_stream(block.as_buffer())
                .read_next_batch()
                .to_struct_array()
            )


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the Arrow batch size, so serialized blocks reach Python a few at a time.

    Spark counts each block as one row. By default it copies dozens into one growing buffer while Python sits idle.
    """
    return default_setting(spark, BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def persist_blocks(df: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition by `key` and persist as serialized blocks. A lost partition is recomputed in the same order."""
    return serialize_blocks(
        repartition_evenly(df, "key", row_count).sortWithinPartitions("key")
    ).persist()


def sum_over_blocks(
    blocks_df: DataFrame, terms: Callable[[Arrays], Iterable[np.ndarray]]
) -> list[np.ndarray]:
    """Sum each vector that `terms` yields across all serialized blocks, so multiple fits can share one scan."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for block_terms in map(terms, unpacked(batches)):
            totals = list(map(np.add, totals, block_terms) if totals else block_terms)
        if totals:
            yield pa.record_batch({"number": range(len(totals)), "terms": totals})

    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("terms")))).alias(
        "total"
    )
    partial_sums_df = blocks_df.mapInArrow(
        sum_partition, "number bigint, terms array<double>"
    )
    with limit_arrow_batch_bytes(blocks_df.sparkSession):
        return list(
            partial_sums_df.groupBy("number")
            .agg(total)
            .toArrow()
            .sort_by("number")["total"]
            .to_numpy()
        )
