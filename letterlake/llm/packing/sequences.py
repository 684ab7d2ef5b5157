"""Build training sequences from token ids: split long documents, pack the pieces and concatenate their ids."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.llm.columns import (
    ROW_STRUCT_COLUMN,
    nest_input_columns,
    named,
    unnest_input_columns,
)
from letterlake.llm.packing.layouts import SequenceLayout, plan_layouts
from letterlake.llm.tokens.bpe import ID_DTYPE, id_count
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.ordering import with_row_number
from letterlake.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048
SEPARATOR_ID = 0

SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    encoded_df: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    separator: int = SEPARATOR_ID,
    ids: str = "token_ids",
) -> DataFrame:
    """Append the separator to each document and return one row per piece, with `piece`, `start`, `length` and its ids.

    Only documents exceeding the capacity are split: the first piece takes the remainder and the rest are full. Null
    or empty ids produce just the separator. Duplicate rows are split independently, and input columns with the same
    name as an output column are replaced.
    """
    terminated_ids = F.concat(
        F.coalesce(named(ids), F.lit(b"")),
        F.lit(np.array(separator, ID_DTYPE).tobytes()),
    )
    nested_df = nest_input_columns(
        encoded_df.withColumn(ids, terminated_ids), total=id_count(ids)
    )
    last_piece_index = F.floor((F.col("total") - 1) / capacity)
    pieces = nested_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece_index.cast("int")))
    )

    end = F.col("total") - (last_piece_index - F.col("piece")) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    piece_ids = F.col(ROW_STRUCT_COLUMN)[ids].substr(
        start * ID_DTYPE.itemsize + 1, (end - start) * ID_DTYPE.itemsize
    )
    return unnest_input_columns(
        pieces,
        piece=F.col("piece"),
        start=start,
        length=end - start,
        **{ids: piece_ids}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    length: str = "length",
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Sequences are numbered and filled contiguously from 0.

    Only the length histogram is collected to the driver, where `plan_layouts` turns it into slots. The n-th piece
    of each length, sorted by `order`, takes the n-th slot for that length. Ranking is distributed across all tasks
    even when lengths are skewed. Pieces that tie on `order`, such as duplicate rows, take adjacent slots. Pieces
    whose length is null, below 1 or above the capacity cannot be packed and get nulls. Empty input gives empty
    output, and input columns with the same name as an output column are replaced.
    """
    piece_length = named(length).cast("bigint")
    valid_length = F.when(piece_length.between(1, capacity), piece_length)
    nested_df = materialize(
        nest_input_columns(
            pieces, length=valid_length, order=F.struct(*map(named, order))
        )
    )
    length_counts = dict(
        nested_df.dropna(subset="length").groupBy("length").count().collect()
    )

    # The capacity bounds this table: at most a few layouts per length, each with under sqrt(2 * capacity) lengths.
    slots = create_small_frame(
        pieces.sparkSession,
        _iter_slots(plan_layouts(length_counts, capacity)),
        SLOTS_SCHEMA,
    )
    ranked_df = with_row_number(nested_df, ["length"], ["order"], "rank")
    slot_index = F.col("rank") - 1 - F.col("first_rank")
    join_condition = (
        (ranked_df["length"] == slots["length"])
        & (slot_index >= 0)
        & (F.col("rank") <= F.col("end_rank"))
    )
    return unnest_input_columns(
        ranked_df.join(F.broadcast(slots), join_condition, "left"),
        sequence_id=F.col("first_sequence") + F.floor(slot_index / F.col("copies")),
        offset=F.col("first_offset") + slot_index % F.col("copies") * slots["length"],
    )


def assemble_sequences(packed_df: DataFrame, ids: str = "token_ids") -> DataFrame:
    """Return one row per sequence with its concatenated ids and its pieces' start `offsets`, for attention masks."""
    grouped = packed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    parts_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("offset", named(ids).alias("ids")))).alias(
            "parts"
        )
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return parts_df.select(
        "sequence_id",
        concatenated_ids.alias(ids),
        F.col("parts.offset").alias("offsets"),
    )


def _iter_slots(layouts: Sequence[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOTS_SCHEMA` row per layout and length, with its rank range and the position of its first piece."""
    assigned_counts, first_sequence = {}, 0
    for layout in layouts:
        offset = 0
        for length, copies in sorted(layout.pieces.items(), reverse=True):
            first_rank = assigned_counts.get(length, 0)
            assigned_counts[length] = first_rank + copies * layout.sequences
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += copies * length
        first_sequence += layout.sequences
