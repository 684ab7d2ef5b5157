"""Running totals, row numbers and ranks within groups of any size.

A standard window function sorts an entire group in one task. These operators instead split rows into range
partitions of roughly equal size, regardless of group boundaries. Each partition is summed independently,
and only partition totals are exchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterlake.functions.scalars import ColumnLike
from letterlake.sources.scratch import materialize

RANGE_PARTITION_COL = "_slice"


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Sort globally and add the partition ID `_slice`, which is non-decreasing in sort order.

    The result is materialized because Spark resamples the range boundaries on each execution.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(RANGE_PARTITION_COL, F.spark_partition_id())
    )


def _count_range_partitions(sorted_df: DataFrame) -> int:
    """Derive the partition count from the last row, reading only the last partition."""
    return max(
        (
            row[RANGE_PARTITION_COL] + 1
            for row in sorted_df.select(RANGE_PARTITION_COL).tail(1)
        ),
        default=0,
    )


def _compute_partition_offsets(df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """For groups spanning multiple partitions, return each partition's preceding sums and the group totals.

    Only the first and last group in a partition can cross its boundaries, so there are at most two rows per partition.
    """
    group_window = "PARTITION BY _group"
    preceding_window = f"{group_window} ORDER BY {RANGE_PARTITION_COL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        df.groupBy(RANGE_PARTITION_COL, "_group")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in sum_cols])
        .selectExpr(
            RANGE_PARTITION_COL,
            "_group",
            f"count(*) OVER ({group_window}) AS _slices",
            *[
                f"sum({name}) OVER ({preceding_window}) AS _before_{name}"
                for name in sum_cols
            ],
            *[f"sum({name}) OVER ({group_window}) AS _all_{name}" for name in sum_cols],
        )
        .filter("_slices > 1")
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each entry in `amounts`, add its running total as `<name>` and its group total as `<name>_total`.

    The sort key must be unique within a group, and amounts must not be null.
    """
    sum_cols = list(amounts)
    sorted_df = range_partition_and_sort(
        df.withColumns(dict(amounts)), [*by, *order_by]
    )
    keyed_df = sorted_df.withColumn(
        "_group", F.struct(*by) if by else F.col(RANGE_PARTITION_COL) >= 0
    )
    offsets_df = _compute_partition_offsets(keyed_df, sum_cols)
    if (num_partitions := _count_range_partitions(sorted_df)) > 1:
        # Assign one task per range partition. The window's hash partitioning would put several in the same task.
        keyed_df = keyed_df.repartitionById(num_partitions, RANGE_PARTITION_COL)
    else:
        # A single partition needs no offsets; limit(0) lets the optimizer eliminate the join.
        offsets_df = offsets_df.limit(0)

    partition_window = Window.partitionBy(RANGE_PARTITION_COL, "_group").orderBy(
        *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return keyed_df.join(
        F.broadcast(offsets_df), [RANGE_PARTITION_COL, "_group"], "left"
    ).select(
        *[column for column in df.columns if column not in amounts],
        *[
            (
                F.expr(f"coalesce(_before_{name}, 0)")
                + F.sum(name).over(running_window)
            ).alias(name)
            for name in sum_cols
        ],
        *[
            F.coalesce(f"_all_{name}", F.sum(name).over(total_window)).alias(
                f"{name}_total"
            )
            for name in sum_cols
        ],
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. The sort key must be unique within a group."""
    return with_running_totals(df, by, order_by, {output_col: F.lit(1)}).drop(
        f"{output_col}_total"
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows in ascending order, numbered from 1. Each task emits only its local top `n`."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_df.select(F.posexplode("entries.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_col)
    )


def average_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its ascending `average_rank` out of `ranked_rows`."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    return with_running_totals(
        counts_df, by, [value_col], {"_last": F.col("_ties")}
    ).select(
        *by,
        value_col,
        (F.col("_last") - (F.col("_ties") - 1) / 2).alias("average_rank"),
        F.col("_last_total").alias("ranked_rows"),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key by a unique sort key. Partial aggregation reduces hot keys pre-shuffle."""
    return df.groupBy(*keys).agg(
        *[F.min_by(column, order_by).alias(column) for column in columns]
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key by a unique sort key."""
    return df.groupBy(*keys).agg(
        *[F.max_by(column, order_by).alias(column) for column in columns]
    )
