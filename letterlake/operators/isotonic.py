"""Exact per-group isotonic regression of a binary label on a score."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterlake.operators.evaluation import class_counts
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import RANGE_PARTITION_COL
from letterlake.sources.scratch import materialize

LOOKUP_BUCKETS = 1024


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent score ranges until the positive rate is strictly increasing."""
    steps = steps.sort_by("low")
    first_rows = np.arange(steps.num_rows)
    high, positives, negatives = (
        steps[name].to_numpy() for name in ("high", "positives", "negatives")
    )
    while True:
        block_starts = np.flatnonzero(
            np.diff(positives / (positives + negatives), prepend=-1.0) > 0
        )
        if len(block_starts) == len(first_rows):
            break
        first_rows, high = first_rows[block_starts], np.maximum.reduceat(
            high, block_starts
        )
        positives = np.add.reduceat(positives, block_starts)
        negatives = np.add.reduceat(negatives, block_starts)
    merged = {"high": high, "positives": positives, "negatives": negatives}
    return pa.table(
        {
            name: merged.get(name, steps[name].take(first_rows))
            for name in steps.column_names
        }
    )


def fit_isotonic(
    scores_df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Fit a step function per group, where each step maps scores from `low` to `high` to `value`.

    Pooling is order-independent, so each range partition is pooled in its own task first. The final merge
    per group is small: n rows with binary labels produce at most about n^(2/3) steps.
    """
    counts_df = (
        scores_df.groupBy(*by, F.col(score_col).alias("low"))
        .agg(*class_counts(label_col))
        .repartitionByRange(*by, "low")
        .withColumns(
            {"high": F.col("low"), RANGE_PARTITION_COL: F.spark_partition_id()}
        )
    )
    partial_steps = counts_df.groupBy(*by, RANGE_PARTITION_COL).applyInArrow(
        _pool_adjacent_violators, counts_df.schema
    )
    steps = partial_steps.groupBy(*by).applyInArrow(
        _pool_adjacent_violators, counts_df.schema
    )
    return materialize(
        steps.selectExpr(
            *by, "low", "high", "positives / (positives + negatives) AS value"
        )
    )


def _with_bucket_index(
    df: DataFrame, value_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add the bucket index (the number of bounds at or below the value), using binary search in the JVM."""
    if not bounds:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=value_col, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def apply_isotonic(
    scores_df: DataFrame,
    steps: DataFrame,
    by: Sequence[str],
    score_col: str,
    output_col: str,
) -> DataFrame:
    """Add the calibrated score: constant within a step and outside the fitted range, linear between steps.

    Groups without fitted steps get null. The range lookup is implemented as an equi-join on score buckets,
    each containing only a few steps.
    """
    window = Window.partitionBy(*by).orderBy("low")
    segments_df = steps.withColumns(
        {
            "_from": F.when(F.row_number().over(window) > 1, F.col("low")).otherwise(
                -math.inf
            ),
            "_until": F.lead("low", default=math.inf).over(window),
            "_next": F.coalesce(F.lead("value").over(window), "value"),
        }
    ).select(
        *by,
        "_from",
        "_until",
        "_next",
        F.col("high").alias("_high"),
        F.col("value").alias("_value")
    )

    bounds = sorted(
        set(
            steps.approxQuantile(
                "low",
                [i / LOOKUP_BUCKETS for i in range(LOOKUP_BUCKETS)],
                1 / LOOKUP_BUCKETS,
            )
        )
    )
    ranges_df = _with_bucket_index(
        _with_bucket_index(segments_df, "_from", bounds, "_first"),
        "_until",
        bounds,
        "_last",
    )
    buckets_df = (
        ranges_df.withColumn("_cell", F.explode(F.sequence("_first", "_last")))
        .groupBy(*by, "_cell")
        .agg(
            F.collect_list(
                F.struct("_from", "_until", "_high", "_value", "_next")
            ).alias("_pieces")
        )
    )

    x, segment = F.col(score_col), F.col("_piece")
    matched_df = skew_aware_join(
        _with_bucket_index(scores_df, score_col, bounds, "_cell"),
        buckets_df,
        [*by, "_cell"],
    ).withColumn(
        "_piece",
        F.get(
            F.filter("_pieces", lambda seg: (seg["_from"] <= x) & (x < seg["_until"])),
            0,
        ),
    )
    fraction = F.greatest(x - segment["_high"], F.lit(0.0)) / (
        segment["_until"] - segment["_high"]
    )
    return matched_df.select(
        *scores_df.columns,
        (segment["_value"] + (segment["_next"] - segment["_value"]) * fraction).alias(
            output_col
        )
    )
