"""Exact evaluation metrics for many sets of scores at once, for tuning and permutation jobs.

These jobs score every row dozens or hundreds of times, so each batch's scores are stored as one sorted run instead of
one row per score. A group's runs are split at shared boundaries, and a single shuffle co-locates each range's segments.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.learning.arrays import to_arrow_lists
from letterlake.operators.evaluation import DEFAULT_THRESHOLD, confusion_ratios
from letterlake.sources.scratch import materialize

RUN_ARRAY_COLUMNS = ("scores", "positives", "negatives")
RUN_SCHEMA = (
    "group int, scores array<double>, positives array<int>, negatives array<int>"
)
METRIC_TERMS_SCHEMA = "group bigint, vp bigint, vn bigint, fp bigint, fn bigint, pairs double, precisions double, squares double"

# Each range is sorted in memory. Boundaries are quantiles of every EDGE_STEP-th score and only affect load balancing.
SCORES_PER_RANGE = 2**19
RANGES_PER_TASK = 8
EDGE_STEP = 128


def build_sorted_run(
    group: int, scores: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """Build a `RUN_SCHEMA` row of ascending distinct scores and their class counts. `scores` must not be empty."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    counts = [
        np.bincount(inverse[labels == label], minlength=len(unique_scores)).astype(
            np.int32
        )
        for label in (1, 0)
    ]
    list_arrays = [to_arrow_lists(values[None]) for values in (unique_scores, *counts)]
    return pa.record_batch(
        [pa.array([group], pa.int32()), *list_arrays], ["group", *RUN_ARRAY_COLUMNS]
    )


def _pieces(runs: DataFrame, num_ranges: int) -> DataFrame:
    """Split runs into one segment per range, with class counts in `vp` and `fp`. Equal scores share a `range`."""
    samples = F.expr(
        f"explode(transform(sequence(0, size(scores) - 1, {EDGE_STEP}), i -> scores[i])) AS score"
    )
    quantiles = F.lit([i / num_ranges for i in range(1, num_ranges)])
    edges = (
        runs.select("group", samples)
        .groupBy("group")
        .agg(F.percentile_approx("score", quantiles, 20 * num_ranges))
    )
    edges = {group: np.array(group_edges) for group, group_edges in edges.collect()}

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, *arrays in zip(
                batch["group"].to_pylist(),
                *map(batch.column, RUN_ARRAY_COLUMNS),
                strict=True,
            ):
                scores, *counts = (array.values.to_numpy() for array in arrays)
                bounds = np.concatenate(
                    [[0], scores.searchsorted(edges[group]), [len(scores)]]
                )
                non_empty = np.flatnonzero(np.diff(bounds))
                columns = [
                    pa.ListArray.from_arrays(np.unique(bounds), values)
                    for values in (scores, *counts)
                ]
                totals = [
                    np.add.reduceat(values, bounds[non_empty], dtype=np.int64)
                    for values in counts
                ]
                groups = np.full(len(non_empty), group, np.int32)
                yield pa.record_batch(
                    [groups, *columns, non_empty, *totals],
                    ["group", *RUN_ARRAY_COLUMNS, "range", "vp", "fp"],
                )

    return runs.mapInArrow(
        split_runs, f"{RUN_SCHEMA}, range bigint, vp bigint, fp bigint"
    )


def _count_rows_above(segments: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """For each group and range, count the positive and negative rows in the group's higher ranges."""
    counts_above = {}
    running_totals = defaultdict(lambda: (0, 0))
    for group, range_id, vp, fp in sorted(
        segments.groupBy("group", "range").sum("vp", "fp").collect(), reverse=True
    ):
        counts_above[group, range_id] = running_totals[group]
        running_totals[group] = (
            running_totals[group][0] + vp,
            running_totals[group][1] + fp,
        )
    return counts_above


def _range_metric_terms(
    segments: pa.Table, counts_above: tuple[int, int]
) -> dict[str, float]:
    """Compute one range's contribution to each of its group's terms in `METRIC_TERMS_SCHEMA`."""
    scores, *counts = (
        segments[name].combine_chunks().flatten().to_numpy()
        for name in RUN_ARRAY_COLUMNS
    )
    order = np.argsort(-scores)
    tie_starts = np.flatnonzero(np.diff(scores[order], prepend=np.inf))
    positives, negatives = (
        np.add.reduceat(values[order], tie_starts, dtype=np.int64) for values in counts
    )
    scores = scores[order[tie_starts]]
    vp = counts_above[0] + positives.cumsum()
    fp = counts_above[1] + negatives.cumsum()
    predicted_pos = scores >= DEFAULT_THRESHOLD
    return {
        "vp": positives[predicted_pos].sum(),
        "vn": negatives[~predicted_pos].sum(),
        "fp": negatives[predicted_pos].sum(),
        "fn": positives[~predicted_pos].sum(),
        # Each negative forms a concordant pair with every higher-scoring positive; ties count as half a pair.
        "pairs": (negatives * (vp - positives / 2)).sum(),
        "precisions": (positives * (vp / (vp + fp))).sum(),
        "squares": (positives * (1 - scores) ** 2 + negatives * scores**2).sum(),
    }


def compute_run_metrics(runs: DataFrame) -> DataFrame:
    """Compute the `evaluation.measure` columns per `group` from any number of `build_sorted_run` rows."""
    runs = materialize(runs)
    group_sizes = [
        size for _, size in runs.groupBy("group").agg(F.sum(F.size("scores"))).collect()
    ]
    num_ranges = math.ceil(max(group_sizes, default=0) / SCORES_PER_RANGE)
    segments = (
        _pieces(runs, num_ranges)
        if num_ranges > 1
        else runs.withColumn("range", F.lit(0))
    )
    counts_above = _count_rows_above(segments) if num_ranges > 1 else {}

    def compute_terms(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        range_id = table["range"][0].as_py()
        return pa.Table.from_pylist(
            [
                {
                    "group": group,
                    **_range_metric_terms(
                        table, counts_above.get((group, range_id), (0, 0))
                    ),
                }
            ]
        )

    full_ranges = sum(group_sizes) // SCORES_PER_RANGE + 1
    cores = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(full_ranges, cores), full_ranges // RANGES_PER_TASK)
    positives = F.expr("vp + fn")
    negatives = F.expr("vn + fp")
    ratios = confusion_ratios()
    return (
        segments.select("group", "range", *RUN_ARRAY_COLUMNS)
        .repartition(num_partitions, "group", "range")
        .groupBy("group", "range")
        .applyInArrow(compute_terms, METRIC_TERMS_SCHEMA)
        .groupBy("group")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("vp", "vn", "fp", "fn", "pairs", "precisions", "squares")
            ]
        )
        .withColumns(ratios)
        .withColumn(
            "roc_auc", F.try_divide("pairs", positives.cast("double") * negatives)
        )
        .withColumn("pr_auc", F.try_divide("precisions", positives))
        .withColumn("brier", F.col("squares") / (positives + negatives))
        .drop("pairs", "precisions", "squares")
    )
