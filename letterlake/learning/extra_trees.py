"""Extremely randomised trees (Geurts et al., 2006), which Spark ML lacks, grown level by level using aggregations.

A placements table assigns every training row to one open (still splittable) node of each tree. One aggregation
computes the min and max of each node's candidate features, a second counts the classes to the left of a random
threshold in each range, and a join routes the rows to the child nodes.

The table is read three times per level, so it stores only the row key and the node's `slot`, a small integer that is
unique within the level. Spark joins and groups on these much faster than on the sparse node ids.

On small training sets, the cost is dominated by the number of trees. The trees are then distributed across tasks in
bundles, each with a copy of the rows, and no placements are stored. All random draws are derived from the node id, so
both strategies produce the same trees.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.functions.hashing import (
    array_bits,
    array_uniform,
    random_bits,
    uniform_draw,
)
from letterlake.functions.scalars import constant
from letterlake.learning.arrays import to_numpy
from letterlake.learning.training_data import TrainingData
from letterlake.learning.trees import IDS_PER_TREE, TreeParams, TreeScorer, chunk_slices
from letterlake.operators.joins import get_broadcast_threshold, estimate_size_bytes
from letterlake.operators.reshaping import union_all
from letterlake.session import run_concurrently
from letterlake.sources.scratch import materialize, temporary_folder

# Trees are grown in batches with at most this many open nodes per level, which bounds the broadcast size.
MAX_OPEN_NODES = 1_000_000
PLACEMENTS_PER_TASK = 2**19

# Trees with up to this many training rows are distributed across tasks in bundles.
MAX_BUNDLE_ROWS = 2**16
SPLITS_SCHEMA = "node bigint, rows bigint, positives bigint, left bigint, feature int, threshold double, n bigint, p bigint"

# Packs two counts into one sum: every row adds 1, and a positive row also adds this value.
POSITIVE_COUNT_UNIT = 2**32

# Within its tree, node n has the children 2n and 2n + 1.
LEFT_CHILD_EXPR = f"node + node % {IDS_PER_TREE}"

# Placements are short-lived, so dictionary encoding and column statistics would cost more than they save.
PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

SplitSearch = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ExtraTreesParams(TreeParams):
    """Extra-trees hyperparameters. Every tree is trained on all training rows, without bootstrapping.

    Each split tries one random threshold per candidate feature and picks the one with the lowest Gini impurity.
    `features` sets the number of candidates: 'sqrt' or 'log2' of the feature count, or a fraction of it, rounded up.
    """

    features: str | float = "sqrt"

    def draws(self, width: int) -> int:
        by_strategy = {"sqrt": math.sqrt(width), "log2": math.log2(width)}
        return max(
            1,
            math.ceil(
                by_strategy[self.features]
                if isinstance(self.features, str)
                else self.features * width
            ),
        )


def fit_extra_trees(
    data: TrainingData, requests: Sequence[tuple[int, ExtraTreesParams]]
) -> list[TreeScorer]:
    """Fit one model per (subset, params). Subsets with the same params and candidate count share Spark jobs."""
    groups = defaultdict(list)
    for subset, params in requests:
        groups[params, params.draws(len(data.layouts[subset].names))].append(subset)
    fitted = run_concurrently(
        data.spark,
        [partial(_fit_subsets, data, subsets, *key) for key, subsets in groups.items()],
    )
    scorers = {request: scorer for group in fitted for request, scorer in group.items()}
    return [scorers[request] for request in requests]


def _fit_subsets(
    data: TrainingData, subsets: Sequence[int], rule: ExtraTreesParams, draws: int
) -> dict[tuple[int, ExtraTreesParams], TreeScorer]:
    """Fit one model per subset. Tree ids for subset s start at s * rule.trees, so a node id identifies its subset."""
    samples = (
        data.sample(subset, rule.max_fit_rows).withColumn("subset", F.lit(subset))
        for subset in subsets
    )
    sample = materialize(
        union_all(samples).withColumn("key", F.xxhash64("subset", "key"))
    )
    use_bundles = (
        max(rule.fit_rows(data.row_count(subset)) for subset in subsets)
        <= MAX_BUNDLE_ROWS
    )
    splits = (_splits_by_bundle if use_bundles else _splits_by_level)(
        data, sample, subsets, rule, draws
    )
    subset_ids = splits["node"].to_numpy() // (rule.trees * IDS_PER_TREE)
    node_tables = {
        subset: _build_node_tables(splits.filter(subset_ids == subset), rule.trees)
        for subset in subsets
    }
    return {
        (subset, rule): TreeScorer.of(tables, log_odds=False)
        for subset, tables in node_tables.items()
    }


def _coprime_strides(width: int) -> list[int]:
    """Return the strides coprime to the feature count, which sample features without replacement from any start."""
    return [stride for stride in range(1, width + 1) if math.gcd(stride, width) == 1]


def _splits_by_bundle(
    data: TrainingData,
    sample: DataFrame,
    subsets: Sequence[int],
    rule: ExtraTreesParams,
    draws: int,
) -> pa.Table:
    """Compute all splits (`SPLITS_SCHEMA`) with one shuffle that replicates a subset's rows to each bundle of trees."""
    row_count = max(rule.fit_rows(data.row_count(subset)) for subset in subsets)
    num_bundles = min(rule.trees, rule.trees * row_count // PLACEMENTS_PER_TASK + 1)
    salt_names = ["start", "stride", *[f"threshold {i}" for i in range(draws)]]
    salts = np.array(
        data.spark.range(1)
        .select(*[random_bits(rule.seed, name) for name in salt_names])
        .first()
    )

    def grow_bundle(rows: pa.Table) -> pa.Table:
        subset_index, bundle = divmod(rows["task"][0].as_py(), num_bundles)
        roots = (
            subsets[subset_index] * rule.trees
            + np.arange(bundle, rule.trees, num_bundles)
        ) * IDS_PER_TREE + 1
        feature_matrix = to_numpy(rows["features"].combine_chunks()).T.copy()
        packed_counts = rows["tally"].to_numpy()
        return pa.concat_tables(
            level
            for chunk in chunk_slices(len(roots), len(rows))
            for level in _grow_bundle_levels(
                roots[chunk], feature_matrix, packed_counts, salts, rule
            )
        )

    first_task = f"int(array_position(array({', '.join(map(str, subsets))}), subset) - 1) * {num_bundles}"
    task_expr = (
        f"explode(sequence({first_task}, {first_task} + {num_bundles - 1})) AS task"
    )
    replicated = sample.selectExpr(
        "features", f"1 + label * {POSITIVE_COUNT_UNIT} AS tally", task_expr
    )
    return (
        replicated.repartitionById(num_bundles * len(subsets), "task")
        .groupBy("task")
        .applyInArrow(grow_bundle, SPLITS_SCHEMA)
        .toArrow()
    )


def _grow_bundle_levels(
    nodes: np.ndarray,
    feature_matrix: np.ndarray,
    packed_counts: np.ndarray,
    salts: np.ndarray,
    rule: ExtraTreesParams,
) -> Iterator[pa.Table]:
    """Yield the splits of each level, starting at the given roots. This is the NumPy version of `_make_split_search`.

    `row_ids` holds the row indices of all open nodes, stored contiguously per node.
    """
    num_features, num_rows = feature_matrix.shape
    strides = np.array(_coprime_strides(num_features))
    draw_ids = np.arange(len(salts) - 2)[:, None]
    sizes = np.full(len(nodes), num_rows)
    row_ids = np.tile(np.arange(num_rows), len(nodes))
    for _ in range(rule.max_depth):
        bits, offsets, packed = (
            array_bits(salts, nodes),
            sizes.cumsum() - sizes,
            packed_counts[row_ids],
        )
        features = (
            bits[0] % num_features + draw_ids * strides[bits[1] % len(strides)]
        ) % num_features
        values = feature_matrix.take(
            (features * num_rows).repeat(sizes, axis=1) + row_ids
        )
        low, high = (
            ufunc.reduceat(values, offsets, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        thresholds = low + array_uniform(bits[2:]) * (high - low)
        goes_left = values <= thresholds.repeat(sizes, axis=1)
        positives = np.add.reduceat(packed, offsets) // POSITIVE_COUNT_UNIT
        pos_left, n_left = np.divmod(
            np.add.reduceat(goes_left * packed, offsets, axis=1), POSITIVE_COUNT_UNIT
        )

        is_valid = np.minimum(n_left, sizes - n_left) >= rule.min_leaf
        purity = np.where(
            is_valid,
            pos_left * pos_left / n_left
            + (positives - pos_left) ** 2 / np.maximum(sizes - n_left, 1),
            -1,
        )
        best = np.where(purity == purity.max(axis=0), features, -1).argmax(
            axis=0
        ), np.arange(len(nodes))
        has_split, n_left, pos_left, left_ids = (
            is_valid[best],
            n_left[best],
            pos_left[best],
            nodes + nodes % IDS_PER_TREE,
        )
        split_cols = {
            "feature": features[best].astype(np.int32),
            "threshold": thresholds[best],
            "n": n_left,
            "p": pos_left,
        }
        split_cols = {
            name: pa.array(column, mask=~has_split)
            for name, column in split_cols.items()
        }
        yield pa.table(
            {
                "node": nodes,
                "rows": sizes,
                "positives": positives,
                "left": left_ids,
                **split_cols,
            }
        )

        child_sizes = np.array([n_left, sizes - n_left])
        child_positives = np.array([pos_left, positives - pos_left])
        is_open = (
            has_split
            & (child_sizes >= 2 * rule.min_leaf)
            & (child_positives > 0)
            & (child_positives < child_sizes)
        )
        if not is_open.any():
            return
        goes_left = goes_left[best[0].repeat(sizes), np.arange(len(row_ids))]
        open_mask = is_open.repeat(sizes, axis=1)
        row_ids = np.append(
            row_ids.compress(goes_left & open_mask[0]),
            row_ids.compress(~goes_left & open_mask[1]),
        )
        nodes = np.array([left_ids, left_ids + 1])[is_open]
        sizes = child_sizes[is_open]


def _splits_by_level(
    data: TrainingData,
    sample: DataFrame,
    subsets: Sequence[int],
    rule: ExtraTreesParams,
    draws: int,
) -> pa.Table:
    """Compute all splits (`SPLITS_SCHEMA`) with distributed aggregations, which scale to any number of rows."""
    # Placements get their features by joining to the sample. Broadcast it when it is small to avoid a shuffle.
    rows = sample.selectExpr(
        "key", "features", f"1 + label * {POSITIVE_COUNT_UNIT} AS tally"
    )
    rows = (
        F.broadcast(rows)
        if estimate_size_bytes(rows) <= get_broadcast_threshold(data.spark)
        else rows
    )

    counts = list(map(data.row_count, subsets))
    num_batches = min(
        rule.trees,
        math.ceil(
            rule.trees * sum(map(rule.leaves_per_tree, counts)) / 2 / MAX_OPEN_NODES
        ),
    )
    best_splits = _make_split_search(
        [len(layout.names) for layout in data.layouts], range(draws), rule
    )
    row_count = sum(map(rule.fit_rows, counts))
    batches = [
        _init_root_nodes(sample, subsets, row_count, range(i, rule.trees, num_batches))
        for i in range(num_batches)
    ]
    results = run_concurrently(
        data.spark,
        [
            partial(_grow_trees, *batch, rows, best_splits, rule.max_depth)
            for batch in batches
        ],
    )
    return pa.concat_tables(
        [level for levels in results for level in levels], promote_options="default"
    )


def _init_root_nodes(
    sample: DataFrame, subsets: Sequence[int], row_count: int, trees: range
) -> tuple[DataFrame, DataFrame]:
    """Return the root nodes of the given trees for each subset, and the placements assigning every row to them.

    Each partition holds whole trees, so a node's rows are aggregated within a single task.
    """
    slots = pa.array(
        [subset * trees.stop + tree for subset in subsets for tree in trees], pa.int32()
    )
    roots = sample.sparkSession.createDataFrame(pa.table({"slot": slots}))
    num_tasks = min(len(trees), len(trees) * row_count // PLACEMENTS_PER_TASK + 1)
    replicated = sample.selectExpr(
        "subset", "key", f"explode(sequence(0, {num_tasks - 1})) AS task"
    )
    task_trees = f"sequence({trees.start} + task * {trees.step}, {trees[-1]}, {num_tasks * trees.step})"
    placements = replicated.repartitionById(num_tasks, "task").selectExpr(
        "*", f"explode({task_trees}) AS tree"
    )
    return (
        roots.selectExpr("slot", f"slot * {IDS_PER_TREE} + 1 AS node"),
        placements.selectExpr(f"subset * {trees.stop} + tree AS slot", "key"),
    )


def _grow_trees(
    nodes: DataFrame,
    placements: DataFrame,
    rows: DataFrame,
    best_splits: SplitSearch,
    max_depth: int,
) -> list[pa.Table]:
    """Grow trees from the given nodes and row placements, returning one table of splits per level."""
    spark, levels = rows.sparkSession, []
    with temporary_folder(spark) as folder:
        while True:
            placed_rows = placements.join(rows, "key")
            levels.append(best_splits(nodes, placed_rows).toArrow())
            open_splits = levels[-1].filter(
                pc.field("left_open") | pc.field("right_open")
            )
            if len(levels) == max_depth or not len(open_splits):
                return levels
            open_splits = open_splits.select(
                ["slot", "left", "feature", "threshold", "left_open", "right_open"]
            )
            left_slots = pa.array(range(0, 2 * len(open_splits), 2), pa.int32())
            routing_df = spark.createDataFrame(
                open_splits.append_column("left_slot", left_slots)
            )
            (
                placed_rows.join(F.broadcast(routing_df), "slot")
                .where("if(features[feature] <= threshold, left_open, right_open)")
                .selectExpr(
                    "left_slot + int(features[feature] > threshold) AS slot", "key"
                )
                .write.options(**PLAIN_PARQUET_OPTIONS)
                .parquet(f"{folder}/{len(levels)}")
            )
            placements = spark.read.schema(placements.schema).parquet(
                f"{folder}/{len(levels)}"
            )
            nodes = routing_df.selectExpr(
                "stack(2, left_slot, left, left_slot + 1, left + 1) AS (slot, node)"
            )


def _make_split_search(
    feature_counts: Sequence[int], draws: range, rule: ExtraTreesParams
) -> SplitSearch:
    """Build a function that computes each node's counts, its best split (if any) and its left child's counts."""
    subset = F.expr(f"node DIV {rule.trees * IDS_PER_TREE}")
    width = constant(feature_counts, "array<int>")[subset]
    strides = constant(
        list(map(_coprime_strides, feature_counts)), "array<array<int>>"
    )[subset]
    sampling_cols = [
        width.alias("width"),
        F.pmod(random_bits(rule.seed, "start", "node"), width)
        .cast("int")
        .alias("start"),
        strides[
            F.pmod(random_bits(rule.seed, "stride", "node"), F.size(strides))
        ].alias("stride"),
    ]
    feature_exprs = [f"(start + {i} * stride) % width AS f{i}" for i in draws]
    value_exprs = [f"features[f{i}] AS x{i}" for i in draws]
    range_aggs = [
        F.expr(f"{agg}(x{i}) AS {agg}{i}") for i in draws for agg in ("min", "max")
    ]

    fractions = [uniform_draw(rule.seed, f"threshold {i}", "node") for i in draws]
    thresholds = [
        (F.col(f"min{i}") + fractions[i] * F.expr(f"max{i} - min{i}")).alias(f"t{i}")
        for i in draws
    ]
    left_count_aggs = [
        F.expr(f"sum(if(features[f{i}] <= t{i}, tally, 0)) AS left{i}") for i in draws
    ]
    count_exprs = [
        f"tally % {POSITIVE_COUNT_UNIT} AS rows",
        f"tally DIV {POSITIVE_COUNT_UNIT} AS positives",
    ]
    candidate_splits = ", ".join(
        f"struct(f{i} AS feature, t{i} AS threshold, left{i} % {POSITIVE_COUNT_UNIT} AS n, left{i} DIV {POSITIVE_COUNT_UNIT} AS p)"
        for i in draws
    )

    # Maximising this score minimises the weighted Gini impurity of the two children.
    purity = "cut.p * cut.p / cut.n + pow(positives - cut.p, 2) / (rows - cut.n)"
    valid_splits = f"filter(cuts, cut -> least(cut.n, rows - cut.n) >= {rule.min_leaf})"
    best_split_expr = f"inline(array(array_max(transform({valid_splits}, cut -> struct({purity}, cut))).cut))"
    child_open_exprs = [
        f"n >= {2 * rule.min_leaf} AND p NOT IN (0, n) AS left_open",
        f"rows - n >= {2 * rule.min_leaf} AND positives - p NOT IN (0, rows - n) AS right_open",
    ]

    def find_best_splits(nodes: DataFrame, placed_rows: DataFrame) -> DataFrame:
        candidates_df = F.broadcast(
            nodes.select("*", *sampling_cols).selectExpr("slot", "node", *feature_exprs)
        )
        ranges_df = (
            placed_rows.join(candidates_df, "slot")
            .selectExpr("slot", *value_exprs)
            .groupBy("slot")
            .agg(*range_aggs)
        )
        # Both joins below read all columns of this broadcast, so Spark reuses it and computes the ranges only once.
        thresholds_df = F.broadcast(
            ranges_df.join(candidates_df, "slot").select(
                "slot", *[f"f{i}" for i in draws], *thresholds
            )
        )
        return (
            placed_rows.join(thresholds_df, "slot")
            .groupBy("slot")
            .agg(F.sum("tally").alias("tally"), *left_count_aggs)
            .join(thresholds_df, "slot")
            .join(F.broadcast(nodes), "slot")
            .selectExpr(
                "slot", "node", *count_exprs, f"array({candidate_splits}) AS cuts"
            )
            .selectExpr("slot", "node", "rows", "positives", best_split_expr)
            .selectExpr("*", f"{LEFT_CHILD_EXPR} AS left", *child_open_exprs)
        )

    return find_best_splits


def _build_node_tables(splits: pa.Table, trees: int) -> list[pa.Table]:
    """Build node tables for the nodes that were searched for a split and for their unsearched leaf children."""

    def to_table(
        ids: np.ndarray, rows: np.ndarray, positives: np.ndarray, **split_cols: pa.Array
    ) -> pa.Table:
        return pa.table(
            {
                "node": ids,
                "cover": rows,
                "value": np.divide(positives, rows) / trees,
                **split_cols,
            }
        )

    split_cols = {name: splits[name] for name in ("feature", "threshold", "left")} | {
        "right": pc.add(splits["left"], 1)
    }
    parents = splits.drop_null().to_pandas()
    left = to_table(parents.left, parents.n, parents.p)
    right = to_table(
        parents.left + 1, parents.rows - parents.n, parents.positives - parents.p
    )
    leaves = [
        children.filter(pc.invert(pc.is_in(children["node"], splits["node"])))
        for children in (left, right)
    ]
    return [
        to_table(splits["node"], splits["rows"], splits["positives"], **split_cols),
        *leaves,
    ]
