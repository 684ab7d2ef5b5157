"""Shared code for tree models: the training row limit and a node-table representation of fitted ensembles."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from letterlake.settings import SEED
from letterlake.sources.scratch import temporary_folder

# The maximum tree depth that Spark ML supports.
MAX_TREE_DEPTH = 30

# A node's id is its tree index times IDS_PER_TREE, plus its number within the tree (1 for the root).
IDS_PER_TREE = 2**32
NODE_COLUMNS = ("node", "feature", "threshold", "left", "right", "value", "cover")

# Process arrays in chunks of about this many cells to keep temporaries in the CPU cache.
CHUNK_CELLS = 2**16

# Filtering out rows that have reached a leaf costs more than a traversal step, so do it only once per this many steps.
STEPS_AT_ONCE = 4


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for `trees` trees, each grown until a split would leave a child with fewer than `min_leaf` rows.

    Model size grows with the training set: 400 trees take about 2 kB per training row in every scoring task, so
    `max_fit_rows` is the only limit on it. With more labelled rows than that, the trees are trained on a random sample
    of that size and still score every row. Set it to None to train on all rows.
    """

    trees: int = 400
    max_depth: int = MAX_TREE_DEPTH
    min_leaf: int = 5
    max_fit_rows: int | None = 10_000
    seed: int = SEED

    def fit_rows(self, num_rows: int) -> int:
        """Return how many of `num_rows` labelled rows are used for training."""
        return min(num_rows, self.max_fit_rows or num_rows)

    def leaves_per_tree(self, num_rows: int) -> int:
        """Return the maximum number of leaves per tree, given `num_rows` labelled rows."""
        return min(2**self.max_depth, self.fit_rows(num_rows) // self.min_leaf + 1)


def chunk_slices(num_items: int, cells_per_item: int) -> list[slice]:
    """Split `num_items` items of `cells_per_item` array cells each into slices of about CHUNK_CELLS cells."""
    chunk_size = max(1, CHUNK_CELLS // max(1, cells_per_item))
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(num_items, 1), chunk_size)
    ]


@dataclass(frozen=True)
class TreeScorer:
    """A tree ensemble stored as node arrays. A row's score is the sum of `value` over the leaves it reaches.

    A row goes `left` if its `feature` is at most the `threshold`. Leaves have a negative feature index. `cover` is the
    number of training rows that reached a node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    log_odds: bool

    @classmethod
    def of(cls, tables: Sequence[pa.Table], log_odds: bool) -> Self:
        """Build a scorer from tables of `NODE_COLUMNS`, in which nodes reference their children by id."""
        table = pa.concat_tables(tables, promote_options="permissive").sort_by("node")
        columns = {name: table[name].fill_null(-1).to_numpy() for name in NODE_COLUMNS}
        node_ids = columns.pop("node")
        children = {
            side: np.searchsorted(node_ids, columns[side]).astype(np.int32)
            for side in ("left", "right")
        }
        return cls(
            np.flatnonzero(node_ids % IDS_PER_TREE == 1),
            **columns | children,
            log_odds=log_odds,
        )

    def score(self, matrix: np.ndarray) -> np.ndarray:
        total = np.zeros(len(matrix))
        by_feature = matrix.T.ravel()
        is_internal = self.feature >= 0
        # From node n, a row moves to `next_node[2n + 1]` if it goes left, else to `next_node[2n]`. Leaves self-loop.
        node_indices = np.arange(len(is_internal))
        next_node = np.column_stack(
            [
                np.where(is_internal, child, node_indices)
                for child in (self.right, self.left)
            ]
        ).ravel()
        column_start = np.maximum(self.feature, 0) * np.int64(len(matrix))
        for roots in map(
            self.roots.__getitem__, chunk_slices(len(self.roots), 2 * len(matrix))
        ):
            nodes = roots.repeat(len(matrix))
            active = np.arange(len(roots) * len(matrix))
            current = nodes
            rows = np.tile(np.arange(len(matrix)), len(roots))
            while len(unfinished := np.flatnonzero(is_internal.take(current))):
                current = current.take(unfinished)
                rows = rows.take(unfinished)
                active = active.take(unfinished)
                for _ in range(STEPS_AT_ONCE):
                    goes_left = by_feature.take(
                        column_start.take(current) + rows
                    ) <= self.threshold.take(current)
                    current = next_node.take(current + current + goes_left)
                nodes[active] = current
            # Sum one tree at a time so that floating-point rounding does not depend on the batch size.
            total = sum(self.value[nodes].reshape(len(roots), len(matrix)), start=total)
        return total


def extract_spark_ml_nodes(
    spark: SparkSession, model: Model, value: Column, first_tree: int = 0
) -> pa.Table:
    """Save a Spark ML ensemble and read back its nodes. `value` may reference `treeID` and the saved node fields."""

    def node_id(id_column: str) -> Column:
        return (
            (F.col("treeID") + first_tree) * F.lit(IDS_PER_TREE) + F.col(id_column) + 1
        )

    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    columns = [
        node_id("id"),
        "split.featureIndex",
        threshold,
        node_id("leftChild"),
        node_id("rightChild"),
        value,
    ]
    with temporary_folder(spark) as folder:
        model.save(folder)
        nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        return nodes_df.select(*columns, "rawCount").toDF(*NODE_COLUMNS).toArrow()
