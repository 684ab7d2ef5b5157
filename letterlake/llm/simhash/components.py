"""Connected components over 64-bit node ids, using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.llm.batches import rebatch_by_key
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Task-local union-find. It outputs fewer edges than it has nodes, regardless of how many edges are added."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.codes = np.unique(nodes, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left, right = self.codes[left], self.codes[right]
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the minimum node in its component."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.nodes)))
        return pa.record_batch(
            {"node": self.nodes[non_roots], "parent": self.nodes[self.roots[non_roots]]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        union_find = UnionFind(np.concatenate([edges["node"], edges["parent"]]))
        union_find.link(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield union_find.stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a `node` to a smaller `parent` to one edge per non-root node, to its component's minimum.

    Each iteration redirects every edge to its parent's minimum parent, then unions the parents of each node. This
    halves path lengths. Edges into the root of a very large component are salted to avoid skewing a single task.
    """
    while True:
        edges = materialize(edges)
        endpoints = edges.unionByName(
            edges.select(F.col("parent").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("above"),
            F.count("parent").alias("parents"),
            F.count("*").alias("links"),
        )
        internal_nodes = materialize(
            node_stats.filter("parents > 0 AND links > 1").selectExpr(
                "node AS parent", "above", "links"
            )
        )
        if internal_nodes.isEmpty():
            return edges
        redirected_edges = salted_lookup_join(
            edges, internal_nodes, ["parent"], "links"
        ).selectExpr("node", "coalesce(above, parent) AS parent")
        edges = (
            redirected_edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
