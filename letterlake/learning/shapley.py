"""Exact Shapley values for tree ensembles, using the polynomial form of Yu et al. (2022), "Linear TreeShap".

Assume each feature is known with probability t. At a split on a known feature, the row follows its own branch;
otherwise both branches are weighted by their training cover. A feature's Shapley value is the integral over t of its
marginal contribution. The integrand is a polynomial of degree less than the tree depth, so Gauss-Legendre quadrature
is exact with only a few points.

A leaf's contribution depends only on the row's split decisions along the path to that leaf. Shallow trees have few
decision patterns, so the integrals are precomputed per pattern and stored in lookup tables.
"""

from collections import defaultdict

import numpy as np

from letterlake.learning.trees import TreeScorer, chunk_slices

# Lookup tables are serialised with each task. Ensembles that could exceed this many cells are integrated per row.
MAX_TABLE_CELLS = 2**22


class TreeExplainer:
    """Computes Shapley values from row-independent statistics precomputed for each node's incoming branch."""

    def __init__(self, scorer: TreeScorer):
        self.scorer = scorer
        num_nodes = len(scorer.left)
        self.parent = np.arange(num_nodes)
        # The nearest ancestor branch that splits on the same feature, or else the root, which adds no constraint.
        self.earlier = np.arange(num_nodes)
        # The fraction of training rows that satisfy every split on this branch's feature along the path so far.
        self.fit_share = np.ones(num_nodes)
        self.levels = []

        nodes, reach_prob = scorer.roots, np.ones(num_nodes)
        while len(internal_nodes := nodes[scorer.feature[nodes] >= 0]):
            nodes, parents = np.append(
                scorer.left[internal_nodes], scorer.right[internal_nodes]
            ), np.tile(internal_nodes, 2)
            ancestors = parents
            for _ in self.levels:
                same_feature = (
                    scorer.feature[self.parent[ancestors]] == scorer.feature[parents]
                )
                ancestors = np.where(same_feature, ancestors, self.parent[ancestors])
            cover_ratio = scorer.cover[nodes] / scorer.cover[parents]
            self.parent[nodes], self.earlier[nodes] = parents, ancestors
            self.fit_share[nodes], reach_prob[nodes] = (
                self.fit_share[ancestors] * cover_ratio,
                reach_prob[parents] * cover_ratio,
            )
            self.levels.append(nodes)

        is_leaf = scorer.feature < 0
        self.expected_score = float(scorer.value[is_leaf] @ reach_prob[is_leaf])
        points, weights = np.polynomial.legendre.leggauss(
            max(1, (len(self.levels) + 1) // 2)
        )
        self.quadrature = list(zip((points + 1) / 2, weights / 2, strict=True))
        num_cells = sum(
            int(is_leaf[nodes].sum()) * depth * 2**depth
            for depth, nodes in enumerate(self.levels, start=1)
        )
        self.tables = self._tabulate() if num_cells <= MAX_TABLE_CELLS else None

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Return Shapley values per row and feature. A row's values sum to its score minus `expected_score`."""
        if self.tables is not None:
            return self._look_up(matrix)
        return np.vstack(
            [
                self._explain(matrix[chunk])
                for chunk in chunk_slices(len(matrix), len(self.parent))
            ]
        )

    def _tabulate(self) -> dict[int, dict[int, np.ndarray]]:
        """Build a lookup table per node and feature with the contribution of its child leaves for each decision pattern.

        Bit 0 of a pattern is set if the row goes right at the node, bit 1 if it goes right at its parent, and so on.
        """
        scorer, tables = self.scorer, defaultdict(dict)
        points, weights = np.array(self.quadrature).T
        for leaf in np.setdiff1d(np.flatnonzero(scorer.feature < 0), scorer.roots):
            path = [leaf]
            while self.parent[path[-1]] != path[-1]:
                path.append(self.parent[path[-1]])
            branches = np.array(path[:-1])
            splits = np.array(path[1:])
            goes_right = (
                np.arange(2 ** len(splits)) >> np.arange(len(splits))[:, None] & 1
            )
            off_path = goes_right != (scorer.right[splits] == branches)[:, None]
            features, last_splits = np.unique(scorer.feature[splits], return_index=True)
            satisfied = ~((features[:, None] == scorer.feature[splits]) @ off_path)
            fraction = self.fit_share[branches[last_splits], None]
            factor = fraction + (satisfied - fraction) * points[:, None, None]
            integrals = np.tensordot(
                weights, factor.prod(axis=1, keepdims=True) / factor, 1
            )
            table = tables[int(splits[0])]
            for feature, contribution in zip(
                features.tolist(),
                scorer.value[leaf] * (satisfied - fraction) * integrals,
                strict=True,
            ):
                table[feature] = table.get(feature, 0.0) + contribution
        return dict(tables)

    def _look_up(self, matrix: np.ndarray) -> np.ndarray:
        scorer = self.scorer
        by_feature = np.ascontiguousarray(matrix.T)
        totals = np.zeros(by_feature.shape)
        stack = [(root, 0) for root in scorer.roots]
        while stack:
            node, parent_pattern = stack.pop()
            if scorer.feature[node] >= 0:
                pattern = (
                    parent_pattern
                    + parent_pattern
                    + (by_feature[scorer.feature[node]] > scorer.threshold[node])
                )
                for feature, table in self.tables.get(node, {}).items():
                    totals[feature] += table.take(pattern)
                stack += [(scorer.left[node], pattern), (scorer.right[node], pattern)]
        return totals.T

    def _explain(self, matrix: np.ndarray) -> np.ndarray:
        scorer, (num_rows, num_features) = self.scorer, matrix.shape
        split_feature = scorer.feature[self.parent]
        # Per branch and row: whether the row satisfies every split on the branch's feature along the path so far.
        satisfied = np.ones((len(self.parent), num_rows), bool)
        for nodes in self.levels:
            parents = self.parent[nodes]
            goes_right = (
                matrix.T[split_feature[nodes]] > scorer.threshold[parents, None]
            )
            satisfied[nodes] = satisfied[self.earlier[nodes]] & (
                goes_right == (nodes == scorer.right[parents])[:, None]
            )

        delta = satisfied - self.fit_share[:, None]
        branch_contributions = np.zeros(satisfied.shape)
        for t, weight in self.quadrature:
            # Top-down pass: the probability that the row reaches each node. The last split on a feature supersedes
            # its earlier splits.
            factor = self.fit_share[:, None] + delta * t
            reach_prob = np.ones(satisfied.shape)
            for nodes in self.levels:
                reach_prob[nodes] = (
                    reach_prob[self.parent[nodes]]
                    * factor[nodes]
                    / factor[self.earlier[nodes]]
                )
            # Bottom-up pass: the expected score contributed by the leaves of each node's subtree.
            subtree_score = reach_prob * scorer.value[:, None]
            for left, right in (np.split(nodes, 2) for nodes in reversed(self.levels)):
                subtree_score[self.parent[left]] = (
                    subtree_score[left] + subtree_score[right]
                )
            effect = delta / factor
            branch_contributions += (
                weight * subtree_score * (effect - effect[self.earlier])
            )

        flat_indices = split_feature[:, None] + num_features * np.arange(num_rows)
        return np.bincount(
            flat_indices.ravel(), branch_contributions.ravel(), num_rows * num_features
        ).reshape(num_rows, num_features)
