"""Hamming-distance self-join of 64-bit fingerprints, implemented by traversing pairs of binary trie nodes.

By the pigeonhole principle, two fingerprints within distance d match on at least one of any d + 1 disjoint bit
blocks. Each block gets its own trie with that block as the prefix. Prefixes must match exactly, so that part of the
traversal is a shuffle on the block's value. The subtries below are independent and are traversed within tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.batches import rebatch_by_key
from letterlake.llm.simhash.components import EDGES_SCHEMA, UnionFind
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources.scratch import materialize

BITS = 64
MAX_SUBTRIE_LEAVES = 16_384

# The traversal is depth-first over batches of at most this many node pairs, which bounds memory usage.
PAIRS_PER_STEP = 16_384


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within `max_distance`.

    Each task reduces its matching pairs to a spanning forest, so the edge count scales with the number of
    fingerprints rather than the number of pairs.
    """
    if not 0 <= max_distance < max_leaves.bit_length():
        raise ValueError(
            f"max_distance must be between 0 and {max_leaves.bit_length() - 1}"
        )
    leaves = _bounded_subtries(
        fingerprints.select("fingerprint"), max_distance + 1, max_leaves
    )
    partitioned = leaves.repartition("subtrie").sortWithinPartitions("subtrie")
    return partitioned.mapInArrow(
        partial(_link_subtries, max_distance=max_distance), EDGES_SCHEMA
    )


def _bounded_subtries(
    fingerprints: DataFrame, num_blocks: int, max_leaves: int
) -> DataFrame:
    """Return one row for each fingerprint and each `subtrie` it belongs to.

    A subtrie larger than `max_leaves` is split by applying the pigeonhole principle again to the bits that vary
    within it. Every split fixes more bits, so the loop terminates, and no matching pair is lost.
    """

    def assign_subtries(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", F.explode(masks).alias("mask"))
        return masked.selectExpr(
            "fingerprint", "xxhash64(mask, fingerprint & mask) AS subtrie"
        )

    leaves = assign_subtries(
        fingerprints,
        F.array(*[F.lit(mask).cast("bigint") for mask in _top_level_masks(num_blocks)]),
    )
    finished = leaves.limit(0)
    while True:
        subtrie_stats = leaves.groupBy("subtrie").agg(
            F.count("*").alias("leaves"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        masks = _refined_masks(F.col("varying"), num_blocks).alias("masks")
        oversized = materialize(
            subtrie_stats.filter(F.col("leaves") > max_leaves).select(
                "subtrie", "leaves", masks
            )
        )
        if oversized.isEmpty():
            return finished.unionByName(leaves)
        joined = materialize(
            salted_lookup_join(leaves, oversized, ["subtrie"], "leaves")
        )
        finished = finished.unionByName(
            joined.filter("masks IS NULL").select(*leaves.columns)
        )
        leaves = materialize(assign_subtries(joined, F.col("masks")).distinct())


def _top_level_masks(num_blocks: int) -> list[int]:
    """Return one bitmask per block, assigning all bits round-robin."""
    bits = np.left_shift(np.int64(1), np.arange(BITS))
    return [
        int(np.bitwise_or.reduce(bits[block::num_blocks]))
        for block in range(num_blocks)
    ]


def _refined_masks(varying: Column, num_blocks: int) -> Column:
    """Return one bitmask per block, made of all constant bits plus a round-robin share of the varying bits."""
    all_bits = F.expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(all_bits, lambda bit: varying.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % num_blocks == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(varying), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _link_subtries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "subtrie"):
        subtries = batch["subtrie"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = fingerprints[
            np.lexsort((fingerprints.view(np.uint64), subtries))
        ]
        offsets = np.append(np.unique(subtries, return_index=True)[1], len(batch))
        union_find = UnionFind(fingerprints)
        for left, right in find_close_leaf_pairs(
            fingerprints.view(np.uint64), offsets, max_distance
        ):
            union_find.link(left, right)
        yield union_find.stars()


def find_close_leaf_pairs(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all leaf pairs in the same trie that differ in at most `max_distance` bits, once per pair.

    Each trie is the sorted, distinct values between two consecutive offsets, so a node is a range of leaves and
    its children split at the first leaf with the next bit set. The traversal starts by pairing each root with
    itself, adds 1 to the distance whenever the two nodes take different branches, and prunes pairs over the limit.
    """
    cumulative_ones = np.zeros((BITS, len(leaves) + 1), np.int32)
    for bit in range(BITS):
        np.cumsum(leaves >> bit & 1, out=cumulative_ones[bit, 1:], dtype=np.int32)

    def split_node(
        low: np.ndarray, high: np.ndarray, bit: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = high - (cumulative_ones[bit, high] - cumulative_ones[bit, low])
        return [(low, middle), (middle, high)]

    roots = (offsets[:-1], offsets[1:])
    stack = [
        (BITS - 1, np.array([*roots, *roots, np.zeros(len(offsets) - 1)], np.int32))
    ]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue

        # Once both nodes hold a single leaf there is no more branching, so compute the Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1) | (
            bit < 0
        )
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        left_low, left_high, right_low, right_high, distances = pairs[:, ~is_leaf_pair]
        child_pairs = np.hstack(
            [
                np.array(
                    [
                        *left_child,
                        *right_child,
                        distances + (left_branch != right_branch),
                    ]
                )
                for left_branch, left_child in enumerate(
                    split_node(left_low, left_high, bit)
                )
                for right_branch, right_child in enumerate(
                    split_node(right_low, right_high, bit)
                )
            ]
        )
        both_exist = (child_pairs[0] < child_pairs[1]) & (
            child_pairs[2] < child_pairs[3]
        )
        stack.append(
            (
                bit - 1,
                child_pairs[
                    :,
                    both_exist
                    & (child_pairs[0] <= child_pairs[2])
                    & (child_pairs[4] <= max_distance),
                ],
            )
        )
