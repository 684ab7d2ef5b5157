"""BPE merging using a segment tree over the byte positions of a pre-token.

Each leaf stores the rank of the pair starting at its position, encoded as `rank * width + position`, and each inner
node stores the minimum of its children. The root therefore identifies the leftmost lowest-rank pair. A merge updates
three leaves (the pair's left and right tokens and the preceding token), and each update propagates to the root.
"""

import math

import numpy as np
import pyarrow as pa

from letterlake.llm.batches import flatten_bytes
from letterlake.llm.tokens.vocabulary import NO_RANK, NO_TOKEN, Vocabulary, pair_key

# Vectorization is worth its overhead once this many pre-tokens have the same tree width.
MIN_VECTORIZED_TREES = 16

# Trees are processed in batches of about this many leaves so that they fit in the CPU cache.
BUNDLE_LEAVES = 2**16


def merge(pretokens: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the concatenated token ids along with the offsets of each pre-token."""
    data, offsets = flatten_bytes(pretokens)
    ids = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    ranks_by_key = None
    for depth in np.unique(depths[depths > 0]).tolist():
        bucket = np.flatnonzero(depths == depth)
        # Pad with one extra column so that every leaf position has a right neighbour.
        columns = np.arange(2**depth + 1)
        for batch in np.array_split(
            bucket, min(len(bucket), math.ceil(len(bucket) * 2**depth / BUNDLE_LEAVES))
        ):
            in_bounds = columns < lengths[batch, None]
            positions = (offsets[batch, None] + columns)[in_bounds]
            rows = np.full(in_bounds.shape, NO_TOKEN)
            rows[in_bounds] = ids[positions]
            if len(rows) >= MIN_VECTORIZED_TREES:
                _merge_vectorized(rows, _build_trees(rows, vocabulary), vocabulary)
            else:
                ranks_by_key = ranks_by_key or vocabulary.ranks_by_key()
                _merge_sequential(
                    rows,
                    _build_trees(rows, vocabulary),
                    ranks_by_key,
                    vocabulary.merged_ids,
                )
            ids[positions] = rows[in_bounds]
    has_token = ids != NO_TOKEN
    return ids[has_token], np.append(0, np.cumsum(has_token))[offsets]


def _build_trees(rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Build one segment tree per row. Node 1 is the root, and node n has children 2n and 2n + 1."""
    width = rows.shape[1] - 1
    trees = np.zeros((len(rows), 2 * width), np.int64)
    trees[:, width:] = vocabulary.ranks(rows[:, :-1], rows[:, 1:]) * width + np.arange(
        width
    )
    while width := width // 2:
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees


def _merge_sequential(
    rows: np.ndarray,
    trees: np.ndarray,
    ranks_by_key: dict[int, int],
    merged_ids: np.ndarray,
) -> None:
    """Merge each row in place, replacing the right token of each merged pair with `NO_TOKEN`."""
    width = rows.shape[1] - 1
    for row, nodes in zip(rows, trees, strict=True):
        ids, tree = memoryview(row), memoryview(nodes)
        next_pos = memoryview(np.arange(1, width + 2))
        prev_pos = memoryview(np.arange(-1, width).clip(0))
        while tree[1] < NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = int(merged_ids[rank]), NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (prev_pos[left], left, right):
                min_value = (
                    ranks_by_key.get(
                        pair_key(ids[position], ids[next_pos[position]]), NO_RANK
                    )
                    * width
                    + position
                )
                node = width + position
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node = node // 2


def _merge_vectorized(
    rows: np.ndarray, trees: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Merge all rows in place using flattened arrays. Each iteration applies the next merge of every active row."""
    width = rows.shape[1] - 1
    ids, nodes = rows.ravel(), trees.ravel()
    next_pos = np.arange(len(ids)) + 1
    prev_pos = np.arange(len(ids)) - 1
    prev_pos[:: width + 1] += 1
    active_rows = np.arange(len(rows))
    while len(active_rows := active_rows[trees[active_rows, 1] < NO_RANK * width]):
        row_offset = active_rows * (width + 1)
        tree_offset = active_rows * 2 * width
        rank, position = np.divmod(trees[active_rows, 1], width)
        left = row_offset + position
        right = next_pos[left]
        ids[left], ids[right] = vocabulary.merged_ids[rank], NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for changed in (prev_pos[left], left, right):
            position = changed - row_offset
            min_value = (
                vocabulary.ranks(ids[changed], ids[next_pos[changed]]) * width
                + position
            )
            for height in range(width.bit_length()):
                node = tree_offset + (width + position >> height)
                nodes[node] = min_value
                min_value = np.minimum(min_value, nodes[node ^ 1])
