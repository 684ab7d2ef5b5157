import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from letterlake.llm import jobs
from letterlake.llm.simhash.components import EDGES_SCHEMA, connected_components
from letterlake.llm.simhash.dedup import drop_near_duplicates, near_duplicate_groups
from letterlake.llm.simhash.trie import find_close_leaf_pairs, find_near_duplicate_edges
from letterlake.operators.bounded import create_small_frame
from tests.helpers import collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: np.ndarray, labels: np.ndarray, max_distance: int
) -> list[int]:
    adjacency = (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate sorted, distinct fingerprints that form a few dense and sparse clusters and one long chain."""
    rng = random.Random(seed)
    fingerprints = {2**num_bits - 1 for num_bits in range(65)}
    for num_variable_bits in (6, 10, 20, 64):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            for _ in range(300)
        }
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_exactly_once(budget):
    leaves = np.concatenate(
        [
            make_clustered_fingerprints(1),
            make_clustered_fingerprints(1)[:1],
            make_clustered_fingerprints(2),
        ]
    )
    trie_offsets = np.array(
        [
            0,
            len(make_clustered_fingerprints(1)),
            len(make_clustered_fingerprints(1)) + 1,
            len(leaves),
        ]
    )
    trie_ids = np.searchsorted(trie_offsets, np.arange(len(leaves)), "right")
    is_close = (np.bitwise_count(leaves[:, None] ^ leaves) <= budget) & (
        trie_ids[:, None] == trie_ids
    )
    actual_pairs = np.hstack(
        [
            np.array(pairs)
            for pairs in find_close_leaf_pairs(leaves, trie_offsets, budget)
        ]
    )
    assert sorted(actual_pairs.T.tolist()) == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize(("distance", "max_leaves"), [(2, 16_384), (2, 24), (3, 100)])
def test_splitting_oversized_subtries_preserves_connectivity(
    spark, many_slices, distance, max_leaves
):
    fingerprints = np.sort(make_clustered_fingerprints(3).view(np.int64))
    fingerprints_df = create_small_frame(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint bigint"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, max_leaves)
        ).collect()
    )
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == reference_connected_components(fingerprints, fingerprints, distance)


def test_connected_components_maps_chain_and_star_nodes_to_their_roots(
    spark, many_slices
):
    chain = random.Random(4).sample(range(400), 400)
    edges = [
        *[(max(pair), min(pair)) for pair in pairwise(chain)],
        *[(n, 1_000) for n in range(1_001, 3_000)],
    ]
    components_df = connected_components(
        create_small_frame(spark, [*edges, *edges[:9], (1_000, 999)], EDGES_SCHEMA)
    )
    assert collect_sorted(components_df) == [
        *[(n, 0) for n in range(1, 400)],
        *[(n, 999) for n in range(1_000, 3_000)],
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_brute_force_pairwise_comparison(
    spark, small_tables, tmp_path, odd
):
    near_duplicates = [f"{prose(1, 1_000)} ending {i}" for i in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "É",
        "é",
        *near_duplicates,
        prose(2, 20_000),
        *["the same copy"] * 700,
    ]
    edge_case_rows = [{"doc_id": 500 - i, "text": text} for i, text in enumerate(texts)]
    source_dir = (
        write_tables(tmp_path, documents=edge_case_rows + edge_case_rows[:3])
        if odd
        else small_tables
    )

    rows = read_rows(source_dir, "documents")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    roots = reference_connected_components(
        np.array(fingerprints, np.uint64), np.array(doc_ids), 2
    )
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        roots,
        map(Counter(roots).get, roots),
        strict=True,
    )
    assert collect_sorted(jobs.simhash_groups(spark, source_dir)) == sorted(expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    long_text = prose(1, 3_000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "same key, other text"),
    ]
    rows += [(None, "no key"), (None, "No  key"), (9, None), (8, "")]
    docs_df = with_conflicting_columns(
        create_small_frame(spark, rows, "doc_id bigint, text string"),
        "fingerprint",
        "repeat",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (7,),
        (7,),
        (8,),
    ]
    assert collect_sorted(
        near_duplicate_groups(docs_df).filter("doc_id IS NULL"), "component_id"
    ) == [(None,), (None,), (3,)]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
