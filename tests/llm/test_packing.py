import math
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from letterlake.llm import jobs
from letterlake.llm.packing.layouts import plan_layouts
from letterlake.llm.packing.sequences import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from letterlake.operators.bounded import create_small_frame
from tests.helpers import collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    reference_token_ids,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)


def plan_sequence_lengths(
    length_counts: dict[int, int], capacity: int
) -> list[list[int]]:
    layouts = plan_layouts(length_counts, capacity)
    return sorted(
        sorted(layout.pieces.elements())
        for layout in layouts
        for _ in range(layout.sequences)
    )


def assert_valid_packing(rows: list, capacity: int) -> int:
    """Assert that sequence IDs are consecutive and pieces are contiguous and within capacity. Return the sequence count."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(pieces)
        for sequence_id, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            [piece.length for piece in pieces], initial=0
        )
        assert [piece.offset for piece in pieces] == offsets
        assert total_length <= capacity
    return len(sequences)


def test_fills_gaps_with_up_to_three_pieces_then_falls_back_to_best_fit():
    length_counts = {
        90: 1,
        10: 1,
        70: 1,
        17: 1,
        13: 1,
        61: 1,
        19: 1,
        12: 1,
        8: 1,
        58: 1,
        55: 1,
        41: 1,
    }
    assert plan_sequence_lengths(length_counts, 100) == [
        [8, 12, 19, 61],
        [10, 90],
        [13, 17, 70],
        [41, 58],
        [55],
    ]


def test_exact_complements_need_fewer_sequences_than_best_fit_alone():
    # Best fit alone packs the two length-4 pieces together and needs three sequences.
    assert plan_sequence_lengths({4: 2, 3: 4}, 10) == [[3, 3, 4], [3, 3, 4]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packs_every_piece_exactly_once_within_capacity(length_counts):
    sequences = plan_sequence_lengths(length_counts, 30)
    assert (
        Counter(length for sequence in sequences for length in sequence)
        == length_counts
    )
    assert all(sum(sequence) <= 30 for sequence in sequences)
    assert sum(sum(sequence) <= 15 for sequence in sequences) <= 1


@pytest.mark.parametrize("scale", [1, 10**8])
def test_plan_is_near_optimal_and_compact_at_any_scale(scale):
    rng = random.Random(2)
    base_counts = Counter(
        int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(20_000)
    )
    length_counts = {
        length: count * scale + rng.randrange(scale)
        for length, count in base_counts.items()
    }
    layouts = plan_layouts(length_counts, 2048)
    lower_bound = math.ceil(
        sum(length * count for length, count in length_counts.items()) / 2048
    )
    assert sum(layout.sequences for layout in layouts) <= lower_bound * 1.001
    assert len(layouts) < 3 * 2048


def test_reserves_short_pieces_for_gaps_left_by_frequent_length():
    # Filling the gap after each length-70 piece with three short pieces would exhaust them,
    # leaving most length-70 pieces in underfilled pairs.
    assert len(plan_sequence_lengths({70: 200, 65: 1, 40: 100, 20: 100}, 200)) == 101


def test_assembled_sequences_contain_every_document_and_separator(spark):
    tokens_by_doc = {1: list(range(1, 20)), 2: [5] * 7, 3: [6] * 8, 4: [], 5: None}
    rows = [
        (doc_id, tokens if tokens is None else np.array(tokens, "<u4").tobytes())
        for doc_id, tokens in tokens_by_doc.items()
    ]
    encoded_df = with_conflicting_columns(
        create_small_frame(spark, rows, "doc_id int, token_ids binary"),
        "length",
        "offset",
    )
    packed_df = pack_pieces(
        split_into_pieces(encoded_df, capacity=8, separator=99), capacity=8
    )
    assert_conflicting_columns_preserved(packed_df)
    assert collect_sorted(
        packed_df.filter("doc_id < 4"), "doc_id", "piece", "start", "length"
    ) == [
        *[(1, 0, 0, 4), (1, 1, 4, 8), (1, 2, 12, 8)],
        *[(2, 0, 0, 8), (3, 0, 0, 1), (3, 1, 1, 8)],
    ]
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = {doc_id: [] for doc_id in tokens_by_doc}
    for doc_id, _, sequence_id, offset, length in collect_sorted(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        assert offset in sequences[sequence_id].offsets
        reconstructed[doc_id] += np.frombuffer(sequences[sequence_id].token_ids, "<u4")[
            offset : offset + length
        ].tolist()
    assert reconstructed == {
        doc_id: [*(tokens or []), 99] for doc_id, tokens in tokens_by_doc.items()
    }


def test_handles_skew_duplicate_rows_and_invalid_lengths(spark, many_slices):
    lengths = [*[7] * 3_000, *[i % 50 + 1 for i in range(3_000)], None, 0, 51]
    pieces_df = create_small_frame(
        spark,
        [(None, 0, length) for length in lengths],
        "doc_id int, piece int, length int",
    )
    rows = pack_pieces(pieces_df, capacity=50).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 51}
    assert_valid_packing([row for row in rows if row.sequence_id is not None], 50)


def test_handles_empty_input(spark):
    assert jobs.packing_manifest(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_reference_tokenizer_and_packs_near_optimally(
    spark, small_tables, tmp_path, odd
):
    texts = [*EDGE_CASE_TEXTS, " a" * 2047, " a" * 2048, " a" * 4095, prose(1, 50_000)]
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
    ]
    source_dir = (
        write_tables(tmp_path, documents=edge_case_rows + edge_case_rows[:8])
        if odd
        else small_tables
    )

    expected = []
    for row in read_rows(source_dir, "documents"):
        token_ids = np.array(
            [*reference_token_ids(jobs.TRAINING_VOCABULARY, row["text"]), 0], "<u4"
        )
        for piece, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )

    rows = jobs.packed_sequences(spark, source_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        assert_valid_packing(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
