import base64
import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import ByteLevelBPETokenizer
from tokenizers.pre_tokenizers import ByteLevel

from letterlake.llm import jobs
from letterlake.llm.tokens.bpe import decode, encode, id_array
from letterlake.llm.tokens.counting import count_tokens, single_token_strings
from letterlake.llm.tokens.merging import MIN_VECTORIZED_TREES, merge
from letterlake.llm.tokens.pretokens import SPLIT_PATTERN, PreTokenizer, character_kinds
from letterlake.llm.tokens.vocabulary import load_vocabulary
from letterlake.operators.bounded import create_small_frame
from tests.helpers import get_query_plan, collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    reference_token_ids,
    prose,
    read_rows,
    with_conflicting_columns,
)

vocabulary = cache(load_vocabulary)
parametrize_vocabularies = pytest.mark.parametrize(
    "name", [jobs.TRAINING_VOCABULARY, jobs.MULTILINGUAL_VOCABULARY]
)
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)

FRAGMENTS = [*" \n\t\xa0　'stmdA1½é漢👧.,", "re", "ve", "ll", "  "]


@hypothesis_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_pre_tokenizer_matches_split_regex(texts):
    pre_tokens, offsets = PreTokenizer(character_kinds()).split(
        pa.array(texts, pa.string())
    )
    actual = [
        pre_tokens[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@parametrize_vocabularies
@pytest.mark.parametrize("copies", [1, MIN_VECTORIZED_TREES])
@settings(hypothesis_settings, max_examples=15)
@given(
    words=st.lists(
        st.text("aabenthé", min_size=1, max_size=70), min_size=1, max_size=12
    )
)
def test_scalar_and_vectorized_merges_match_reference(name, copies, words):
    ids, offsets = merge(pa.array(words * copies), vocabulary(name))
    merged = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert merged == [reference_token_ids(name, word) for word in words] * copies


@parametrize_vocabularies
def test_encode_count_and_decode_handle_edge_case_long_and_duplicate_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 20_000) * 40, "ab" * 40_000]
    encoded_df = count_tokens(
        encode(make_documents(spark, texts), vocabulary(name)), vocabulary(name)
    )
    rows = sorted(decode(encoded_df, vocabulary(name)).collect())
    expected = [reference_token_ids(name, text) for text in texts]
    assert [row.token_ids for row in rows] == [
        np.array(ids, "<u4").tobytes() for ids in expected
    ]
    assert [row.n_tokens for row in rows] == [len(ids) for ids in expected]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic input: text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(F.lit(b"ok \xff").cast("string").alias("text"))
    encoded_df = encode(invalid_df, vocabulary(jobs.TRAINING_VOCABULARY))
    assert encoded_df.select(id_array()).first()[0] == reference_token_ids(
        jobs.TRAINING_VOCABULARY, "ok �"
    )


def test_missing_ids_decode_to_empty_and_unknown_ids_to_replacement_character(spark):
    ids_df = create_small_frame(
        spark,
        [(0, None), (1, b""), (2, b"\xff" * 4 + bytes(4))],
        "doc_id int, token_ids binary",
    )
    assert column(decode(ids_df, vocabulary(jobs.TRAINING_VOCABULARY)), "decoded") == [
        b"",
        b"",
        "�!".encode(),
    ]


def test_single_token_strings_match_reference():
    vocab = vocabulary(jobs.TRAINING_VOCABULARY)
    single_tokens = set(single_token_strings(vocab).to_pylist())
    words = [
        token
        for token in vocab.tokens.to_pylist()
        if regex.fullmatch(rb" ?[a-z]+", token)
    ]
    assert len(words) > 20_000
    assert all(
        (word in single_tokens)
        == (len(reference_token_ids(jobs.TRAINING_VOCABULARY, word.decode())) == 1)
        for word in words
    )


def test_token_unreachable_by_merges_is_used_only_if_reference_uses_it(spark, tmp_path):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(
            [*ByteLevel.alphabet(), "bc", "ab", "cd", "abcd"]
        )
    }
    ByteLevelBPETokenizer(
        token_to_id, [("b", "c"), ("a", "b"), ("c", "d"), ("ab", "cd")]
    ).save(str(tmp_path / "tiny.json"))
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"cd", b"abcd"]
    rank_lines = [
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    ]
    (tmp_path / "tiny.tiktoken").write_bytes(b"".join(rank_lines))

    for name, expected_count in {"tiny.json": 3, "tiny.tiktoken": 1}.items():
        vocab = load_vocabulary(name, str(tmp_path))
        row = (
            encode(count_tokens(make_documents(spark, ["abcd"]), vocab), vocab)
            .select("n_tokens", id_array())
            .first()
        )
        assert tuple(row) == (
            expected_count,
            reference_token_ids(str(tmp_path / name), "abcd"),
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(name):
    with pytest.raises(ValueError, match=name):
        load_vocabulary(name)


def test_handles_empty_input_and_conflicting_columns(spark):
    def encode_decode_and_count(df):
        vocab = vocabulary(jobs.TRAINING_VOCABULARY)
        return count_tokens(decode(encode(df, vocab), vocab), vocab)

    assert encode_decode_and_count(make_documents(spark, [])).collect() == []
    result = encode_decode_and_count(
        with_conflicting_columns(
            make_documents(spark, ["hello"]), "n_tokens", "Token_Ids", "decoded"
        )
    )
    assert_conflicting_columns_preserved(result)
    assert collect_sorted(result, "n_tokens", "decoded") == [(1, b"hello")]


def test_round_trip_job_matches_reference_and_encodes_once(spark, small_tables):
    def expected_row(doc_id, text, **_):
        ids = np.array(reference_token_ids(jobs.MULTILINGUAL_VOCABULARY, text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = jobs.bpe_round_trip(spark, small_tables)
    assert collect_sorted(result) == sorted(
        expected_row(**row) for row in read_rows(small_tables, "documents")
    )
    assert get_query_plan(result).count("by_slice(") == 2
    assert "Exchange" not in get_query_plan(result)


def test_token_counts_job_matches_reference(spark, small_tables):
    def expected_row(doc_id, text, **_):
        count = len(reference_token_ids(jobs.TRAINING_VOCABULARY, text))
        return doc_id, len(text.encode()), count, count > 1024

    assert collect_sorted(jobs.token_counts(spark, small_tables)) == sorted(
        expected_row(**row) for row in read_rows(small_tables, "documents")
    )
