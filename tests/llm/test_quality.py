import random
from collections import Counter

import pytest

from letterlake.llm import jobs, statements
from letterlake.llm.quality import QualityRule, apply_quality_rules
from tests.helpers import get_query_plan, collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_query,
    column,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)

# Synthetic low-quality texts, each keyed by the rule it should fail.
LOW_QUALITY_TEXTS = {
    "n_words": prose(1, 10),
    "repeat_ratio": prose(1).replace("\n", " ") * 2,
    "mean_word_length": prose(1).replace("e", "e" * 30),
    "symbol_ratio": prose(1).replace(" ", " | "),
    "letter_ratio": prose(1).replace(" ", " 1234567 "),
    "capital_ratio": prose(1).upper(),
    "stop_word_ratio": " ".join(
        f"keyword{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"
    ),
    "stutter_ratio": " ".join(f"{word} {word}" for word in prose(1).split()),
    "dup_line_ratio": prose(1).replace("\n", "\nRead more\nShare this\n"),
    "bullet_line_ratio": "- " + prose(1).replace("\n", "\n- "),
    "ellipsis_line_ratio": prose(1).replace(".", "..."),
    "words_per_line": prose(1).replace(" ", "\n"),
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text_bytes.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(5)
    noisy_texts = [
        "".join(rng.choices(["a ", "b\n", "a\t#\r\n"], k=length))
        for length in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "a " * 8,
        "a " * 9,
        "a " * 9,
        prose(2, 30_000) * 2,
        "x " * 100_000,
    ]
    result_df = apply_quality_rules(make_documents(spark, texts))
    counts = collect_sorted(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    failures_by_doc = column(
        apply_quality_rules(
            make_documents(spark, [*LOW_QUALITY_TEXTS.values(), *map(prose, range(30))])
        ),
        "failed_rules",
    )
    assert [
        rule
        for rule, failed_rules in zip(LOW_QUALITY_TEXTS, failures_by_doc, strict=False)
        if rule not in failed_rules
    ] == []
    assert failures_by_doc[len(LOW_QUALITY_TEXTS) :] == [[]] * 30


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs_df = make_documents(spark, ["a", "a b", "a b #", "a b c d"])
    assert column(
        apply_quality_rules(docs_df, [QualityRule("n_words", 2, 3)]), "kept"
    ) == [False, True, True, False]
    assert column(
        apply_quality_rules(docs_df, [QualityRule("stop_word_ratio", 0.5)], ["b"]),
        "kept",
    ) == [False, True, False, False]
    assert column(apply_quality_rules(docs_df, []), "kept") == [True] * 4


def test_filter_on_kept_column_stays_fast_for_long_text(spark, tmp_path):
    source_dir = write_tables(tmp_path, documents=[{"text": prose(3, 100_000)}])
    assert (
        apply_quality_rules(jobs.read_table(spark, source_dir, "documents"))
        .filter("kept")
        .count()
        == 1
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
    result_df = apply_quality_rules(
        with_conflicting_columns(
            make_documents(spark, [None]), "Kept", "n_words", "report", "words"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df, "kept", "n_words", "report") == [
        (False, 0, "mine")
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_reference_sql(spark, small_tables, tmp_path, odd):
    edge_case_rows = [
        {"text": text} for text in [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]
    ]
    source_dir = (
        write_tables(tmp_path, documents=edge_case_rows) if odd else small_tables
    )
    assert_matches_query(
        jobs.quality_verdicts(spark, source_dir),
        statements.QUALITY_VERDICTS_SQL,
        source_dir,
    )


def test_job_is_native_projection_and_matches_labels(spark, shared_tables):
    result_df = jobs.quality_verdicts(spark, shared_tables)
    assert not any(
        node in get_query_plan(result_df) for node in ("Exchange", "Python", "Generate")
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(shared_tables, "labels")
    }
    rows = result_df.filter("n_words >= 20").collect()
    label_matches = [
        row.kept == quality_labels[row.doc_id]
        for row in rows
        if row.doc_id in quality_labels
    ]
    assert sum(label_matches) / len(label_matches) > 0.97
