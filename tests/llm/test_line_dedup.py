import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from letterlake.llm import jobs, statements
from letterlake.llm.line_dedup import WHITESPACE_CHARS, extract_host, remove_boilerplate
from letterlake.operators.bounded import create_small_frame
from tests.helpers import get_query_plan, collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_query,
    column,
    make_documents,
    with_conflicting_columns,
    write_tables,
)

PAGES_SCHEMA = "doc_id bigint, host string, text string"


def reference_line_dedup(
    pages: list[tuple], max_share: float, min_pages: int
) -> list[tuple]:
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {line.strip(WHITESPACE_CHARS) for line in (text or "").split("\n")}
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if key[1] and n >= min_pages and n / pages_per_host[key[0]] > max_share
    }

    def clean_page(host, text):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if (host, line.strip(WHITESPACE_CHARS)) not in boilerplate
        ]
        return text and "\n".join(retained_lines), len(lines) - len(retained_lines)

    return [(doc_id, host, *clean_page(host, text)) for doc_id, host, text in pages]


def test_removes_lines_with_per_host_frequency_above_max_share(spark):
    small_host_texts = [
        "menu\nfirst\n\nhalf",
        " menu \r\nhalf\nmenu",
        "menu",
        "own\nown\nown",
    ]
    large_host_texts = ["menu"] * 3 + ["other", None, "", "last"]
    pages = [
        (doc_id, "small" if doc_id < 4 else "large", text)
        for doc_id, text in enumerate(small_host_texts + large_host_texts)
    ]
    cleaned_df = remove_boilerplate(
        create_small_frame(spark, pages, PAGES_SCHEMA), max_share=0.5, min_pages=2
    )
    assert column(cleaned_df, "text") == [
        "first\n\nhalf",
        "half",
        "",
        "own\nown\nown",
        *large_host_texts,
    ]
    assert column(cleaned_df, "n_removed_lines") == [1, 2, 1, *[0] * 8]


def test_matches_reference_with_skewed_keys_and_duplicate_rows(
    spark, many_slices, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(8)

    def make_page(i):
        lines = [
            f"line {int(rng.paretovariate(0.7))}" + rng.choice(["", " ", "\r"])
            for _ in range(i % 7)
        ]
        return (
            rng.choice([i, None, 7]),
            rng.choice(["hot", "hot", None, "", f"h{i % 9}"]),
            "\n".join(lines),
        )

    long_text = "\n".join(f"line {i % 50_000}" for i in range(100_000))
    pages = [
        *map(make_page, range(3_000)),
        *[(1, "hot", text) for text in EDGE_CASE_TEXTS * 2],
        (2, "hot", long_text),
    ]
    cleaned_df = remove_boilerplate(
        create_small_frame(spark, pages, PAGES_SCHEMA), max_share=0.05, min_pages=3
    )
    assert Counter(map(tuple, cleaned_df.collect())) == Counter(
        reference_line_dedup(pages, 0.05, 3)
    )
    assert "Python" not in get_query_plan(cleaned_df)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://me@m.example.org#top",
        "//[::1]:80/",
        "no url",
        "",
        None,
    ]
    hosts_df = make_documents(spark, urls).withColumn(
        "host", extract_host(F.col("text"))
    )
    assert column(hosts_df, "host") == [
        "example.org",
        "m.example.org",
        "[::1]",
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        remove_boilerplate(create_small_frame(spark, [], PAGES_SCHEMA)).collect() == []
    )
    pages_df = create_small_frame(
        spark, [(1, "a", "menu\nx"), (2, "a", "menu\ny")], PAGES_SCHEMA
    )
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(pages_df, "removed", "page_id", "n_removed_lines"),
        min_pages=2,
    )
    assert_conflicting_columns_preserved(cleaned_df)
    assert collect_sorted(cleaned_df, "text", "removed", "n_removed_lines") == [
        ("x", "mine", 1),
        ("y", "mine", 1),
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_reference_sql(spark, shared_tables, tmp_path, odd):
    source_dir = (
        write_tables(
            tmp_path, documents=[{"text": text} for text in EDGE_CASE_TEXTS * 5]
        )
        if odd
        else shared_tables
    )
    cleaned_df = jobs.texts_without_boilerplate(spark, source_dir)
    assert_matches_query(
        cleaned_df, statements.TEXTS_WITHOUT_BOILERPLATE_SQL, source_dir
    )
    assert not cleaned_df.filter("n_removed_lines > 0").isEmpty()
