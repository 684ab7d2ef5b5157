from pathlib import Path

import pytest

import corpus_pipeline
from letterlake.llm import jobs
from letterlake.operators.bounded import create_small_frame
from tests.helpers import collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    assert_conflicting_columns_preserved,
    reference_token_ids,
    prose,
    with_conflicting_columns,
    write_tables,
)

FOOTER = "\nAll rights reserved by the owners of this site."


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean_docs = {doc_id: prose(doc_id) for doc_id in range(100)} | {
        100: prose(100, 4_000)
    }
    # Synthetic toxic, low-quality and duplicate documents.
    toxic_docs = {
        doc_id: prose(doc_id).replace(".", " you idiot.") for doc_id in range(200, 240)
    }
    low_quality_docs = {300: None, 301: "", 302: prose(302).replace(" ", " | ")}
    duplicate_docs = {400: clean_docs[1], 401: clean_docs[100] + " More."}
    texts = (
        {doc_id: text + FOOTER * (doc_id < 50) for doc_id, text in clean_docs.items()}
        | toxic_docs
        | low_quality_docs
        | duplicate_docs
    )
    rows = [
        {"doc_id": doc_id, "text": text, "source": "site", "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_docs)}
        for doc_id in texts
        if doc_id % 10
    ]
    source_dir = write_tables(tmp_path, documents=[*rows, rows[60]], labels=labels)

    packed_df = corpus_pipeline.run(spark, source_dir, str(tmp_path / "stages"))
    stage_dfs = [
        spark.read.parquet(str(Path(tmp_path, "stages", name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == jobs.read_table(spark, source_dir, "documents").dtypes
        for stage_df in stage_dfs
    )
    assert [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs[:3]
    ] == [
        set(clean_docs | low_quality_docs | duplicate_docs),
        set(clean_docs | duplicate_docs),
        set(clean_docs | duplicate_docs),
    ]
    assert collect_sorted(stage_dfs[3], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in clean_docs.items()
    ]
    token_counts = {
        doc_id: len(reference_token_ids(jobs.TRAINING_VOCABULARY, text)) + 1
        for doc_id, text in clean_docs.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(("number", "rows_out"), [(0, 32), (1, 2), (2, 32), (3, 12)])
def test_stage_preserves_conflicting_columns_on_edge_case_and_duplicate_rows(
    spark, tmp_path, number, rows_out
):
    rows = [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, prose(1, 30_000)] * 2
    ]
    docs_df = with_conflicting_columns(
        create_small_frame(spark, rows, TABLE_SCHEMAS["documents"]),
        "score",
        "kept",
        "host",
        "fingerprint",
    )
    result_df = corpus_pipeline.STAGES[number][1](
        spark, docs_df, write_tables(tmp_path)
    )
    assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, rows_out)
    assert_conflicting_columns_preserved(result_df)


def test_all_null_rows_are_packed_as_separators(spark):
    docs_df = with_conflicting_columns(
        create_small_frame(spark, [[None] * 5] * 2, TABLE_SCHEMAS["documents"]),
        "length",
        "piece",
    )
    assert collect_sorted(
        corpus_pipeline.pack(spark, docs_df, ""), "length", "sequence_id", "offset"
    ) == [(1, 0, 0), (1, 0, 1)]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
