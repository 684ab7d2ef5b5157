"""Corpus pipeline: toxicity filtering, quality filtering, boilerplate removal, near-deduplication, sequence packing.

Each stage reads the full output of the previous one. The first four preserve the input schema, including extra
columns of any name. Null text is treated as empty, and an empty input produces an empty output at every stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.llm import jobs
from letterlake.llm.columns import (
    ROW_STRUCT_COLUMN,
    nest_input_columns,
    unnest_input_columns,
)
from letterlake.llm.line_dedup import remove_boilerplate
from letterlake.llm.quality import apply_quality_rules
from letterlake.llm.simhash.dedup import drop_near_duplicates
from letterlake.sources.scratch import get_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a model trained on the documents and labels in `sf_dir`.

    Duplicate rows are all kept or all dropped. If there are no labels, no rows are dropped.
    """
    scored_df = jobs.train_toxicity_model(spark, sf_dir).score(
        nest_input_columns(docs, text=F.col("text"))
    )
    return unnest_input_columns(scored_df.filter("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. A value equal to a threshold passes."""
    return unnest_input_columns(
        apply_quality_rules(nest_input_columns(docs, text=F.col("text"))).filter("kept")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines per source and recompute `n_chars` where the text changed.

    Rows are kept even if all their lines are removed. Rows with a null source are grouped as a single host.
    """
    pages_df = nest_input_columns(
        docs, doc_id=F.col("doc_id"), host=F.col("source"), text=F.col("text")
    )
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col(ROW_STRUCT_COLUMN)["n_chars"]
    )
    return unnest_input_columns(
        remove_boilerplate(pages_df), text=F.col("text"), n_chars=n_chars
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest doc_id, even if that id is null or not unique."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position. All rows are packed; empty text yields only a separator."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet under `folder` and read by the next stage.

    `folder` defaults to a new directory under `spark.checkpoint.dir`.
    """
    folder = folder or f"{get_scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{folder}/{name}")
    return docs
