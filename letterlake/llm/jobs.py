"""Jobs that run the corpus operators with production settings on the tables in a source directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and `pages` (page_id, url,
html).
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.llm.columns import sanitize_text
from letterlake.llm.line_dedup import remove_boilerplate
from letterlake.llm.packing.sequences import split_into_pieces, pack_pieces
from letterlake.llm.quality import BASE_RULES, apply_quality_rules
from letterlake.llm.simhash.dedup import near_duplicate_groups
from letterlake.llm.tokens.bpe import decode, encode, id_count
from letterlake.llm.tokens.counting import count_tokens
from letterlake.llm.tokens.vocabulary import load_vocabulary
from letterlake.llm.toxicity.model import ToxicityModel, fit_toxicity
from letterlake.llm.warc.reader import read_warc, resolve_revisits
from letterlake.llm.warc.writer import write_warc
from letterlake.sources.scratch import materialize, get_scratch_dir

TRAINING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout set."""
    return fit_toxicity(
        _read_texts(spark, source_dir),
        read_table(spark, source_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability and whether it is in the holdout set."""
    scored_df = train_toxicity_model(spark, source_dir).score(
        _read_texts(spark, source_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text for auditing."""
    vocabulary = load_vocabulary(MULTILINGUAL_VOCABULARY)
    return decode(
        encode(_read_texts(spark, source_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        id_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata.

    Files go to the shared scratch directory by default. A revisit record reports the payload size and digest of
    the response it refers to.
    """
    folder = folder or f"{get_scratch_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_warc(read_table(spark, source_dir, "pages"), folder)
    records = read_warc(spark, folder).select(
        "record_id",
        "record_type",
        "refers_to_record",
        F.col("source_key").cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(
        materialize(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = split_into_pieces(
        encode(
            documents.select("doc_id", "text"), load_vocabulary(TRAINING_VOCABULARY)
        ).drop("text")
    )
    return pack_pieces(
        pieces.select(
            "doc_id",
            "piece",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
        )
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as the heuristic can find, returning one row per piece."""
    return packing_manifest(_read_texts(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's main counts, `base_failed` (too short or repetitive) and the result of all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    ).alias("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return apply_quality_rules(_read_texts(spark, source_dir)).select(
        "doc_id", *count_columns, base_failed, "kept", failed_rules
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the `TOKEN_LIMIT` context length."""
    byte_counts_df = _read_texts(spark, source_dir).withColumn(
        "n_bytes", F.octet_length(sanitize_text("text")).cast("bigint")
    )
    token_counts_df = count_tokens(byte_counts_df, load_vocabulary(TRAINING_VOCABULARY))
    return token_counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def texts_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using its `source` as the host."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents, host="source")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, with the minimum doc_id and size of its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, source_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
