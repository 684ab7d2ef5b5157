"""Group and deduplicate documents whose SimHash fingerprints are transitively linked by a small Hamming distance."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterlake.llm.batches import sliced_udf
from letterlake.llm.columns import (
    ROW_STRUCT_COLUMN,
    nest_input_columns,
    named,
    unnest_input_columns,
    sanitize_text,
)
from letterlake.llm.simhash.components import connected_components
from letterlake.llm.simhash.trie import (
    BITS,
    MAX_SUBTRIE_LEAVES,
    find_near_duplicate_edges,
)
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text: a bitwise majority vote over the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z is lower-cased. A text shorter than `shingle_words` forms a
    single shingle. Null texts and texts without words have fingerprint zero. Tied bits are set to 0.
    """

    def fingerprint_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        )
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(shingle, HASH_SEED)
                for shingle in map(b" ".join, shingles)
            ],
            "<u8",
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, texts.to_pylist())), "<i8")
        )

    return sliced_udf(fingerprint_batch, "bigint")(sanitize_text(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_SUBTRIE_LEAVES,
) -> DataFrame:
    """Return each row's key, `fingerprint`, `component_id` (the minimum key in its group) and `component_size`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. Texts without
    words are matched like any other. Rows with null or duplicate keys count as separate documents, and
    `component_id` is null only if every key in the group is null. Other input columns are ignored, and empty
    input gives empty output.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, and no task holds more
    than `max_leaves` fingerprints of a group.
    """
    fingerprints = materialize(
        documents.select(
            named(key).alias("label"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    members = materialize(
        _fingerprint_components(fingerprints, max_distance, max_leaves)
    )
    group_stats = members.groupBy("root").agg(
        F.min("label").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("members"),
    )
    group_lookup = salted_lookup_join(
        members.drop("label"), materialize(group_stats), ["root"], "members", "inner"
    )
    result_df = salted_lookup_join(
        fingerprints, materialize(group_lookup), ["fingerprint"], "copies", "inner"
    )
    return result_df.select(
        F.col("label").alias(key), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_SUBTRIE_LEAVES,
) -> DataFrame:
    """Keep exactly one row from each `near_duplicate_groups` group: the row with the minimum key.

    Null keys sort last. Ties on the key are broken by a content hash, so the result is deterministic.
    All columns pass through regardless of their names, and empty input gives empty output.
    """
    sort_key = F.struct(
        named(key).isNull().alias("unkeyed"),
        named(key).alias("key"),
        F.xxhash64(sanitize_text(text)).alias("content"),
    )
    fingerprints = materialize(
        documents.select(
            sort_key.alias("label"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    min_labels = (
        _fingerprint_components(fingerprints, max_distance, max_leaves)
        .groupBy("root")
        .agg(F.min("label").alias("label"))
    )

    # Spark keeps only the first row per label in each task before this shuffle, and the join reuses the shuffle.
    dedup_window = Window.partitionBy("label").orderBy(
        F.xxhash64(
            F.to_json(F.col(ROW_STRUCT_COLUMN).withField(f"`{text}`", F.lit("")))
        )
    )
    deduplicated_df = (
        nest_input_columns(documents, label=sort_key)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unnest_input_columns(deduplicated_df.join(min_labels, "label", "semi"))


def _fingerprint_components(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum `label`, its row count (`copies`) and its component `root`."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("label").alias("label"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_leaves)
    ).toDF("fingerprint", "root")
    return distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
