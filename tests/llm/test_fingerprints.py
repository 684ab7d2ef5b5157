import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from letterlake.llm.fingerprints import (
    NUM_SAMPLES,
    add_fingerprints,
    estimate_jaccard_similarity,
)
from letterlake.operators.bounded import create_small_frame
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    prose,
    with_conflicting_columns,
)


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.lower().split())
    right_counts = Counter(right.lower().split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def compute_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = create_small_frame(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    fingerprints_df = add_fingerprints(
        add_fingerprints(pairs_df.coalesce(1), "a", "a", **options), "b", "b", **options
    )
    return column(
        fingerprints_df.withColumn(
            "likeness", estimate_jaccard_similarity(F.col("a"), F.col("b"))
        ),
        "likeness",
    )


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(3)

    def random_bag_of_words() -> str:
        return " ".join(
            f"w{word_id}"
            for word_id in range(12)
            for _ in range(rng.choice([0, 1, 2, 5, 40]))
        )

    pairs = [
        ("x", "x " * 4),
        ("x " * 900, "x " * 1000),
        ("x " * 9 + "y", "x " + "y " * 9),
    ]
    pairs += [(random_bag_of_words(), random_bag_of_words()) for _ in range(30)]
    expected = np.array([generalised_jaccard(*pair) for pair in pairs])
    z_scores = (
        np.array(compute_similarities(spark, pairs, samples=4096)) - expected
    ) / np.sqrt(expected * (1 - expected) / 4096)
    assert abs(z_scores).max() < 4


def test_long_text_is_not_truncated(spark):
    prefix = " ".join(f"s{word_id}" for word_id in range(100_000))
    full_text = prefix + " " + " ".join(f"e{word_id}" for word_id in range(100_000))
    assert compute_similarities(spark, [(prefix, full_text)]) == [
        pytest.approx(0.5, abs=0.15)
    ]


def test_similarity_is_one_for_equal_and_zero_for_disjoint_bags_of_words(spark):
    pairs = [("A b b", "b\na  B"), (None, " "), ("a b", "c d"), ("", "a")]
    assert compute_similarities(spark, pairs) == [1.0, 1.0, 0.0, 0.0]


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprint = F.lit(bytes(4))
    null_fingerprint = F.lit(None).cast("binary")
    assert tuple(
        spark.range(1)
        .select(
            estimate_jaccard_similarity(fingerprint, null_fingerprint),
            estimate_jaccard_similarity(null_fingerprint, fingerprint),
        )
        .first()
    ) == (None, None)


def test_similarity_resolves_input_column_over_lateral_alias(spark):
    pair_df = create_small_frame(spark, [(b"abcd", b"abce")], "a binary, b binary")
    assert (
        pair_df.select(
            F.hex("a").alias("a"),
            F.hex("b").alias("b"),
            estimate_jaccard_similarity(F.col("a"), F.col("b")),
        ).first()[2]
        == 0.5
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    single_partition = column(
        add_fingerprints(make_documents(spark, texts * 2).coalesce(1)), "fingerprint"
    )
    repartitioned = column(
        add_fingerprints(make_documents(spark, texts[::-1]).repartition(5)),
        "fingerprint",
    )
    assert single_partition == repartitioned[::-1] * 2
    assert single_partition[0] == bytes(2 * NUM_SAMPLES)


def test_handles_empty_input_null_text_and_conflicting_columns(spark):
    assert add_fingerprints(make_documents(spark, [])).collect() == []
    assert_conflicting_columns_preserved(
        add_fingerprints(
            with_conflicting_columns(make_documents(spark, [None]), "fingerprint")
        )
    )
