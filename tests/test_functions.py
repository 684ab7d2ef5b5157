import hashlib
import math

import numpy as np
import pytest

from letterlake.functions import aggregates, hashing, scalars
from letterlake.operators.bounded import create_small_frame
from tests.helpers import collect_sorted, to_pandas


def apply(spark, expression, values, data_type="double"):
    df = create_small_frame(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.005, 1.015, 2.675, -0.125, 100.004]
    assert apply(spark, scalars.round_half_even("x", 2), [*values, None]) == [
        *np.round(values, 2),
        None,
    ]


def test_non_finite_values_become_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert apply(spark, scalars.finite_or_null("x"), values) == [
        1.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, scalars.nan_to_null("x"), values) == [
        1.0,
        None,
        math.inf,
        -math.inf,
        None,
    ]


def test_clip_preserves_nulls(spark):
    assert apply(spark, scalars.clip("x", 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]


def test_bucket_bounds_are_inclusive(spark):
    buckets = {0: "a", 5: "b"}
    values = [-1.0, 0.0, 4.9, 5.0, 6.0, None]
    assert apply(spark, scalars.bucket_by_lower_bounds("x", buckets), values) == [
        None,
        "a",
        "a",
        "b",
        "b",
        None,
    ]
    assert apply(spark, scalars.bucket_by_upper_bounds("x", buckets), values) == [
        "a",
        "a",
        "b",
        "b",
        None,
        None,
    ]


def test_parse_number_requires_full_match(spark):
    texts = ["12", "12\n", "x12", "99999999999", "", None]
    assert apply(
        spark, scalars.parse_number("x", "[0-9]+", "int"), texts, "string"
    ) == [12, *[None] * 5]


def test_record_hash_treats_null_as_empty_field(spark):
    df = create_small_frame(
        spark, [(2023, None, "Pública")], "a int, b string, c string"
    )
    assert (
        df.select(hashing.record_hash("abc")).first()[0]
        == hashlib.md5("2023||Pública".encode()).hexdigest()
    )


def test_random_draws_are_uncorrelated_with_expected_mean_and_variance(spark):
    draw_exprs = [
        hashing.uniform_draw(1, "a", "id"),
        hashing.uniform_draw(1, "b", "id"),
        hashing.normal_draw(1, "a", "id"),
    ]
    samples = to_pandas(
        spark.range(40_000).select(*draw_exprs).toDF("first", "second", "normal")
    )
    assert samples.mean().tolist() == pytest.approx([0.5, 0.5, 0.0], abs=0.02)
    assert samples.var().tolist() == pytest.approx([1 / 12, 1 / 12, 1.0], rel=0.03)
    assert np.abs(samples.corr().to_numpy() - np.eye(3)).max() < 0.02


def test_pearson_is_null_when_column_is_constant_over_complete_pairs(spark):
    rows = [(0.1, float(i)) for i in range(300)] + [(7.0, None)]
    df = create_small_frame(spark, rows, "x double, y double").repartition(7)
    assert collect_sorted(df.agg(aggregates.pearson("x", "y"))) == [(None,)]


def test_deterministic_sum_is_order_independent_and_handles_large_values(spark):
    rows = [
        (1, 0.1),
        (1, 0.2),
        (1, 0.3),
        (2, 0.3),
        (2, 0.2),
        (2, 0.1),
        (3, 1e300),
        (3, 1.0),
        (4, 9e19),
        (4, 9e19),
    ]
    sums_df = (
        create_small_frame(spark, rows, "g int, x double")
        .groupBy("g")
        .agg(aggregates.deterministic_sum("x"))
    )
    assert collect_sorted(sums_df) == [(1, 0.6), (2, 0.6), (3, 1e300), (4, 1.8e20)]
