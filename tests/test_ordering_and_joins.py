import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from letterlake.errors import TooLargeError
from letterlake.operators import joins, ordering, quantiles
from letterlake.operators.bounded import collect_bounded, create_small_frame
from tests.helpers import get_query_plan, collect_sorted, to_pandas


@pytest.fixture
def skewed(spark):
    """Skewed data with a hot key, a null key and many small groups. Values include ties and nulls."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 1800 THEN 'hot' WHEN id < 2400 THEN NULL ELSE string(id % 97) END AS g",
        "if(id % 13 = 0, NULL, double(pmod(hash(id), 200)) / 7) AS x",
    )


def test_range_partitioning_distributes_hot_key_evenly(skewed, many_slices):
    partition_sizes = (
        to_pandas(ordering.range_partition_and_sort(skewed, ["g", "id"]))
        .groupby(ordering.RANGE_PARTITION_COL)
        .size()
    )
    assert len(partition_sizes) == 8
    assert partition_sizes.max() < 2 * partition_sizes.mean()


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_accumulate_across_partitions(skewed, many_slices, by):
    totals_df = ordering.with_running_totals(
        skewed, by, [F.desc_nulls_last("x"), "id"], {"sum": F.col("id")}
    )
    pdf = (
        to_pandas(totals_df)
        .sort_values(["x", "id"], ascending=[False, True])
        .assign(everything=0)
    )
    groups = pdf.groupby(by or "everything", dropna=False)["id"]
    assert len(pdf) == 3000
    assert pdf["sum"].tolist() == groups.cumsum().tolist()
    assert pdf["sum_total"].tolist() == groups.transform("sum").tolist()


def test_tied_values_get_average_rank(skewed, many_slices):
    pdf = to_pandas(skewed).dropna(subset="x")
    pdf["expected"] = pdf.groupby("g", dropna=False)["x"].rank()
    ranked = pdf.merge(
        to_pandas(ordering.average_ranks(skewed, ["g"], "x")), how="left"
    )
    assert ranked["average_rank"].tolist() == ranked["expected"].tolist()


def test_top_n_rows_are_ranked_in_sort_order(spark):
    top_df = ordering.top_n_rows(spark.range(100), [-F.col("id")], 3, "place")
    assert collect_sorted(top_df, "place", "id") == [(1, 99), (2, 98), (3, 97)]


def test_quantiles_of_overlapping_subsets_match_numpy(skewed, many_slices):
    levels = [0.0, 0.01, 0.25, 0.5, 0.7, 0.99, 1.0]
    subsets = {0: "id >= 0", 1: "id % 50 == 1"}
    actual_df = quantiles.subset_quantiles(
        skewed,
        ["g"],
        "x",
        levels,
        [F.expr(condition) for condition in subsets.values()],
    )
    pdf = to_pandas(skewed).dropna(subset="x").fillna({"g": "none"})
    expected = {
        (group, subset_id): pytest.approx(
            np.quantile(values, levels).tolist(), abs=1e-12
        )
        for subset_id, condition in subsets.items()
        for group, values in pdf.query(condition).groupby("g")["x"]
    }
    assert {
        (row.g or "none", row.subset): row.quantiles for row in actual_df.collect()
    } == expected


def test_sketch_bracketed_quantiles_are_exact(spark):
    columns = {
        "distinct": "tan(id)",
        "hot": "if(id % 3 = 0, 5, ln(id))",
        "gappy": "CASE id % 4 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') WHEN 2 THEN id % 100 END",
        "few": "if(id < 7, id, NULL)",
    }
    df = spark.range(60_000).withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in columns.items()}
    )
    levels = [0.99, 0.0, 0.01, 0.011, 0.5, 1.0]
    pdf = to_pandas(df)
    expected = {
        name: pytest.approx(np.quantile(pdf[name].loc[np.isfinite], levels), abs=1e-9)
        for name in columns
    }
    assert quantiles.column_quantiles(df, list(columns), levels) == expected


def test_quantile_levels_must_be_simple_fractions(skewed):
    with pytest.raises(ValueError, match="denominator"):
        quantiles.exact_quantiles(skewed, [], "x", [np.pi / 4])


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(2**20, "BroadcastHashJoin"), (0, "_salt")]
)
def test_skew_aware_join_matches_plain_join(
    spark, skewed, configure, how, limit, strategy
):
    configure(joins.BROADCAST_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    right_df = create_small_frame(
        spark,
        [("hot", [1]), ("hot", [2]), ("5", None), (None, [4])],
        "g string, y array<int>",
    )
    joined_df = joins.skew_aware_join(skewed, right_df, ["g"], how)
    assert collect_sorted(joined_df) == collect_sorted(skewed.join(right_df, "g", how))
    assert strategy in get_query_plan(joined_df)


def test_salted_join_distributes_hot_key(spark, skewed, configure, many_slices):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = joins.salted_join(
        skewed, create_small_frame(spark, [("hot", 1)], "g string, y int"), ["g"]
    )
    partition_sizes = pd.Series(
        [row[0] for row in joined_df.select(F.spark_partition_id(), "y").collect()]
    ).value_counts()
    assert partition_sizes.max() < 0.3 * partition_sizes.sum()


def test_salted_join_partitioning_is_stable_under_floating_point_noise(
    spark, skewed, configure, many_slices
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    right_df = create_small_frame(spark, [("hot", 1)], "g string, y int")
    original, perturbed = (
        collect_sorted(
            joins.salted_join(facts_df, right_df, ["g"]).select(
                "id", "y", F.spark_partition_id()
            )
        )
        for facts_df in (skewed, skewed.withColumn("x", F.col("x") * (1 + 1e-15)))
    )
    assert original == perturbed


def test_salted_join_distributes_right_side_hot_key(
    spark, skewed, configure, many_slices
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = create_small_frame(
        spark,
        [("hot", 1), ("hot", 2), ("5", 3), ("absent", 4), (None, 5)],
        "g string, y int",
    )
    joined_df = joins.salted_join(facts_df, skewed, ["g"])
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(skewed, "g", "left")
    )
    partition_sizes = pd.Series(
        [row[0] for row in joined_df.select(F.spark_partition_id(), "y").collect()]
    ).value_counts()
    assert partition_sizes.max() < 0.3 * partition_sizes.sum()


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")


def test_size_estimate_includes_nested_and_binary_values(spark):
    string_expr = "repeat('x', 1000)"
    for value_expr in (
        f"binary({string_expr})",
        f"struct({string_expr})",
        f"array(struct({string_expr}))",
        f"map(1, binary({string_expr}))",
    ):
        assert (
            3_000
            < joins.estimate_size_bytes(
                spark.range(3).selectExpr(f"{value_expr} AS value")
            )
            < 3_300
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_with_hot_key_matches_plain_join(spark, many_slices, how):
    facts_df = spark.range(3_000).selectExpr(
        "id", "if(id < 2000, 0, nullif(id % 50, 7)) AS k"
    )
    lookup_df = facts_df.where("k < 40").groupBy("k").count()
    columns = "id", "k", "count"
    assert collect_sorted(
        joins.salted_lookup_join(facts_df, lookup_df, ["k"], "count", how), *columns
    ) == collect_sorted(facts_df.join(lookup_df, "k", how), *columns)
