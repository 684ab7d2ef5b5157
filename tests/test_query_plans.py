"""Test the physical plan properties that determine performance on large tables."""

import re

from letterlake.plans.base_table.jobs import target_labels
from letterlake.plans.projection.series import holt_forecast, municipal_trend_scenarios
from letterlake.plans.scores.jobs import best_threshold, roc_and_precision_recall_curves
from tests.helpers import get_query_plan


def extract_plan_fields(plan: str, field_name: str) -> list[str]:
    return re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE)


def test_target_labels_prunes_partitions_to_target_year(spark, small_tables):
    partition_filters = extract_plan_fields(
        get_query_plan(target_labels(spark, small_tables)), "PartitionFilters"
    )
    assert ["= 2024" in predicate for predicate in partition_filters] == [True, True]


def test_best_threshold_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_query_plan(best_threshold(spark, small_tables))
    assert extract_plan_fields(plan, "ReadSchema") == [
        "struct<modelo:string,probabilidade:double,taxa_observada:double>"
    ]
    assert (
        "LessThanOrEqual(probabilidade,1.0)"
        in extract_plan_fields(plan, "PushedFilters")[0]
    )


def test_trend_scenarios_use_single_shuffle(spark, small_tables):
    assert (
        get_query_plan(municipal_trend_scenarios(spark, small_tables)).count(
            ") Exchange"
        )
        == 1
    )


def test_holt_forecast_avoids_python_udfs_and_runs_grid_search_once(
    spark, small_tables
):
    plan = get_query_plan(holt_forecast(spark, small_tables))
    assert "Python" not in plan
    assert plan.count("transform(") == 1


def test_running_totals_keep_one_task_per_range_partition(
    spark, small_tables, many_slices
):
    partition_sizes = (
        roc_and_precision_recall_curves(spark, small_tables)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.5 * min(partition_sizes)
