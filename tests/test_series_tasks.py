"""Test that the number of time series per task stays bounded as the data grows."""

from letterlake.learning import arrays
from letterlake.plans.projection.series import holt_forecast
from tests.helpers import get_query_plan, result, collect_sorted


def test_series_are_repartitioned_into_bounded_tasks_before_aggregation(
    sources, monkeypatch
):
    codes = [f"01{i:05}" for i in range(400)]
    upward_trend_rows = [
        result(code, year, year - 1980.0)
        for code in codes
        for year in range(2021, 2025)
    ]
    sources.write("indicador_municipio", upward_trend_rows)
    monkeypatch.setattr(arrays, "MAX_TASK_ROWS", 100)
    forecast_df = sources.run(holt_forecast)
    plan = get_query_plan(forecast_df)
    assert plan.index(") Exchange") < plan.index(") HashAggregate")
    assert max(forecast_df.rdd.glom().map(len).collect()) <= 50
    assert collect_sorted(forecast_df, "id_municipio", "metodo", "projecao_2030") == [
        (code, "holt", 50.0) for code in codes
    ]
