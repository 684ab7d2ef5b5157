import json

import pytest

from letterlake.plans.base_table.jobs import analytical_base_table
from letterlake.plans.context import jobs as context
from letterlake.plans.exploration import jobs as exploration
from letterlake.plans.projection import pace
from tests.helpers import assert_matches_sql, result, collect_sorted


def make_response_page(*entries: tuple[str | None, dict]) -> str:
    series = [{"localidade": {"id": code}, "serie": values} for code, values in entries]
    return json.dumps([{"unidade": "x", "resultados": [{"series": series}]}])


def write_responses(sources, *bodies: str | None) -> None:
    rows = [
        {"id_resposta": response_id, "variavel": "populacao", "corpo": body}
        for response_id, body in enumerate(bodies)
    ]
    sources.write("agregados", rows)


def test_flatten_keeps_first_value_even_if_non_numeric(sources):
    write_responses(
        sources,
        make_response_page(
            ("a", {"2022": "..", "2010": "5"}),
            ("b", {}),
            ("b", {"2021": "-1.5"}),
            ("b", {"2022": "9"}),
        ),
        make_response_page(
            ("a", {"2022": "7"}), (None, {"2022": "7"}), ("c", {"2022": "1e3"})
        ),
    )
    actual = collect_sorted(
        sources.run(context.census_series_flatten), "id_municipio", "periodo", "valor"
    )
    assert actual == [("a", "2022", None), ("b", "2021", -1.5), ("c", "2022", None)]


def test_malformed_responses_are_dropped_entirely(sources):
    # These malformed responses are synthetic.
    valid_body = make_response_page(("a", {"2022": "1"}))
    schema_mismatch = valid_body[:-1] + ', {"resultados": 3}]'
    malformed = [
        valid_body[:-1],
        valid_body + " trailing",
        valid_body[1:-1],
        valid_body.replace('"', "'"),
        schema_mismatch,
        "<html>",
        "",
        None,
    ]
    write_responses(
        sources, *malformed, "\n" + make_response_page(("b", {"2022": "2"})) + " "
    )
    assert collect_sorted(
        sources.run(context.census_series_flatten), "id_municipio"
    ) == [("b",)]


@pytest.mark.parametrize(
    "job", [context.demography_outer_merge, context.municipal_context]
)
def test_snapshot_is_reused_unless_refresh_is_forced(sources, job):
    sources.write("localidades", [{"id": "007", "nome": "x"}])
    write_responses(sources, make_response_page(("007", {"2022": "5000"})))
    sources.run(job)
    write_responses(sources, make_response_page(("007", {"2022": "1"})))
    assert collect_sorted(sources.run(job), "id_municipio", "populacao_2022") == [
        ("007", 5000.0)
    ]
    assert collect_sorted(
        sources.run(job, force=True), "id_municipio", "populacao_2022"
    ) == [("007", 1.0)]


def test_base_table_keeps_first_duplicate_and_requires_both_years(sources):
    rows = [
        result(rate=40.0),
        result(rate=90.0),
        result(year=2024, rate=60.0),
        result(year=2024, rate=10.0),
    ]
    sources.write(
        "indicador_municipio", [*rows, result("0100002"), result("0100003", year=2024)]
    )
    base_df = sources.run(analytical_base_table)
    assert collect_sorted(
        base_df, "taxa_alf_2023", "taxa_alvo", "alfabetizado", "sigla_uf"
    ) == [(40.0, 60.0, 1, None)]
    assert_matches_sql(
        sources.run(exploration.rate_histogram), "rate_histogram", sources.folder
    )


def test_reports_handle_empty_base_table(sources):
    jobs = [
        exploration.null_profile,
        exploration.summary_statistics,
        exploration.rate_histogram,
        exploration.region_box_statistics,
        exploration.year_over_year_persistence,
        pace.pace_distribution,
        pace.priority_list,
    ]
    for job in jobs:
        assert_matches_sql(sources.run(job), job.__name__, sources.folder)
    assert (
        collect_sorted(sources.run(exploration.correlation_matrix), "n", "correlacao")
        == [(0, None)] * 289
    )


def test_response_partition_count_scales_with_input_size(spark, sources, monkeypatch):
    write_responses(
        sources, *[make_response_page((f"m{i}", {"2022": str(i)})) for i in range(40)]
    )
    file_size = (sources.folder / "agregados.parquet" / "part0.parquet").stat().st_size
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(context, "RESPONSE_BYTES_PER_TASK", (file_size + 1) / num_tasks)
    assert (
        context._read_api_responses(sources.workspace()).rdd.getNumPartitions()
        == num_tasks
    )
    assert collect_sorted(sources.run(context.census_series_flatten), "valor") == [
        (float(i),) for i in range(40)
    ]
