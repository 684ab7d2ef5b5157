from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from letterlake.errors import MissingDataError
from letterlake.plans.lake import jobs
from letterlake.plans.lake.entities import MUNICIPAL_RESULTS, STATE_RESULTS
from letterlake.plans.lake.layers import MUNICIPAL_RANKING, Lake
from letterlake.sources import formats
from letterlake.sources.schemas import DELIVERY_COLUMNS, TARGET_COLUMNS
from letterlake.sources.workspace import Workspace
from tests.helpers import list_parquet_files, read_json_report, result, collect_sorted


def rebuild_silver(lake: Lake) -> None:
    lake.bronze(MUNICIPAL_RESULTS, force=True)
    lake.silver(MUNICIPAL_RESULTS)


def test_csv_ingest_maps_columns_by_position_and_nulls_malformed_fields(sources):
    # These malformed files are synthetic.
    files = {
        "007": '﻿ano,code\r\n2025,"0100001",2,03,"61,5",700.5\r\n\r\n2025, 01 ,x,"",n/d,NaN\r\n2025',
        "a b/c=%.csv": "header\n2024,0100002,2,3,5f,1e2" + ",9" * 12 + "\n,0100003\n",
        "1.50": "header only\n",
    }
    sources.write(
        "remessas",
        [{"nome_arquivo": name, "conteudo": text} for name, text in files.items()],
    )
    for _ in range(2):
        assert collect_sorted(
            sources.run(jobs.bronze_csv_ingest).drop("_record_hash")
        ) == [
            (2024, "0100002", 2, "3", None, 100.0, "a b/c=%.csv"),
            (2025, None, None, None, None, None, "007"),
            (2025, " 01 ", None, None, None, None, "007"),
            (2025, "0100001", 2, "03", None, 700.5, "007"),
        ]


@pytest.mark.parametrize("name", ["007", "", "São João+1.csv"])
def test_csv_ingest_preserves_source_file_names(sources, name):
    sources.write("remessas", [{"nome_arquivo": name, "conteudo": "header\n2025"}])
    assert collect_sorted(sources.run(jobs.bronze_csv_ingest), "_source_file") == [
        (name,)
    ]


def test_published_csv_maps_columns_by_header_and_preserves_row_order(
    sources, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    header = ["sigla_uf", "ano", *TARGET_COLUMNS]
    lines = [",".join(header), *[f"{i:03d},2024,Pública,{i / 4}" for i in range(200)]]
    (sources.folder / "meta_uf.csv").write_text("\n".join(lines), encoding="utf-8")
    rows = collect_sorted(
        sources.run(jobs.gold_national_comparison), "linha", "sigla_uf", "taxa_uf"
    )
    assert [row[1:] for row in rows] == [(f"{i:03d}", i / 4) for i in range(200)]
    assert len({row[0] for row in rows}) == 200


def test_csv_ingest_limits_number_of_landing_folders(sources):
    names = [f"_{i}.csv.gz" for i in range(100)]
    sources.write(
        "remessas",
        [{"nome_arquivo": name, "conteudo": "header\n2025"} for name in names],
    )
    assert collect_sorted(sources.run(jobs.bronze_csv_ingest), "_source_file") == [
        (name,) for name in sorted(names)
    ]
    landed_paths = list((sources.root / "landing").rglob("landed-*"))
    assert (
        len({path.parent for path in landed_paths})
        <= formats.NUM_LANDING_FOLDERS
        < len(landed_paths)
    )


def test_csv_ingest_returns_no_rows_for_empty_input(sources):
    assert sources.run(jobs.bronze_csv_ingest).isEmpty()


def test_reads_plain_folder_of_csv_files(spark, tmp_path):
    (tmp_path / "march.csv").write_text("header\n2025,0100001\n")
    df = formats.read_delivered_csv(spark, str(tmp_path), DELIVERY_COLUMNS)
    assert collect_sorted(df, "ano", "id_municipio", "_source_file") == [
        (2025, "0100001", "march.csv")
    ]


def test_bronze_ingest_overwrites_only_incoming_year_partitions(sources):
    sources.write(
        "indicador_municipio", [result(year=2022), result(year=2023), result(year=None)]
    )
    sources.run(jobs.bronze_ingest)
    partition_2022 = sources.root / "lake/bronze/indicador_municipio/ano=2022"
    files_before = list_parquet_files(partition_2022)

    sources.write("indicador_municipio", [result(year=2023, rate=70.0)])
    assert collect_sorted(
        sources.run(jobs.bronze_ingest), "ano", "taxa_alfabetizacao"
    ) == [(2022, 50.0), (2023, 70.0)]
    assert list_parquet_files(partition_2022) == files_before


def test_rates_are_rounded_before_validation(sources):
    sources.write(
        "indicador_municipio", [result(rate=rate) for rate in (100.004, 100.01, None)]
    )
    lake = Lake(sources.workspace())
    assert collect_sorted(
        lake.read_silver(MUNICIPAL_RESULTS), "taxa_alfabetizacao"
    ) == [(100.0,)]
    assert collect_sorted(
        lake.read_quarantine(MUNICIPAL_RESULTS), "linha", "_dq_taxa_valida"
    ) == [(2, False), (3, False)]


def test_spark_ml_scoring_works_after_validation_in_same_session(spark, sources):
    # In Spark 4.1.2 an Observation makes the session, and so every model with a training summary, non-serializable.
    sources.write("indicador_municipio", [result(), result(rate=101.0)])
    Lake(Workspace.open(spark, sources.folder)).silver(MUNICIPAL_RESULTS)
    df = spark.range(10).selectExpr(
        "int(id > 4) AS label", "array(double(id)) AS features"
    )
    df = df.withColumn("features", array_to_vector("features"))
    assert len(LogisticRegression(maxIter=2).fit(df).transform(df).collect()) == 10


def test_quarantine_keeps_latest_run_per_day(spark, sources):
    workspace = sources.workspace()
    lake_today = Lake(workspace)
    lake_tomorrow = Lake(
        replace(workspace, run_time=workspace.run_time + timedelta(days=1))
    )
    sources.write("indicador_municipio", [result()])
    rebuild_silver(lake_today)
    assert not (sources.root / "lake/silver/quarantine").exists()

    def read_quarantined_rates() -> list[tuple]:
        return collect_sorted(
            spark.read.parquet(lake_today.quarantine_path(MUNICIPAL_RESULTS)),
            "taxa_alfabetizacao",
        )

    for lake, rate in [(lake_today, -1.0), (lake_today, -2.0), (lake_tomorrow, -3.0)]:
        sources.write("indicador_municipio", [result(rate=rate)])
        rebuild_silver(lake)
    assert read_quarantined_rates() == [(-3.0,), (-2.0,)]
    assert lake_tomorrow.read_silver(MUNICIPAL_RESULTS, allow_empty=True).isEmpty()

    sources.write("indicador_municipio", [result()])
    rebuild_silver(lake_tomorrow)
    assert read_quarantined_rates() == [(-2.0,)]


def test_empty_sources_are_reported_but_raise_on_read(sources):
    sources.write(
        "indicador_municipio",
        [result(), result(year=None), result(code="1", year=2031, rate=None)],
    )
    report = {
        row[0]: row[1:] for row in collect_sorted(sources.run(jobs.quarantine_report))
    }
    assert report.pop("indicador_municipio") == (3, 1, 1, 1, 1, 1, 1)
    assert list(report.values()) == [(0,) * 7] * 4
    with pytest.raises(MissingDataError, match="no partition"):
        Lake(sources.workspace()).read_silver(STATE_RESULTS)
    with pytest.raises(MissingDataError, match="no partition"):
        sources.run(jobs.silver_validate)


def test_lake_build_reuses_complete_output_and_recovers_from_partial_write(
    spark, sources, small_tables, monkeypatch
):
    def build(**options) -> tuple[list, str]:
        rows = collect_sorted(jobs.lake_build(spark, small_tables, **options))
        return (
            rows,
            read_json_report(Workspace.open(spark, small_tables), "lake_build")[
                "status"
            ],
        )

    inventory, status = build()
    files_before = list_parquet_files(sources.root / "lake")
    assert status == "rebuilt"
    assert build() == (inventory, "reused")
    assert list_parquet_files(sources.root / "lake") == files_before

    def fail_after_partial_write(df, path, by=None):
        df.limit(1).write.parquet(path, mode="overwrite", partitionBy=by)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(formats, "replace_table", fail_after_partial_write)
        build(force=True)
    assert build() == (inventory, "rebuilt")


def test_read_gold_builds_only_required_upstream_tables(sources):
    sources.write(
        "estados",
        [{"codigo_uf": "01", "sigla_uf": "AA"}, {"codigo_uf": "02", "sigla_uf": "BB"}],
    )
    rates = {
        "0100001": 80.0,
        "0100002": 80.0,
        "0100003": 10.0,
        "0200001": 5.0,
        "9900001": 5.0,
    }
    sources.write(
        "indicador_municipio", [result(code, rate=rate) for code, rate in rates.items()]
    )
    ranking_df = Lake(sources.workspace()).read_gold(MUNICIPAL_RANKING)
    assert collect_sorted(ranking_df, "linha", "ranking_uf", "percentil_uf") == [
        (1, 1, 1.0),
        (2, 1, 1.0),
        (3, 3, 0.0),
        (4, 1, None),
        (5, None, None),
    ]
    assert [path.name for path in (sources.root / "lake/bronze").iterdir()] == [
        "indicador_municipio"
    ]


def test_year_partition_overwrite_is_idempotent(sources):
    batch_years = [(1, 2021), (1, 2022), (2, 2022), (2, 2022), (3, None)]
    sources.write(
        "indicador_municipio",
        [result(year=year, lote=batch) for batch, year in batch_years],
    )
    for _ in range(2):
        assert collect_sorted(sources.run(jobs.year_partition_overwrite), "linha") == [
            (1,),
            (3,),
            (4,),
        ]


def test_year_partition_overwrite_starts_from_empty_table(sources):
    for year in (2021, 2024):
        sources.write("indicador_municipio", [result(year=year)])
        assert collect_sorted(sources.run(jobs.year_partition_overwrite), "ano") == [
            (year,)
        ]
