import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
from letterlake.operators.joins import BROADCAST_SETTING
from letterlake.sources.workspace import WORKSPACE_SETTING
from letterlake.streaming import decisions
from letterlake.streaming.routing import stream_silver_routing
from letterlake.streaming.scoring import stream_risk_scoring
from tests.helpers import (
    assert_matches_sql,
    list_parquet_files,
    result,
    collect_sorted,
    to_pandas,
)


def make_decision(
    decision_id: int, profile: int, intervention_id: int, reward: float
) -> dict:
    event_time = datetime(2025 - decision_id, 1, 1)
    row = {
        "id_decisao": decision_id,
        "agente": "UCB",
        "perfil": profile,
        "id_intervencao": intervention_id,
    }
    return row | {
        "recompensa": reward,
        "decidido_em": event_time,
        "registrado_em": event_time,
    }


@pytest.fixture
def log(sources):
    sources.write(
        "intervencoes",
        [
            {"id_intervencao": i, "nome": f"aid {i}", "custo_relativo": 1.0}
            for i in (1, 2)
        ],
    )
    sources.write(
        "decisoes", [make_decision(1, 0, 1, 2.0), make_decision(2, 1, 1, 1.0)]
    )
    return sources


def test_deduplicates_redelivered_decisions_after_restart(log):
    log.run(decisions.stream_arm_statistics)
    log.write(
        "decisoes", [make_decision(1, 0, 1, 2.0), make_decision(3, 0, 1, 4.0)], part=1
    )
    log.write("decisoes", [make_decision(3, 0, 1, 4.0)], part=2)
    stats_df = log.run(decisions.stream_arm_statistics, files_per_batch=1)
    assert collect_sorted(stats_df) == [
        ("UCB", 0, 1, 2, 3.0, 1.0),
        ("UCB", 1, 1, 1, 1.0, 0.0),
    ]


def test_stream_resumes_from_checkpoint_of_previous_application(log):
    spark_conf = {WORKSPACE_SETTING: str(log.root), "spark.sql.shuffle.partitions": "2"}
    previous_app_script = (
        "from letterlake.session import build_session\n"
        "from letterlake.streaming.decisions import stream_arm_statistics\n"
        f"stream_arm_statistics(build_session('local[2]', {spark_conf!r}), {str(log.folder)!r})"
    )
    subprocess.run(
        [sys.executable, "-c", previous_app_script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    # Empty the first file so its decisions can only be recovered from the checkpointed state.
    log.write("decisoes", [])
    log.write(
        "decisoes",
        [
            make_decision(1, 0, 1, 2.0),
            make_decision(3, 0, 1, 4.0),
            make_decision(4, 1, 1, 3.0),
        ],
        part=1,
    )
    stats_df = log.run(decisions.stream_arm_statistics)
    assert collect_sorted(stats_df) == [
        ("UCB", 0, 1, 2, 3.0, 1.0),
        ("UCB", 1, 1, 2, 2.0, 1.0),
    ]


def test_batch_replay_is_idempotent_and_preserves_other_partitions(log, monkeypatch):
    log.run(decisions.stream_policy_upsert)
    table_path = log.root / "streams/policy/table"
    other_partition_files = list_parquet_files(table_path / "folder=1")
    assert other_partition_files
    log.write("decisoes", [make_decision(3, 0, 2, 5.0)], part=1)
    original_upsert = decisions.upsert_profiles

    def upsert_then_fail(updates_df, path):
        original_upsert(updates_df, path)
        raise InterruptedError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(decisions, "upsert_profiles", upsert_then_fail)
        log.run(decisions.stream_policy_upsert)
    files_before_replay = list_parquet_files(table_path)

    assert collect_sorted(log.run(decisions.stream_policy_upsert)) == [
        (0, 2, 2, 5.0, 2),
        (1, 1, 1, 1.0, 2),
    ]
    assert (
        list_parquet_files(table_path) == files_before_replay >= other_partition_files
    )


def test_upsert_bounds_partition_count_and_preserves_other_profiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decisions, "PROFILE_FOLDERS", 4)
    profiles_df = spark.range(-10, 10, numPartitions=1).selectExpr(
        "id AS perfil", "1 AS n"
    )
    decisions.upsert_profiles(profiles_df, str(tmp_path))
    other_partition_files = list_parquet_files(tmp_path / "folder=0")

    decisions.upsert_profiles(
        profiles_df.where("perfil = -3").selectExpr("perfil", "2 AS n"), str(tmp_path)
    )
    stored_df = decisions.read_profiles(spark, str(tmp_path), profiles_df.schema)
    assert sorted(collect_sorted(stored_df)) == [
        (profile, 2 if profile == -3 else 1) for profile in range(-10, 10)
    ]
    assert len(list(tmp_path.glob("folder=*"))) == 4
    assert list_parquet_files(tmp_path / "folder=0") == other_partition_files


def test_streams_without_valid_rows_return_empty_tables(sources):
    assert sources.run(decisions.stream_policy_upsert).isEmpty()
    assert sources.run(stream_silver_routing).isEmpty()


def test_late_arriving_results_are_added_to_their_year(sources):
    sources.write("indicador_municipio", [result(year=2022), result(year=2024)])
    sources.run(stream_silver_routing)
    sources.write("indicador_municipio", [result(year=2022), result(year=None)], part=1)
    sources.write("indicador_municipio", [result(rate=101.0)], part=2)
    assert_matches_sql(
        sources.run(stream_silver_routing, files_per_batch=1),
        "stream_silver_routing",
        sources.folder,
    )
