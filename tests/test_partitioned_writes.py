"""Test that partitioned writes use concurrent output writers to avoid a per-task sort."""

from letterlake.sources import formats
from letterlake.streaming import runner
from tests.helpers import collect_sorted


def make_yearly_rows(spark):
    return spark.range(0, 200, 1, 1).selectExpr("id", "int(2020 + id % 5) AS ano")


def get_write_plans(spark, folder) -> list[str]:
    """Return the physical plans of completed batch writes to `folder`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    return [plan for plan in plans if f"Arguments: file:{folder}" in plan]


def test_partitioned_writes_do_not_sort(spark, tmp_path):
    formats.replace_table(make_yearly_rows(spark), str(tmp_path / "whole"), "ano")
    formats.overwrite_partitions(
        make_yearly_rows(spark), str(tmp_path / "parts"), "ano"
    )
    assert ["Sort" in plan for plan in get_write_plans(spark, tmp_path)] == [
        False,
        False,
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "parts"))
    ) == collect_sorted(make_yearly_rows(spark))


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(formats, "OPEN_FILES", 2)
    formats.replace_table(make_yearly_rows(spark), str(tmp_path / "table"), "ano")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_sorted(make_yearly_rows(spark))


def test_session_config_is_restored_after_last_writer_exits(spark, configure):
    first_context = formats.concurrent_output_writers(spark)
    second_context = formats.concurrent_output_writers(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(formats.MAX_WRITERS_SETTING) == str(formats.OPEN_FILES)
    assert spark.conf.get(formats.MAX_WRITERS_SETTING, None) is None
    configure(formats.MAX_WRITERS_SETTING, 3)
    with formats.concurrent_output_writers(spark):
        assert spark.conf.get(formats.MAX_WRITERS_SETTING) == "3"
    assert spark.conf.get(formats.MAX_WRITERS_SETTING) == "3"


def test_streaming_append_enables_concurrent_writers_while_running(
    spark, tmp_path, monkeypatch
):
    observed_settings = []
    original_catch_up = runner.catch_up

    def catch_up_spy(*args) -> None:
        original_catch_up(*args)
        observed_settings.append(spark.conf.get(formats.MAX_WRITERS_SETTING))

    monkeypatch.setattr(runner, "catch_up", catch_up_spy)
    make_yearly_rows(spark).write.parquet(str(tmp_path / "source"))
    stream_df = runner.read_table_stream(
        spark, str(tmp_path / "source"), "id bigint, ano int", 1
    )
    assert collect_sorted(
        runner.append_table(stream_df, str(tmp_path / "stream"), "ano")
    ) == collect_sorted(make_yearly_rows(spark))
    assert observed_settings == [str(formats.OPEN_FILES)]
