from types import SimpleNamespace

import pytest

from letterlake.errors import WorkspaceMismatchError
from letterlake.sources import files, formats
from letterlake.sources.scratch import get_scratch_dir, temporary_folder
from letterlake.sources.workspace import Workspace
from tests.helpers import SourceTables, result, collect_sorted


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_dir(spark)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_workspace_changes_when_sources_change(spark, tmp_path):
    sources = SourceTables(spark, tmp_path / "sources", tmp_path / "unused")
    initial_root = sources.workspace().root
    assert sources.workspace().root == initial_root
    sources.write("indicador_municipio", [result()])
    assert sources.workspace().root != initial_root


def test_configured_workspace_rejects_different_source_dir(
    spark, sources, small_tables
):
    assert (
        sources.workspace().root
        == Workspace.open(spark, f"file://{sources.folder}/").root
    )
    with pytest.raises(WorkspaceMismatchError, match=str(sources.folder)):
        Workspace.open(spark, small_tables)


def test_temporary_folder_is_under_scratch_dir_and_deleted_on_exit(spark):
    with temporary_folder(spark) as temp_dir:
        files.write_bytes(spark, f"{temp_dir}/note", b"")
    assert temp_dir.startswith(get_scratch_dir(spark))
    assert not files.exists(spark, temp_dir)


def test_snapshot_rebuilds_on_upstream_change_or_corrupt_manifest(spark, tmp_path):
    workspace = Workspace(spark, "unused", str(tmp_path))

    def derived_was_rebuilt(force_upstream: bool = False) -> bool:
        base = workspace.snapshot("base", lambda: spark.range(3), force=force_upstream)
        return workspace.snapshot(
            "derived", lambda: workspace.read(base), [base]
        ).rebuilt

    assert [
        derived_was_rebuilt(),
        derived_was_rebuilt(),
        derived_was_rebuilt(force_upstream=True),
    ] == [True, False, True]
    files.write_bytes(spark, workspace.path("manifests/derived.json"), b'{"vers')
    assert derived_was_rebuilt()


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    rows = [(' a, "b"\\ ', 0.1 + 0.2), ("007", None), ("two\nlines", 1e-300)]
    df = spark.createDataFrame(rows, "name string, value double")
    formats.write_csv(df, str(tmp_path / "out"))
    assert (
        collect_sorted(formats.read_csv(spark, str(tmp_path / "out"), df.schema))
        == rows
    )
