import os
from functools import cache, partial
from pathlib import Path

import pytest

from letterlake.session import build_session
from letterlake.sources.workspace import WORKSPACE_SETTING
from tests.awkward_tables import fill
from tests.helpers import SourceTables, to_pandas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def shared_tables() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("awkward")
    sources = SourceTables(spark, base_dir / "sources", base_dir / "workspace")
    fill(sources)
    return str(sources.folder)


@pytest.fixture(scope="module", params=["shared", "awkward"])
def tables(request) -> str:
    """Parametrize tests over the shared dataset and the generated edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def results(spark):
    """Return a function that runs a job on a source directory and caches the result for the test session."""
    return cache(lambda job, tables: to_pandas(job(spark, tables)))


@pytest.fixture(scope="module")
def result_of(results, tables):
    return partial(results, tables=tables)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def sources(spark, tmp_path, configure) -> SourceTables:
    """Provide empty source tables for the test to populate, with an isolated workspace."""
    configure(WORKSPACE_SETTING, tmp_path / "workspace")
    return SourceTables(spark, tmp_path / "sources", tmp_path / "workspace")
