"""Manage the workspace directory that stores all outputs derived from one set of source tables."""

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from letterlake.errors import WorkspaceMismatchError
from letterlake.sources import files, formats
from letterlake.sources.schemas import SOURCE_COLUMNS, as_ddl
from letterlake.sources.scratch import materialize, get_scratch_dir

WORKSPACE_SETTING = "spark.letterlake.workspace"

_table_locks: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a fully written table, as recorded in its manifest."""

    path: str
    version: str
    schema: StructType
    run_day: str
    rebuilt: bool


@dataclass(frozen=True)
class Workspace:
    """Per-run access to the source tables and to the tables, models and reports stored under `root`."""

    spark: SparkSession
    source_dir: str
    root: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> Self:
        """Open the workspace at `spark.letterlake.workspace`, which is bound to its source directory on first use.

        If the setting is unset, jobs in the same application that read the same unchanged sources share a
        directory under `spark.checkpoint.dir`.
        """
        source_dir = str(source_dir).rstrip("/")
        root = spark.conf.get(WORKSPACE_SETTING, None)
        if not root:
            source_glob = (
                source_dir + "/{" + ",".join(SOURCE_COLUMNS) + "}.{parquet,csv}"
            )
            return cls(
                spark,
                source_dir,
                f"{get_scratch_dir(spark)}/workspace-{files.fingerprint(spark, source_glob)}",
            )

        manifest_path = f"{root}/manifests/sources.json"
        source_uri = files.as_uri(spark, source_dir)
        with _table_locks.setdefault(manifest_path, threading.Lock()):
            recorded_uri = files.read_json(spark, manifest_path).get("folder")
            if recorded_uri is None:
                files.write_json(spark, manifest_path, {"folder": source_uri})
            elif recorded_uri != source_uri:
                raise WorkspaceMismatchError(
                    f"{root} was built from {recorded_uri}; name another workspace for {source_uri}"
                )
        return cls(spark, source_dir, root)

    @property
    def run_day(self) -> str:
        return f"{self.run_time:%Y%m%d}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique, timestamped path under `name`."""
        return self.path(f"{name}/{self.run_time:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}")

    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def source(self, name: str) -> DataFrame:
        """Read a source table with its declared schema. Results and targets use the publisher's CSV file if present."""
        columns = SOURCE_COLUMNS[name]
        csv_path = f"{self.source_dir}/{name}.csv"
        if "linha" in columns and files.exists(self.spark, csv_path):
            return formats.read_published_csv(self.spark, csv_path, columns)
        return self.spark.read.schema(as_ddl(columns)).parquet(self.source_path(name))

    def ensure(
        self,
        name: str,
        write_fn: Callable[[str], StructType],
        inputs: Sequence[StoredTable] = (),
        force: bool = False,
    ) -> StoredTable:
        """Build the table with `write_fn(path)`, which returns its schema, if it is missing or stale or `force` is set.

        The manifest is cleared before the write and committed afterwards, so a partially written table
        from an interrupted run is never treated as complete.
        """
        path = self.path(name)
        manifest_path = self.path(f"manifests/{name}.json")
        input_versions = [table.version for table in inputs]
        with _table_locks.setdefault(path, threading.Lock()):
            manifest = files.read_json(self.spark, manifest_path)
            needs_rebuild = force or manifest.get("inputs") != input_versions
            if needs_rebuild:
                if manifest:
                    files.write_json(self.spark, manifest_path, {})
                schema = write_fn(path).jsonValue()
                manifest = {
                    "version": uuid.uuid4().hex,
                    "inputs": input_versions,
                    "run_day": self.run_day,
                    "schema": schema,
                }
                files.write_json(self.spark, manifest_path, manifest)
        schema = StructType.fromJson(manifest["schema"])
        return StoredTable(
            path, manifest["version"], schema, manifest["run_day"], needs_rebuild
        )

    def snapshot(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        inputs: Sequence[StoredTable] = (),
        force: bool = False,
    ) -> StoredTable:
        """Persist an unpartitioned Parquet table, calling `build_fn` only if the table needs to be written."""

        def write_table(path: str) -> StructType:
            df = build_fn()
            formats.replace_table(df, path)
            return df.schema

        return self.ensure(name, write_table, inputs, force)

    def read(self, table: StoredTable) -> DataFrame:
        """Read a stored table, which may be empty."""
        return self.spark.read.schema(table.schema).parquet(table.path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame, write it as the CSV report `name`, and return it."""
        result_df = materialize(df)
        formats.write_csv(result_df, self.path(f"reports/{name}"))
        return result_df

    def publish_json(self, name: str, document: dict) -> None:
        files.write_json(self.spark, self.path(f"reports/{name}.json"), document)
