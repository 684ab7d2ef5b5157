"""Helpers for reading Parquet tables as streams and running queries with the `availableNow` trigger."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from letterlake.sources.formats import PARQUET_OPTIONS, concurrent_output_writers
from letterlake.sources.schemas import SOURCE_COLUMNS, as_ddl
from letterlake.sources.workspace import Workspace

# Limits the work lost if a query is interrupted. All files are still read, in as many micro-batches as needed.
FILES_PER_BATCH = 10_000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet table's existing and new files. `path` may be a directory or a single file."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches only that file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def read_source_stream(
    workspace: Workspace, name: str, files_per_batch: int
) -> DataFrame:
    return read_table_stream(
        workspace.spark,
        workspace.source_path(name),
        as_ddl(SOURCE_COLUMNS[name]),
        files_per_batch,
    )


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    The setting is session-wide and each query copies it at startup, so a lock serializes query starts.
    """
    with _query_start_lock:
        if spark.conf.get(STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_SETTING)


def catch_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    with _rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_table(
    rows: DataFrame, folder: str, partition: str | None = None
) -> DataFrame:
    """Append the stream to the table under `folder` and return that table.

    The file sink records committed micro-batches in a metadata log that readers use, so replayed batches and
    files left by failed batches never produce duplicates.
    """
    writer = rows.writeStream.format("parquet").options(
        **PARQUET_OPTIONS, path=f"{folder}/table"
    )
    with concurrent_output_writers(rows.sparkSession):
        catch_up(
            rows.sparkSession,
            writer.partitionBy(partition) if partition else writer,
            f"{folder}/checkpoint",
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")
