"""Validate streaming municipal results and route them to the pass or quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.operators.quality import split_valid_invalid
from letterlake.operators.reshaping import union_all
from letterlake.plans.lake.entities import MUNICIPAL_RESULTS
from letterlake.plans.lake.layers import QUARANTINE_PARTITION_COL
from letterlake.session import run_concurrently
from letterlake.sources.workspace import Workspace
from letterlake.streaming.runner import (
    FILES_PER_BATCH,
    append_table,
    read_source_stream,
)


def stream_silver_routing(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append each new result exactly once to the pass or quarantine table and return the union of both tables.

    Hashing, standardisation and validation rules match the batch pipeline. Writes are append-only, so a
    late-arriving row is added to its year's partition instead of overwriting it.
    """
    workspace = Workspace.open(spark, source_dir)
    raw_df = read_source_stream(workspace, MUNICIPAL_RESULTS.name, files_per_batch)
    bronze_df = MUNICIPAL_RESULTS.to_bronze(raw_df, workspace.run_time)
    valid_df, invalid_df = split_valid_invalid(
        MUNICIPAL_RESULTS.to_silver(bronze_df, workspace.run_time)
    )
    sinks = {
        "pass": (valid_df, "ano"),
        "quarantine": (
            invalid_df.withColumn(QUARANTINE_PARTITION_COL, F.lit(workspace.run_day)),
            QUARANTINE_PARTITION_COL,
        ),
    }
    append_jobs = [
        partial(
            append_table,
            df,
            workspace.path(f"streams/results/{sink_name}"),
            partition_col,
        )
        for sink_name, (df, partition_col) in sinks.items()
    ]
    columns = [
        "linha",
        "ano",
        "id_municipio",
        "_record_hash",
        "rede_desc",
        "taxa_alfabetizacao",
    ]
    return union_all(
        table_df.select(*columns, F.lit(sink_name).alias("destino"))
        for sink_name, table_df in zip(
            sinks, run_concurrently(spark, append_jobs), strict=True
        )
    )
