"""Incrementally update reward statistics and the policy from the decision stream.

Duplicates can arrive arbitrarily late and no decision may be dropped, so there is no watermark. The
deduplication state is partitioned by decision ID and stored in RocksDB, so it does not have to fit in memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterlake.operators import bandits
from letterlake.operators.bandits import ARM_COLUMN, Catalogue
from letterlake.sources import formats
from letterlake.sources.scratch import materialize
from letterlake.sources.workspace import Workspace
from letterlake.streaming.runner import FILES_PER_BATCH, catch_up, read_source_stream

STATISTICS_SCHEMA = "agente string, perfil bigint, id_intervencao bigint, n bigint, media double, desvio double"
POLICY_SCHEMA = "perfil bigint, decisoes bigint, id_intervencao bigint, ganho_esperado_pp double, proxima_intervencao bigint"

# Profiles are bucketed into a fixed number of partitions. Each micro-batch rewrites only the partitions that changed.
PROFILE_FOLDERS = 64
FOLDER_COL = "folder"


def read_profiles(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read the table maintained by `upsert_profiles`, which is empty before the first upsert."""
    schema = StructType(list(columns)).add(FOLDER_COL, "long")
    return formats.read_partitioned(
        spark, path, FOLDER_COL, schema, allow_empty=True
    ).drop(FOLDER_COL)


def upsert_profiles(current: DataFrame, path: str) -> None:
    """Replace the stored rows of each profile with new or changed rows in `current`, leaving other profiles unchanged.

    Changes are detected against the stored table rather than the previous micro-batch, so the upsert is
    idempotent: replaying a finished batch is a no-op, and replaying an interrupted one completes it.
    """
    partition_col = F.pmod("perfil", F.lit(PROFILE_FOLDERS)).alias(FOLDER_COL)
    existing_df = read_profiles(current.sparkSession, path, current.schema)
    changed_keys_df = materialize(current.subtract(existing_df).select("perfil"))
    merged_df = current.join(changed_keys_df, "perfil", "semi").unionByName(
        existing_df.join(changed_keys_df, "perfil", "anti")
    )
    changed_partitions_df = merged_df.select("*", partition_col).join(
        changed_keys_df.select(partition_col), FOLDER_COL, "semi"
    )
    formats.overwrite_partitions(materialize(changed_partitions_df), path, FOLDER_COL)


def _maintain_derived_table(
    stats_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    schema: str,
) -> DataFrame:
    """Upsert the result of `transform_fn` on the running statistics after each micro-batch and return the final table."""
    table_schema = StructType.fromDDL(schema)
    table_path = f"{folder}/table"

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_profiles(
            transform_fn(materialize(batch_df)).select(*table_schema.names), table_path
        )

    writer = stats_df.writeStream.outputMode("complete").foreachBatch(upsert_batch)
    catch_up(stats_df.sparkSession, writer, f"{folder}/checkpoint")
    return read_profiles(stats_df.sparkSession, table_path, table_schema)


def _stream_reward_statistics(
    workspace: Workspace, catalogue: Catalogue, files_per_batch: int, *group_cols: str
) -> DataFrame:
    decisions_df = read_source_stream(workspace, "decisoes", files_per_batch)
    return bandits.reward_statistics(
        bandits.filter_valid_decisions(decisions_df, catalogue, *group_cols),
        *group_cols,
    )


def stream_arm_statistics(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the cumulative reward count, mean and standard deviation per agent, profile and intervention."""
    workspace = Workspace.open(spark, source_dir)
    catalogue = Catalogue.of(workspace.source("intervencoes"))
    stats_df = _stream_reward_statistics(
        workspace, catalogue, files_per_batch, "agente"
    )
    return _maintain_derived_table(
        stats_df,
        lambda df: df,
        workspace.path("streams/arm_statistics"),
        STATISTICS_SCHEMA,
    )


def stream_policy_upsert(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert each profile's recommended (greedy) and next (UCB) intervention and return the policy table."""
    workspace = Workspace.open(spark, source_dir)
    catalogue = Catalogue.of(workspace.source("intervencoes"))

    def build_policy(batch_df: DataFrame) -> DataFrame:
        next_arm_df = bandits.ucb_policy(batch_df, catalogue)
        next_arm_df = next_arm_df.select(
            "perfil", F.col(ARM_COLUMN).alias("proxima_intervencao")
        )
        return bandits.greedy_policy(batch_df, catalogue).join(next_arm_df, "perfil")

    stats_df = _stream_reward_statistics(workspace, catalogue, files_per_batch)
    return _maintain_derived_table(
        stats_df, build_policy, workspace.path("streams/policy"), POLICY_SCHEMA
    )
