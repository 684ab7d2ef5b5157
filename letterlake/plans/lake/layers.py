"""Bronze, silver and gold lake layers. Each table is built on demand from the persisted upstream layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterlake.operators.quality import split_valid_invalid
from letterlake.plans.lake import views
from letterlake.plans.lake.entities import (
    COUNTRY_TARGETS,
    ENTITIES,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_RESULTS,
    STATE_TARGETS,
    Entity,
)
from letterlake.session import run_concurrently
from letterlake.sources import files, formats
from letterlake.sources.workspace import StoredTable, Workspace

QUARANTINE_PARTITION_COL = "anomesdia"


@dataclass(frozen=True)
class GoldView:
    """A gold view definition. `build` takes the silver tables of `entities`, then the source tables in `lookups`."""

    name: str
    build: Callable[..., DataFrame]
    entities: tuple[Entity, ...]
    lookups: tuple[str, ...] = ()


INDICATOR_VS_TARGET = GoldView(
    "gold_indicator_vs_target",
    views.indicator_vs_target,
    (MUNICIPAL_RESULTS, MUNICIPAL_TARGETS),
)
STATE_EVOLUTION = GoldView(
    "gold_state_evolution", views.state_evolution, (STATE_RESULTS,)
)
MUNICIPAL_RANKING = GoldView(
    "gold_municipal_ranking",
    views.municipal_ranking,
    (MUNICIPAL_RESULTS,),
    ("estados",),
)
NATIONAL_COMPARISON = GoldView(
    "gold_national_comparison",
    views.national_comparison,
    (STATE_TARGETS, COUNTRY_TARGETS),
)

GOLD_VIEWS = (
    INDICATOR_VS_TARGET,
    STATE_EVOLUTION,
    MUNICIPAL_RANKING,
    NATIONAL_COMPARISON,
)


class Lake:
    """Builds and reads the lake tables of a workspace.

    A fully written table is reused unless a rebuild is forced or its upstream layer has since been rewritten.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    def bronze(self, entity: Entity, force: bool = False) -> StoredTable:
        """Ingest the entity's source, overwriting only the year partitions present in it."""

        def write(path: str) -> StructType:
            bronze_df = entity.to_bronze(
                self.workspace.source(entity.name), self.workspace.run_time
            )
            formats.overwrite_partitions(bronze_df, path, "ano")
            return bronze_df.schema

        return self.workspace.ensure(f"lake/bronze/{entity.name}", write, force=force)

    def silver(self, entity: Entity, force: bool = False) -> StoredTable:
        """Validate all bronze rows, writing valid ones to silver and invalid ones to today's quarantine partition."""
        bronze = self.bronze(entity)

        def write(path: str) -> StructType:
            valid_df, invalid_df = split_valid_invalid(
                entity.to_silver(self.workspace.read(bronze), self.workspace.run_time)
            )
            writes = [
                partial(formats.replace_table, valid_df, path, "ano"),
                partial(self._quarantine, entity, invalid_df),
            ]
            run_concurrently(self.spark, writes)
            return valid_df.schema

        return self.workspace.ensure(
            f"lake/silver/pass/{entity.name}", write, [bronze], force
        )

    def gold(self, view: GoldView, force: bool = False) -> StoredTable:
        """Build the view from the silver tables, overwriting only the year partitions present in the result."""
        inputs = self.for_each(self.silver, view.entities)

        def write(path: str) -> StructType:
            gold_df = view.build(
                *map(self.workspace.read, inputs),
                *map(self.workspace.source, view.lookups),
            )
            gold_df = gold_df.withColumn(
                "_gold_processed_at", F.lit(self.workspace.run_time)
            )
            formats.overwrite_partitions(gold_df, path, "ano")
            return gold_df.schema

        return self.workspace.ensure(f"lake/gold/{view.name}", write, inputs, force)

    def for_each(
        self,
        build_table: Callable[..., StoredTable],
        tables: Sequence,
        force: bool = False,
    ) -> list[StoredTable]:
        """Run `bronze`, `silver` or `gold` for several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(build_table, table, force) for table in tables]
        )

    def build(self, force: bool = False) -> bool:
        """Build all missing or stale tables, re-ingesting the sources if forced. Return whether any were written."""
        tables = self.for_each(self.bronze, ENTITIES, force)
        tables += self.for_each(self.gold, GOLD_VIEWS)
        return any(table.rebuilt for table in tables)

    def read_silver(self, entity: Entity, allow_empty: bool = False) -> DataFrame:
        table = self.silver(entity)
        return formats.read_partitioned(
            self.spark, table.path, "ano", table.schema, allow_empty
        )

    def read_gold(self, view: GoldView, allow_empty: bool = False) -> DataFrame:
        table = self.gold(view)
        return formats.read_partitioned(
            self.spark, table.path, "ano", table.schema, allow_empty
        )

    def read_quarantine(self, entity: Entity) -> DataFrame:
        """Return the rows quarantined by the run that wrote the current silver table."""
        silver = self.silver(entity)
        schema = StructType(list(silver.schema)).add(QUARANTINE_PARTITION_COL, "string")
        quarantine_df = formats.read_partitioned(
            self.spark,
            self.quarantine_path(entity),
            QUARANTINE_PARTITION_COL,
            schema,
            True,
        )
        return quarantine_df.filter(
            F.col(QUARANTINE_PARTITION_COL) == silver.run_day
        ).drop(QUARANTINE_PARTITION_COL)

    def quarantine_path(self, entity: Entity) -> str:
        return self.workspace.path(f"lake/silver/quarantine/{entity.name}")

    def _quarantine(self, entity: Entity, invalid_df: DataFrame) -> None:
        # Skip the write if there are no invalid rows, unless an earlier run today left a partition to overwrite.
        partition_path = f"{self.quarantine_path(entity)}/{QUARANTINE_PARTITION_COL}={self.workspace.run_day}"
        if files.exists(self.spark, partition_path) or not invalid_df.isEmpty():
            formats.replace_table(invalid_df, partition_path)
