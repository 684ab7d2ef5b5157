"""Jobs that ingest, validate and publish the lake tables, and reconcile their row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import nan_to_null
from letterlake.operators.bounded import collect_bounded
from letterlake.operators.quality import DQ_PASSED_COL
from letterlake.operators.reshaping import repartition_if_small, union_all
from letterlake.plans.lake import layers
from letterlake.plans.lake.entities import (
    ENTITIES,
    KEY_RULE,
    MUNICIPAL_RESULTS,
    RATE_RULE,
    YEAR_RULE,
    Entity,
)
from letterlake.plans.lake.layers import GOLD_VIEWS, GoldView, Lake
from letterlake.sources import formats
from letterlake.sources.schemas import DELIVERY_COLUMNS
from letterlake.sources.workspace import Workspace

MAX_PUBLICATIONS = 100_000


def bronze_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivered CSV files to the landing zone and load them into bronze, overwriting their year partitions."""
    workspace = Workspace.open(spark, source_dir)
    landing_path = workspace.new_path("landing/remessas")
    table_path = workspace.path("lake/bronze/remessas")
    deliveries = repartition_if_small(workspace.source("remessas"), "nome_arquivo")
    formats.write_landing_files(
        deliveries, landing_path, name="nome_arquivo", content="conteudo"
    )
    raw_df = formats.read_delivered_csv(
        spark, landing_path, DELIVERY_COLUMNS, landed=True
    )
    bronze_df = MUNICIPAL_RESULTS.to_bronze(
        raw_df, workspace.run_time, source=F.col("_source_file")
    )
    formats.overwrite_partitions(bronze_df, table_path, "ano")
    return formats.read_partitioned(
        spark, table_path, "ano", bronze_df.schema, allow_empty=True
    ).select(
        *MUNICIPAL_RESULTS.business_key,
        "taxa_alfabetizacao",
        "media_portugues",
        "_record_hash",
        "_source_file",
    )


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the five sources into bronze unchanged, and return the stored rows with their business key hash."""
    lake = Lake(Workspace.open(spark, source_dir))
    return union_all(
        lake.workspace.read(table).select(
            F.lit(entity.name).alias("entidade"),
            "linha",
            "ano",
            "taxa_alfabetizacao",
            "_record_hash",
        )
        for entity, table in zip(
            ENTITIES, lake.for_each(lake.bronze, ENTITIES, force=True), strict=True
        )
    )


def _read_silver_and_quarantine(lake: Lake, entity: Entity) -> DataFrame:
    return lake.read_silver(entity, allow_empty=True).unionByName(
        lake.read_quarantine(entity)
    )


def silver_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every bronze row, and return the passed and quarantined rows with their data quality flags."""
    lake = Lake(Workspace.open(spark, source_dir))
    for bronze_table in lake.for_each(lake.bronze, ENTITIES):
        formats.require_partitions(spark, bronze_table.path, "ano")
    lake.for_each(lake.silver, ENTITIES, force=True)
    flagged_df = union_all(
        _read_silver_and_quarantine(lake, entity).withColumn(
            "entidade", F.lit(entity.name)
        )
        for entity in ENTITIES
    )
    value_cols = [
        "rede_desc",
        "taxa_alfabetizacao",
        "media_portugues",
        "meta_alfabetizacao_2025",
    ]
    return flagged_df.select(
        "entidade",
        "linha",
        "ano",
        *value_cols,
        KEY_RULE,
        RATE_RULE,
        YEAR_RULE,
        DQ_PASSED_COL,
    )


def _reconcile_row_counts(lake: Lake, entity: Entity) -> DataFrame:
    source_df = lake.workspace.source(entity.name).select(
        F.col("ano").isNull().alias("no_year"),
        F.lit(None).cast("boolean").alias(RATE_RULE),
    )
    return union_all([source_df, _read_silver_and_quarantine(lake, entity)]).agg(
        F.lit(entity.name).alias("entidade"),
        F.count("no_year").alias("source_rows"),
        F.count_if("no_year").alias("no_year_rows"),
        F.count_if(DQ_PASSED_COL).alias("passed_rows"),
        F.count_if(~F.col(DQ_PASSED_COL)).alias("quarantined_rows"),
        F.count_if(~F.col(KEY_RULE)).alias("bad_key_rows"),
        F.count_if(~F.col(RATE_RULE)).alias("bad_rate_rows"),
        F.count_if(~F.col(YEAR_RULE)).alias("bad_year_rows"),
    )


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source row counts against null-year, passed and quarantined rows, and count failures per rule."""
    lake = Lake(Workspace.open(spark, source_dir))
    lake.for_each(lake.silver, ENTITIES)
    return union_all(_reconcile_row_counts(lake, entity) for entity in ENTITIES)


def _refresh_view(spark: SparkSession, source_dir: str, view: GoldView) -> DataFrame:
    workspace = Workspace.open(spark, source_dir)
    table = Lake(workspace).gold(view, force=True)
    return workspace.read(table).select(*table.schema.names).drop("_gold_processed_at")


def gold_indicator_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each municipal-network result with its gap to the municipality's 2025 target."""
    return _refresh_view(spark, source_dir, layers.INDICATOR_VS_TARGET)


def gold_state_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return yearly municipal-network statistics per state and grade."""
    return _refresh_view(spark, source_dir, layers.STATE_EVOLUTION)


def gold_municipal_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rank and percentile of each municipal-network result within its state and year."""
    return _refresh_view(spark, source_dir, layers.MUNICIPAL_RANKING)


def gold_national_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each state's yearly rate with the national rate and the 2025 targets."""
    return _refresh_view(spark, source_dir, layers.NATIONAL_COMPARISON)


def build_inventory(lake: Lake) -> DataFrame:
    """Count stored rows per layer, table and year."""
    read = lake.workspace.read
    tables = {("gold", view.name): read(lake.gold(view)) for view in GOLD_VIEWS}
    for entity in ENTITIES:
        tables["bronze", entity.name] = read(lake.bronze(entity))
        tables["silver_pass", entity.name] = read(lake.silver(entity))
        tables["silver_quarantine", entity.name] = lake.read_quarantine(entity)
    combined_df = union_all(
        df.select(F.lit(layer).alias("camada"), F.lit(name).alias("tabela"), "ano")
        for (layer, name), df in tables.items()
    )
    return combined_df.groupBy("camada", "tabela", "ano").agg(
        F.count("*").alias("stored_rows")
    )


def lake_build(spark: SparkSession, source_dir: str, force: bool = False) -> DataFrame:
    """Build the lake, resuming or reusing an existing build where possible, and return its inventory."""
    lake = Lake(Workspace.open(spark, source_dir))
    lake.workspace.publish_json(
        "lake_build", {"status": "rebuilt" if lake.build(force) else "reused"}
    )
    return build_inventory(lake)


def year_partition_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load publication batches in order into a new table, each overwriting its year partitions, and return the table."""
    workspace = Workspace.open(spark, source_dir)
    results = workspace.source(MUNICIPAL_RESULTS.name)
    table_path = workspace.new_path("publications")
    for batch in sorted(
        collect_bounded(
            results.select("lote").distinct(), MAX_PUBLICATIONS, "publications"
        )
    ):
        formats.overwrite_partitions(
            results.filter(F.col("lote") == batch.lote), table_path, "ano"
        )
    stored_df = formats.read_partitioned(
        spark, table_path, "ano", results.schema, allow_empty=True
    )
    return stored_df.select(
        "linha", "lote", *MUNICIPAL_RESULTS.business_key, "taxa_alfabetizacao"
    )


def first_row_per_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate raw results by business key, keeping the first row and counting rows and distinct rates per key."""
    key_cols = MUNICIPAL_RESULTS.business_key
    value_cols = ["taxa_alfabetizacao", "media_portugues"]
    return (
        Workspace.open(spark, source_dir)
        .source(MUNICIPAL_RESULTS.name)
        .groupBy(*key_cols)
        .agg(
            F.min("linha").alias("linha"),
            *[F.min_by(column, "linha").alias(column) for column in value_cols],
            F.count("*").alias("copies"),
            F.count_distinct(nan_to_null("taxa_alfabetizacao")).alias("distinct_rates"),
        )
        .select("linha", *key_cols, *value_cols, "copies", "distinct_rates")
    )
