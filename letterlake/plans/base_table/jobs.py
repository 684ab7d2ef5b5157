"""Build the analytical base table. Labels describe the predicted year; features use only data known before it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import as_flag, gap_to_target, round_half_even
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import average_ranks, first_per_key
from letterlake.plans.context.jobs import stored_context
from letterlake.plans.lake.entities import MUNICIPAL_RESULTS, MUNICIPAL_TARGETS
from letterlake.plans.lake.layers import Lake
from letterlake.plans.lake.views import (
    RANK_COLUMNS,
    RATE_COL,
    filter_municipal_network,
    with_state_ranks,
)
from letterlake.session import run_concurrently
from letterlake.settings import (
    BASE_YEAR,
    LITERACY_THRESHOLD,
    MUNICIPAL_NETWORK,
    PREDICTED_YEAR,
    PRIVATE_NETWORK,
    STATE_NETWORK,
)
from letterlake.sources.scratch import materialize
from letterlake.sources.workspace import StoredTable, Workspace

# Maps each difference feature to the column that is subtracted from the base-year rate.
DIFFERENCE_FEATURES = {
    "gap_2023_para_meta_2024": "meta_2024",
    "gap_2023_para_meta_2025": "meta_2025",
    "dif_municipal_estadual_2023": "taxa_estadual_2023",
    "dif_municipal_privada_2023": "taxa_privada_2023",
    "dif_crianca_adulto": "taxa_alfabetizacao_15mais",
}


def build_history(
    results: DataFrame, targets: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each municipality's first base-year result, its state rank, and the other school networks' rates."""
    results = results.filter(F.col("ano") == BASE_YEAR)
    network = F.col("rede")
    municipal_row_order = F.when(network == MUNICIPAL_NETWORK, F.col("linha"))
    per_municipality = (
        results.groupBy("id_municipio")
        .agg(
            F.max("ano").alias("ano"),
            F.min_by(RATE_COL, municipal_row_order).alias(RATE_COL),
            F.min_by("media_portugues", municipal_row_order).alias(
                "media_portugues_2023"
            ),
            F.avg(F.when(network == STATE_NETWORK, F.col(RATE_COL))).alias(
                "taxa_estadual_2023"
            ),
            F.avg(F.when(network == PRIVATE_NETWORK, F.col(RATE_COL))).alias(
                "taxa_privada_2023"
            ),
        )
        .filter(F.col(RATE_COL).isNotNull())
    )
    published_metrics = first_per_key(
        targets.filter(F.col("ano") == BASE_YEAR),
        ["id_municipio"],
        "linha",
        ["nivel_alfabetizacao", "percentual_participacao"],
    )
    history = per_municipality.join(published_metrics, "id_municipio", "left")
    return with_state_ranks(history, filter_municipal_network(results), states).select(
        "id_municipio",
        F.col(RATE_COL).alias("taxa_alf_2023"),
        "media_portugues_2023",
        F.col("nivel_alfabetizacao").alias("nivel_alfabetizacao_2023"),
        F.col("percentual_participacao").alias("participacao_2023"),
        *[F.col(name).alias(f"{name}_2023") for name in RANK_COLUMNS],
        "taxa_estadual_2023",
        "taxa_privada_2023",
    )


def outcome_rates(results: DataFrame) -> DataFrame:
    """Return each municipality's first municipal-network rate in the predicted year as `taxa_alvo`."""
    outcomes = filter_municipal_network(results).filter(F.col("ano") == PREDICTED_YEAR)
    return first_per_key(
        outcomes, ["id_municipio"], "linha", [RATE_COL]
    ).withColumnRenamed(RATE_COL, "taxa_alvo")


def build_labels(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the predicted year's outcome, the two binary labels derived from it, and the target trajectory."""
    renames = {
        f"meta_alfabetizacao_{year}": f"meta_{year}" for year in (2024, 2025, 2030)
    }
    trajectory = first_per_key(
        targets.filter(F.col("ano") == PREDICTED_YEAR),
        ["id_municipio"],
        "linha",
        list(renames),
    )
    rate = F.col("taxa_alvo")
    return (
        outcome_rates(results)
        .join(trajectory.withColumnsRenamed(renames), "id_municipio", "left")
        .select(
            "id_municipio",
            rate,
            as_flag(rate >= LITERACY_THRESHOLD).alias("alfabetizado"),
            as_flag(rate >= F.col("meta_2025")).alias("atinge_meta_2025"),
            *renames.values(),
            round_half_even((F.col("meta_2030") - F.col("meta_2025")) / 5, 3).alias(
                "inclinacao_meta_anual"
            ),
        )
    )


def build_base_table(
    labels: DataFrame, history: DataFrame, context: DataFrame
) -> DataFrame:
    """Join labels, history and context, each unique by municipality, and add the features derived across them."""
    context = context.select(
        "id_municipio",
        "nome_municipio",
        "sigla_uf",
        "regiao",
        "regiao_intermediaria",
        "populacao_2022",
        "log_populacao",
        "area_km2",
        "densidade_hab_km2",
        "taxa_alfabetizacao_15mais",
        "pib_per_capita",
        "log_pib_per_capita",
        "porte_municipio",
    )
    # Compute each input in its own stage. Otherwise a join task holds the sort buffers and hash tables of both.
    labels, history = (df.hint("rebalance", "id_municipio") for df in (labels, history))
    joined = materialize(
        labels.join(history, "id_municipio").join(context, "id_municipio", "left")
    )
    population_ranks = average_ranks(
        joined.filter(F.col("sigla_uf").isNotNull()), ["sigla_uf"], "populacao_2022"
    )
    return skew_aware_join(
        joined, population_ranks, ["sigla_uf", "populacao_2022"]
    ).select(
        *joined.columns,
        *[
            gap_to_target("taxa_alf_2023", other_col).alias(name)
            for name, other_col in DIFFERENCE_FEATURES.items()
        ],
        round_half_even(F.col("average_rank") / F.col("ranked_rows"), 4).alias(
            "porte_relativo_na_uf"
        ),
    )


def _read_silver_results_and_targets(workspace: Workspace) -> list[DataFrame]:
    lake = Lake(workspace)
    return [
        workspace.read(table)
        for table in lake.for_each(lake.silver, [MUNICIPAL_RESULTS, MUNICIPAL_TARGETS])
    ]


def stored_base_table(workspace: Workspace, force: bool = False) -> StoredTable:
    """Return the base table snapshot. If it is missing or `force` is set, build it and any missing upstream tables."""

    def build_labels_and_history() -> tuple[DataFrame, DataFrame]:
        results, targets = _read_silver_results_and_targets(workspace)
        return build_labels(results, targets), build_history(
            results, targets, workspace.source("estados")
        )

    def build() -> DataFrame:
        inputs, context = run_concurrently(
            workspace.spark,
            [build_labels_and_history, partial(stored_context, workspace)],
        )
        return build_base_table(*inputs, workspace.read(context))

    return workspace.snapshot("modelling/base_table", build, force=force)


def load_base_table(workspace: Workspace) -> DataFrame:
    return workspace.read(stored_base_table(workspace))


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the base-year features for each municipality."""
    workspace = Workspace.open(spark, source_dir)
    return build_history(
        *_read_silver_results_and_targets(workspace), workspace.source("estados")
    )


def target_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each municipality's outcome, labels and target trajectory for the predicted year."""
    return build_labels(
        *_read_silver_results_and_targets(Workspace.open(spark, source_dir))
    )


def analytical_base_table(
    spark: SparkSession, source_dir: str, force: bool = False
) -> DataFrame:
    """Return the wide modelling table, building and storing it if it is missing or `force` is set."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.read(stored_base_table(workspace, force))
