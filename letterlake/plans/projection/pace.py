"""Projections based on each municipality's latest year-over-year change, and its pace towards the 2030 target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.aggregates import fraction_where
from letterlake.functions.scalars import (
    as_flag,
    first_match,
    gap_to_target,
    round_half_even,
)
from letterlake.operators.forecasting import (
    DAMPING,
    GROUP_WEIGHT,
    damped_path,
    with_shrinkage_estimate,
)
from letterlake.operators.ordering import top_n_rows, with_row_number
from letterlake.operators.profiling import class_distribution
from letterlake.plans.base_table.jobs import analytical_base_table, load_base_table
from letterlake.plans.base_table.predictors import KEY_COL, OUTCOME_COL
from letterlake.settings import PROJECTED_YEARS
from letterlake.sources.workspace import Workspace

# Pace classes, ordered from best to worst.
ON_PACE = "No ritmo da meta"
TOO_SLOW = "Ritmo insuficiente"
CRITICAL = "Ritmo critico"
FALLING = "Em retrocesso"
PACE_CLASSES = (ON_PACE, TOO_SLOW, CRITICAL, FALLING)

# Below this fraction of the required pace, a municipality is classified as CRITICAL instead of TOO_SLOW.
CRITICAL_PACE_RATIO = 0.6
PACE_CLASS_COL = "classificacao_ritmo"
PROJECTION_COLUMNS = [f"projecao_{year}" for year in PROJECTED_YEARS]


def project_municipalities(
    base_df: DataFrame, damping: float = DAMPING, state_weight: float = GROUP_WEIGHT
) -> DataFrame:
    """Project each municipality's rate to 2030 with a damped trend, flag the targets met and classify its pace."""
    attribute_cols = ["nome_municipio", "sigla_uf", "regiao", "populacao_2022"]
    rates_df = base_df.select(
        KEY_COL, *attribute_cols, "taxa_alf_2023", OUTCOME_COL, "meta_2025", "meta_2030"
    )
    projected_change = F.col("delta_projetado")
    required_pace = F.col("ritmo_necessario")
    projections = damped_path(
        F.col(OUTCOME_COL), projected_change, len(PROJECTED_YEARS), damping=damping
    )
    pace_rules = [
        (F.col("delta_observado") < 0, FALLING),
        (projected_change >= required_pace, ON_PACE),
        (projected_change >= CRITICAL_PACE_RATIO * required_pace, TOO_SLOW),
    ]
    return (
        with_shrinkage_estimate(
            rates_df, "sigla_uf", "taxa_alf_2023", OUTCOME_COL, state_weight
        )
        .withColumns(
            {
                name: round_half_even(expr, 2)
                for name, expr in zip(PROJECTION_COLUMNS, projections, strict=True)
            }
        )
        .withColumn(
            "ritmo_necessario",
            round_half_even(
                (F.col("meta_2030") - F.col(OUTCOME_COL)) / len(projections), 2
            ),
        )
        .withColumns(
            {
                "gap_2030": gap_to_target("projecao_2030", "meta_2030"),
                "atinge_meta_2025": as_flag(
                    F.col("projecao_2025") >= F.col("meta_2025")
                ),
                "atinge_meta_2030": as_flag(
                    F.col("projecao_2030") >= F.col("meta_2030")
                ),
                PACE_CLASS_COL: first_match(pace_rules, CRITICAL),
            }
        )
    )


def shrunken_change(
    spark: SparkSession, source_dir: str, state_weight: float = GROUP_WEIGHT
) -> DataFrame:
    """Shrink each municipality's annual change towards its state's mean (halfway by default) to reduce noise."""
    rates_df = analytical_base_table(spark, source_dir).select(
        KEY_COL, "sigla_uf", "taxa_alf_2023", OUTCOME_COL
    )
    return with_shrinkage_estimate(
        rates_df, "sigla_uf", "taxa_alf_2023", OUTCOME_COL, state_weight
    ).drop("taxa_alf_2023", OUTCOME_COL)


def municipal_projection(
    spark: SparkSession,
    source_dir: str,
    damping: float = DAMPING,
    state_weight: float = GROUP_WEIGHT,
) -> DataFrame:
    """Publish each municipality's projected rates through 2030 and its pace towards its target.

    The latest change is shrunk towards the state mean by `state_weight`, then decays by `damping` each year.
    """
    workspace = Workspace.open(spark, source_dir)
    status_cols = [
        "gap_2030",
        "ritmo_necessario",
        "atinge_meta_2025",
        "atinge_meta_2030",
        PACE_CLASS_COL,
    ]
    projection_df = project_municipalities(
        load_base_table(workspace), damping, state_weight
    )
    return workspace.publish(
        "municipal_projection",
        projection_df.select(
            KEY_COL,
            "delta_observado",
            "delta_projetado",
            *PROJECTION_COLUMNS,
            *status_cols,
        ),
    )


def projection_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate projections by state, ranked by the share of municipalities meeting the 2030 target, lowest first."""
    workspace = Workspace.open(spark, source_dir)
    aggregations = {
        "municipios": F.count("*"),
        "taxa_2024": F.avg(OUTCOME_COL),
        "projecao_2030": F.avg("projecao_2030"),
        "meta_2030": F.avg("meta_2030"),
        "perc_atinge_2030": F.avg("atinge_meta_2030"),
        "perc_em_retrocesso": fraction_where(F.col(PACE_CLASS_COL) == FALLING),
    }
    summary_df = (
        project_municipalities(load_base_table(workspace))
        .dropna(subset=["regiao", "sigla_uf"])
        .groupBy("regiao", "sigla_uf")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    ranked_df = with_row_number(
        summary_df, [], ["perc_atinge_2030", "sigla_uf", "regiao"], "posicao"
    )
    return workspace.publish(
        "projection_state_summary",
        ranked_df.select(
            "regiao", "sigla_uf", F.col("posicao").cast("int"), *aggregations
        ),
    )


def pace_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count municipalities per pace class, from best to worst, including empty classes."""
    projection_df = project_municipalities(analytical_base_table(spark, source_dir))
    return class_distribution(
        projection_df, [], PACE_CLASS_COL, PACE_CLASSES, count="municipios"
    )


def priority_list(spark: SparkSession, source_dir: str, size: int = 20) -> DataFrame:
    """Return the `size` most populous municipalities in the CRITICAL or FALLING pace class."""
    detail_cols = [
        "nome_municipio",
        "sigla_uf",
        "populacao_2022",
        "taxa_alf_2023",
        OUTCOME_COL,
        "projecao_2030",
        "meta_2030",
    ]
    off_track_df = project_municipalities(
        analytical_base_table(spark, source_dir)
    ).filter(F.col(PACE_CLASS_COL).isin(CRITICAL, FALLING))
    sort_keys = [F.col("populacao_2022").isNull(), -F.col("populacao_2022"), KEY_COL]
    return top_n_rows(
        off_track_df.select(KEY_COL, *detail_cols, PACE_CLASS_COL),
        sort_keys,
        size,
        "posicao",
    ).select(KEY_COL, "posicao", *detail_cols, PACE_CLASS_COL)
