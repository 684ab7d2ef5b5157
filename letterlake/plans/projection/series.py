"""National and municipal projections fitted to full annual time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import finite_or_null, gap_to_target, holds, lookup
from letterlake.learning.arrays import repartition_evenly
from letterlake.operators.forecasting import (
    DAMPING,
    fit_trends,
    holt_at,
    project_trends,
    add_holt_fit,
)
from letterlake.operators.ordering import first_per_key
from letterlake.plans.lake.entities import MUNICIPAL_RESULTS
from letterlake.plans.lake.layers import Lake
from letterlake.plans.lake.views import RATE_COL, filter_municipal_network
from letterlake.settings import NATIONAL_TARGETS, PROJECTED_YEARS, VALID_YEARS
from letterlake.sources.workspace import Workspace


def _load_national_rates(workspace: Workspace) -> DataFrame:
    return workspace.source("meta_nacional").filter(
        F.col("ano").between(*VALID_YEARS) & finite_or_null(RATE_COL).isNotNull()
    )


def _fit_rate_trends(rates_df: DataFrame, *group_cols: str) -> DataFrame:
    first_year, last_year = VALID_YEARS
    return fit_trends(
        rates_df,
        group_cols,
        "ano",
        RATE_COL,
        order="linha",
        years=range(first_year, last_year + 1),
    )


def _fit_municipal_trends(workspace: Workspace) -> DataFrame:
    """Fit a trend per municipality, repartitioning by municipality first to bound the size of each task.

    The lake is partitioned by year, so aggregating in the scan tasks would allocate a buffer for a full
    series for nearly every input row.
    """
    rates_df = filter_municipal_network(
        Lake(workspace).read_silver(MUNICIPAL_RESULTS, allow_empty=True)
    )
    return _fit_rate_trends(
        repartition_evenly(rates_df, "id_municipio", rates_df.count()), "id_municipio"
    )


def national_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the observed national rate per year, with its target and the change since the previous observation."""
    yearly_rates_df = first_per_key(
        _load_national_rates(Workspace.open(spark, source_dir)),
        ["ano"],
        "linha",
        [RATE_COL],
    )
    series_df = yearly_rates_df.agg(
        F.sort_array(F.collect_list(F.struct("ano", RATE_COL))).alias("series")
    )
    rate = F.col("point")[RATE_COL]
    target = lookup("point.ano", NATIONAL_TARGETS)
    return series_df.select(
        "series", F.posexplode("series").alias("place", "point")
    ).select(
        "point.ano",
        rate.alias("taxa_observada"),
        target.alias("meta"),
        gap_to_target(rate, F.get("series", F.col("place") - 1)[RATE_COL]).alias(
            "variacao_anual"
        ),
        holds(rate >= target).alias("acima_da_meta"),
    )


def national_projection(
    spark: SparkSession, source_dir: str, damping: float = DAMPING
) -> DataFrame:
    """Project the national rate through 2030 using damped, Holt and linear trends, with gaps to the targets."""
    trend_df = add_holt_fit(
        _fit_rate_trends(_load_national_rates(Workspace.open(spark, source_dir)))
    )
    target = lookup("ano", NATIONAL_TARGETS)
    return project_trends(
        trend_df, PROJECTED_YEARS, floor=None, damping=damping
    ).select(
        "ano",
        "projecao_amortecida",
        holt_at(F.col("ano")).alias("projecao_holt"),
        "projecao_linear",
        target.alias("meta"),
        (F.col("projecao_amortecida") - target).alias("gap_amortecida_vs_meta"),
        (F.col("projecao_linear") - target).alias("gap_linear_vs_meta"),
        F.col("slope").alias("crescimento_anual"),
    )


def municipal_trend_scenarios(
    spark: SparkSession, source_dir: str, damping: float = DAMPING
) -> DataFrame:
    """Project each municipality's linear trend through 2030, with and without damping."""
    trends_df = _fit_municipal_trends(Workspace.open(spark, source_dir))
    return project_trends(trends_df, PROJECTED_YEARS, damping=damping).select(
        "id_municipio",
        "ano",
        F.size("rates").alias("pontos"),
        F.col("slope").alias("crescimento_anual"),
        "projecao_linear",
        "projecao_amortecida",
    )


def holt_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each municipality's 2030 rate using Holt's exponential smoothing, tuned per series.

    Series that are too short fall back to a linear trend.
    """
    return add_holt_fit(
        _fit_municipal_trends(Workspace.open(spark, source_dir))
    ).select(
        "id_municipio",
        F.when(F.col("holt").isNull(), "linear").otherwise("holt").alias("metodo"),
        "holt.alpha",
        "holt.beta",
        holt_at(F.lit(PROJECTED_YEARS[-1])).alias("projecao_2030"),
    )
