"""Data profiling, chart data, and checks for target leakage and redundant features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.aggregates import pearson, fraction_where
from letterlake.operators import correlation, profiling
from letterlake.operators.ordering import with_row_number
from letterlake.operators.quantiles import approx_percentiles
from letterlake.operators.reshaping import unpivot_numeric, numeric_columns
from letterlake.plans.base_table.jobs import analytical_base_table, load_base_table
from letterlake.plans.base_table.predictors import (
    CANDIDATES_BY_PREFERENCE,
    KEY_COL,
    LABEL_COL,
    NUMERIC_PREDICTORS,
    OUTCOME_COL,
    OUTCOME_COLUMNS,
)
from letterlake.sources.workspace import Workspace

SUMMARISED_COLUMNS = (
    OUTCOME_COL,
    "pib_per_capita",
    "populacao_2022",
    "densidade_hab_km2",
    "taxa_alfabetizacao_15mais",
)
HISTOGRAM_BINS = 40
RATE_BIN_WIDTH = 5.0
SCATTER_BIN_WIDTHS = {
    "taxa_alf_2023": RATE_BIN_WIDTH,
    "taxa_alfabetizacao_15mais": 1.0,
    "log_pib_per_capita": 0.25,
}
APPROX_PERCENTILES = (1, 25, 50, 75, 99)


def approximate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate yearly quartiles and clipping bounds of the raw results in one scan, with bounded rank error."""
    results = (
        Workspace.open(spark, source_dir)
        .source("indicador_municipio")
        .filter(F.col("ano").isNotNull())
    )
    unpivoted = unpivot_numeric(
        results, ["taxa_alfabetizacao", "media_portugues"], keep=["ano"]
    )
    return approx_percentiles(unpivoted, ["ano", "coluna"], "valor", APPROX_PERCENTILES)


def approximate_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, estimate distinct values and flag constant columns in the raw results, in one scan."""
    return profiling.cardinalities(
        Workspace.open(spark, source_dir).source("indicador_municipio")
    )


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null counts for the base-table columns that have missing values."""
    return profiling.null_counts(analytical_base_table(spark, source_dir))


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation and quartiles of the outcome and socioeconomic columns."""
    return profiling.describe(
        analytical_base_table(spark, source_dir), SUMMARISED_COLUMNS
    )


def rate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram of the predicted year's rate, counting total and literate municipalities per bin."""
    count_conditions = {
        "municipios": F.lit(True),
        "alfabetizados": F.col(LABEL_COL) == 1,
    }
    return profiling.histogram(
        analytical_base_table(spark, source_dir),
        OUTCOME_COL,
        HISTOGRAM_BINS,
        count_conditions,
    )


def region_box_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of the rate per region, ranked by ascending median."""
    df = (
        analytical_base_table(spark, source_dir)
        .select(KEY_COL, "regiao", OUTCOME_COL, LABEL_COL)
        .dropna(subset="regiao")
    )
    aggs = {
        "municipios": F.count("*"),
        "taxa_media": F.avg(OUTCOME_COL),
        "perc_alfabetizados": F.avg(LABEL_COL),
    }
    box_stats = profiling.boxplot_statistics(
        df, ["regiao"], OUTCOME_COL, [expr.alias(name) for name, expr in aggs.items()]
    )
    return with_row_number(box_stats, [], ["mediana", "regiao"], "posicao").select(
        "regiao",
        F.col("posicao").cast("int"),
        *aggs,
        "q25",
        "mediana",
        "q75",
        "bigode_inferior",
        "bigode_superior"
    )


def year_over_year_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the year-over-year correlation and change in rate, and the share of municipalities that declined."""
    change = F.col(OUTCOME_COL) - F.col("taxa_alf_2023")
    return analytical_base_table(spark, source_dir).agg(
        F.count("*").alias("municipios"),
        pearson("taxa_alf_2023", OUTCOME_COL).alias("correlacao"),
        F.avg(change).alias("variacao_media"),
        F.stddev_samp(change).alias("variacao_desvio"),
        fraction_where(change < 0).alias("perc_pioraram"),
    )


def rate_scatter_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return binned scatter plot data for the rate against the base-year rate, adult literacy and log GDP per capita."""
    base_table = analytical_base_table(spark, source_dir)
    return profiling.bin_scatter_points(
        base_table, SCATTER_BIN_WIDTHS, OUTCOME_COL, RATE_BIN_WIDTH, count="municipios"
    )


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute correlations among the numeric features and the outcome, with pairwise deletion of missing values."""
    return correlation.correlation_table(
        analytical_base_table(spark, source_dir), [*NUMERIC_PREDICTORS, OUTCOME_COL]
    )


def leakage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every numeric base-table column for target leakage."""
    base_table = analytical_base_table(spark, source_dir)
    return correlation.leakage_report(
        base_table, numeric_columns(base_table), OUTCOME_COL, OUTCOME_COLUMNS
    )


def redundant_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return highly correlated pairs of candidate features, and write the constant candidates to a JSON report."""
    workspace = Workspace.open(spark, source_dir)
    base_table = load_base_table(workspace)
    constant_cols = correlation.find_constant_columns(
        base_table, CANDIDATES_BY_PREFERENCE
    )
    workspace.publish_json("constant_candidates", {"constantes": constant_cols})
    return correlation.find_correlated_pairs(base_table, CANDIDATES_BY_PREFERENCE)


def prune_redundant_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which candidate features are kept, and the reason for dropping each of the others."""
    return correlation.prune_redundant(
        analytical_base_table(spark, source_dir), CANDIDATES_BY_PREFERENCE
    )
