"""Transformations that build the gold views from validated silver tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterlake.functions.scalars import gap_to_target, round_half_even
from letterlake.operators.joins import skew_aware_join
from letterlake.settings import MUNICIPAL_NETWORK

RATE_COL = "taxa_alfabetizacao"
RANK_COLUMNS = ["ranking_uf", "municipios_na_uf", "percentil_uf"]


def filter_municipal_network(results: DataFrame) -> DataFrame:
    return results.filter(F.col("rede") == MUNICIPAL_NETWORK)


def _target_status(rate_col: str, target_col: str) -> Column:
    return F.when(F.col(rate_col) >= F.col(target_col), "ATINGIU").otherwise(
        "NAO_ATINGIU"
    )


def indicator_vs_target(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each municipal-network result to every target row with the same municipality and year."""
    results_df = filter_municipal_network(results).select(
        "linha",
        "id_municipio",
        "ano",
        "serie",
        F.col("rede_desc").alias("rede"),
        RATE_COL,
        "media_portugues",
    )
    targets_df = targets.select(
        F.col("linha").alias("linha_meta"),
        "id_municipio",
        "ano",
        *[
            F.col(f"meta_alfabetizacao_{year}").alias(f"meta_{year}")
            for year in (2024, 2025, 2030)
        ],
        "nivel_alfabetizacao",
        "percentual_participacao",
    )
    join_keys = ["id_municipio", "ano"]
    return skew_aware_join(results_df, targets_df, join_keys).select(
        *results_df.columns,
        *targets_df.drop("linha_meta", *join_keys).columns,
        gap_to_target(RATE_COL, "meta_2025").alias("gap_meta_2025"),
        _target_status(RATE_COL, "meta_2025").alias("status_meta_2025"),
    )


def state_evolution(state_results: DataFrame) -> DataFrame:
    """Aggregate municipal-network results by state, year and grade."""
    aggregations = {
        "taxa_media": F.avg(RATE_COL),
        "taxa_min": F.min(RATE_COL),
        "taxa_max": F.max(RATE_COL),
        "taxa_desvio": F.stddev_samp(RATE_COL),
        "media_portugues_media": F.avg("media_portugues"),
    }
    return (
        filter_municipal_network(state_results)
        .filter(F.col("serie").isNotNull())
        .groupBy("sigla_uf", "ano", "serie")
        .agg(
            *[
                round_half_even(expr, 2).alias(name)
                for name, expr in aggregations.items()
            ]
        )
    )


def with_state_ranks(
    df: DataFrame, reference_df: DataFrame, states: DataFrame
) -> DataFrame:
    """Add each row's state and rank its rate against the `reference_df` rows for that state and year.

    Validated rates range from 0 to 100 with two decimal places, so ranking the distinct rates limits
    each window partition to 10,001 rows, regardless of the size of the state.
    """
    state_code = F.substring("id_municipio", 1, 2)
    window = Window.partitionBy("sigla_uf", "ano")
    rate_counts_df = (
        reference_df.groupBy(state_code.alias("codigo_uf"), "ano", RATE_COL)
        .count()
        .join(states.select("codigo_uf", "sigla_uf"), "codigo_uf")
    )
    total_count = F.sum("count").over(window)
    rank = total_count - F.sum("count").over(window.orderBy(RATE_COL)) + 1
    percentile = round_half_even(
        1 - F.try_divide(F.col("ranking_uf") - 1, F.col("municipios_na_uf") - 1), 4
    )
    ranks_df = rate_counts_df.withColumns(
        {"ranking_uf": rank, "municipios_na_uf": total_count}
    ).withColumn("percentil_uf", percentile)
    joined_df = skew_aware_join(
        df.withColumn("codigo_uf", state_code),
        ranks_df.drop("count"),
        ["codigo_uf", "ano", RATE_COL],
    )
    return joined_df.drop("codigo_uf")


def municipal_ranking(results: DataFrame, states: DataFrame) -> DataFrame:
    """Return each municipal-network result with its rank and percentile within its state and year."""
    results_df = filter_municipal_network(results).select(
        "linha", "id_municipio", "ano", "serie", RATE_COL, "media_portugues"
    )
    return with_state_ranks(results_df, results_df, states).select(
        "linha",
        "id_municipio",
        "sigla_uf",
        "ano",
        "serie",
        RATE_COL,
        "media_portugues",
        *RANK_COLUMNS,
    )


def national_comparison(
    state_targets: DataFrame, country_targets: DataFrame
) -> DataFrame:
    """Left join each state's rate to every national row for the same year."""
    state_df = state_targets.filter(F.col(RATE_COL).isNotNull()).select(
        "linha",
        "ano",
        "sigla_uf",
        round_half_even(RATE_COL, 2).alias("taxa_uf"),
        F.col("meta_alfabetizacao_2025").alias("meta_uf_2025"),
    )
    national_df = country_targets.select(
        "ano",
        F.col(RATE_COL).alias("taxa_nacional"),
        F.col("meta_alfabetizacao_2025").alias("meta_nacional_2025"),
        F.col("meta_alfabetizacao_2030").alias("meta_nacional_2030"),
    )
    return state_df.join(national_df, "ano", "left").select(
        "linha",
        "ano",
        "sigla_uf",
        "taxa_uf",
        "taxa_nacional",
        "meta_nacional_2025",
        "meta_nacional_2030",
        "meta_uf_2025",
        gap_to_target("taxa_uf", "meta_nacional_2025").alias("gap_meta_nacional"),
        _target_status("taxa_uf", "meta_nacional_2025").alias("status_meta"),
    )
