"""Chart datasets not covered by other reports, ready for any plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.operators.reshaping import union_all
from letterlake.plans.base_table.predictors import KEY_COL, OUTCOME_COL

# Number of bars per chart, and the maximum label length that fits beside a bar.
IMPORTANCE_BARS = 15
STATE_BARS = 15
RISK_BARS = 20
MAX_LABEL_LENGTH = 58


def importance_bars(ranking: DataFrame, value_col: str) -> DataFrame:
    """Return the top-ranked predictors or features, labelled with their descriptions."""
    label = F.substring("descricao", 1, MAX_LABEL_LENGTH)
    return ranking.filter(F.col("posicao") <= IMPORTANCE_BARS).select(
        "posicao", label.alias("rotulo"), value_col
    )


def highest_risks(risk_ranking: DataFrame) -> DataFrame:
    """Return the highest-risk municipalities, labelled by name and state, or by code if missing from the register."""
    label = F.coalesce(
        F.concat("nome_municipio", F.lit(" ("), "sigla_uf", F.lit(")")),
        "nome_municipio",
        KEY_COL,
    )
    return risk_ranking.filter(F.col("posicao") <= RISK_BARS).select(
        "posicao", label.alias("rotulo"), "risco", OUTCOME_COL
    )


def lagging_states(state_summary: DataFrame) -> DataFrame:
    """Return the states with the lowest percentage of municipalities projected to reach the 2030 target."""
    percentage = (100 * F.col("perc_atinge_2030")).alias("percentual")
    return state_summary.filter(F.col("posicao") <= STATE_BARS).select(
        "posicao", "sigla_uf", percentage
    )


def national_outlook(series: DataFrame, projection: DataFrame) -> DataFrame:
    """Combine the observed rate, projections and target into one time series."""
    value_cols = ["taxa_observada", "projecao_amortecida", "projecao_linear", "meta"]
    return union_all([series, projection]).select("ano", *value_cols).orderBy("ano")


def state_evolution(evolution: DataFrame) -> DataFrame:
    """Select each state's mean rate by year and grade from the gold view."""
    return evolution.select("sigla_uf", "ano", "serie", "taxa_media").orderBy(
        "sigla_uf", "ano", "serie"
    )
