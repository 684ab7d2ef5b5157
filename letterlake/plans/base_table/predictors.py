"""Base-table columns available to the models as features, and their descriptions."""

from letterlake.learning.training_data import Problem

KEY_COL = "id_municipio"
LABEL_COL = "alfabetizado"
OUTCOME_COL = "taxa_alvo"

# Columns that describe the predicted year's result.
OUTCOME_COLUMNS = (OUTCOME_COL, LABEL_COL, "atinge_meta_2025")

# Classifier inputs in feature-vector order, mapped to the descriptions shown in reports.
NUMERIC_PREDICTORS = {
    "taxa_alf_2023": "Municipal schools' literacy rate, 2023 (%)",
    "media_portugues_2023": "Mean language test score, 2023",
    "participacao_2023": "Pupils who sat the test, 2023 (%)",
    "ranking_uf_2023": "Rank within the state, 2023",
    "percentil_uf_2023": "Percentile within the state, 2023",
    "taxa_estadual_2023": "Local state schools' literacy rate, 2023 (%)",
    "dif_municipal_estadual_2023": "Lead of municipal over state schools, 2023 (points)",
    "dif_municipal_privada_2023": "Lead of municipal over private schools, 2023 (points)",
    "gap_2023_para_meta_2025": "2023 rate minus the 2025 target (points)",
    "log_populacao": "Population (logarithm)",
    "area_km2": "Area (square kilometres)",
    "densidade_hab_km2": "Inhabitants per square kilometre",
    "taxa_alfabetizacao_15mais": "Adult literacy rate (%)",
    "log_pib_per_capita": "Income per head (logarithm)",
    "dif_crianca_adulto": "Child minus adult literacy rate (points)",
    "porte_relativo_na_uf": "Relative population rank within the state",
}
CATEGORICAL_PREDICTORS = {
    "sigla_uf": "State",
    "regiao": "Region",
    "porte_municipio": "Population band",
    "nivel_alfabetizacao_2023": "Published literacy level, 2023",
}
PREDICTOR_DESCRIPTIONS = NUMERIC_PREDICTORS | CATEGORICAL_PREDICTORS

RISK_PROBLEM = Problem(
    KEY_COL, LABEL_COL, tuple(NUMERIC_PREDICTORS), tuple(CATEGORICAL_PREDICTORS)
)

# All numeric candidate features, most interpretable first. When two are highly correlated, the earlier one is kept.
CANDIDATES_BY_PREFERENCE = (
    "taxa_alf_2023",
    "gap_2023_para_meta_2025",
    "percentil_uf_2023",
    "taxa_alfabetizacao_15mais",
    "log_pib_per_capita",
    "log_populacao",
    "participacao_2023",
    "densidade_hab_km2",
    "media_portugues_2023",
    "taxa_estadual_2023",
    "dif_municipal_estadual_2023",
    "dif_municipal_privada_2023",
    "dif_crianca_adulto",
    "ranking_uf_2023",
    "area_km2",
    "porte_relativo_na_uf",
    "taxa_privada_2023",
    "meta_2024",
    "meta_2025",
    "meta_2030",
    "inclinacao_meta_anual",
    "gap_2023_para_meta_2024",
)
