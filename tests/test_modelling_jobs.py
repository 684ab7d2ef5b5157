"""Test the modelling jobs against NumPy references. The baseline a model must beat is the prior year's rate alone."""

import numpy as np
import pandas as pd
import pytest

from letterlake.plans.base_table.jobs import analytical_base_table
from letterlake.plans.base_table.predictors import PREDICTOR_DESCRIPTIONS, RISK_PROBLEM
from letterlake.plans.modelling import explanation
from letterlake.plans.preparation.jobs import stratified_split_and_folds
from tests.helpers import (
    index_by_municipality,
    reference_logistic_fit,
    pairwise_auc,
    reference_feature_vectors,
    to_pandas,
)

FOLDS = range(5)

# The edge-case tables contain random rates, so they have no signal for a model to learn.
requires_signal = pytest.mark.parametrize("tables", ["shared"], indirect=True)


@pytest.fixture(scope="module")
def table(result_of) -> pd.DataFrame:
    return index_by_municipality(
        result_of(analytical_base_table).merge(result_of(stratified_split_and_folds))
    )


@pytest.fixture(scope="module")
def training(table) -> pd.DataFrame:
    return table[table.conjunto == "treino"]


@pytest.fixture(scope="module")
def holdout(table) -> pd.DataFrame:
    return table[table.conjunto == "teste"]


@pytest.fixture(scope="module")
def contributions(table) -> pd.DataFrame:
    features = prepare_features(table, table)
    return (features - features.mean()) * reference_logistic_fit(
        features, table.alfabetizado
    )[0]


def prepare_features(train_pdf: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
    return reference_feature_vectors(
        train_pdf, pdf, RISK_PROBLEM.numeric, RISK_PROBLEM.categorical
    )


def log_odds(train_pdf: pd.DataFrame, pdf: pd.DataFrame, c: float = 1.0) -> pd.Series:
    coefficients, intercept = reference_logistic_fit(
        prepare_features(train_pdf, train_pdf), train_pdf.alfabetizado, c
    )
    return prepare_features(train_pdf, pdf) @ coefficients + intercept


def auc(pdf: pd.DataFrame, scores: pd.Series) -> float:
    return pairwise_auc(pdf.alfabetizado, scores[pdf.index])


def misclassification_cost(
    pdf: pd.DataFrame, scores: pd.Series, threshold: float
) -> int:
    predicted_positive = scores[pdf.index] >= threshold
    return (
        3 * (predicted_positive & (pdf.alfabetizado == 0)).sum()
        + (~predicted_positive & (pdf.alfabetizado == 1)).sum()
    )


@requires_signal
def test_permutation_importance_ranks_all_predictors(result_of):
    ranking = result_of(explanation.permutation_importance).sort_values("posicao")
    assert sorted(ranking.variavel) == sorted(RISK_PROBLEM.predictors)
    assert ranking.queda_roc_auc.is_monotonic_decreasing
    assert ranking.queda_roc_auc.iloc[0] > 3 * ranking.desvio.iloc[0] > 0


def test_features_are_ranked_by_mean_absolute_contribution(contributions, result_of):
    ranking = (
        result_of(explanation.linear_attribution_ranking)
        .set_index("variavel")
        .sort_values("posicao")
    )
    magnitudes = ranking.contribuicao_media_absoluta
    assert magnitudes.to_dict() == pytest.approx(
        contributions.abs().mean().to_dict(), abs=1e-6
    )
    assert magnitudes.is_monotonic_decreasing
    assert (ranking.direcao == "aumenta a chance").equals(ranking.coeficiente >= 0)
    assert (
        ranking.descricao["nivel_alfabetizacao_2023_2"]
        == f"{PREDICTOR_DESCRIPTIONS['nivel_alfabetizacao_2023']} = 2"
    )


def test_explain_municipalities_returns_top_eight_features(contributions, result_of):
    explanations = result_of(explanation.explain_municipalities)
    magnitudes = explanations.pivot(
        index="id_municipio", columns="posicao", values="contribuicao"
    ).abs()
    np.testing.assert_allclose(
        magnitudes, -np.sort(-contributions.abs(), axis=1)[:, :8], atol=1e-5
    )
    expected_by_feature = contributions.stack()[
        pd.MultiIndex.from_frame(explanations[["id_municipio", "variavel"]])
    ]
    np.testing.assert_allclose(
        explanations.contribuicao, expected_by_feature, atol=1e-5
    )


@requires_signal
def test_explain_risk_averages_fold_models_and_adds_descriptions(
    table, training, result_of
):
    def get_source_predictor(feature: str) -> str:
        name = feature.removeprefix("missingindicator_")
        return (
            name
            if name in RISK_PROBLEM.numeric
            else next(filter(name.startswith, RISK_PROBLEM.categorical))
        )

    expected = 0
    for fold in FOLDS:
        train_pdf = training[training.fold != fold]
        features = prepare_features(train_pdf, table)
        fold_contributions = (features - features.mean()) * reference_logistic_fit(
            prepare_features(train_pdf, train_pdf), train_pdf.alfabetizado
        )[0]
        expected += fold_contributions.T.groupby(get_source_predictor).sum().T / len(
            FOLDS
        )

    explanations = result_of(explanation.explain_risk)
    magnitudes = explanations.pivot(
        index="id_municipio", columns="posicao", values="contribuicao"
    ).abs()
    np.testing.assert_allclose(
        magnitudes, -np.sort(-expected.abs(), axis=1)[:, :8], atol=1e-5
    )
    expected_by_predictor = expected.stack()[
        pd.MultiIndex.from_frame(explanations[["id_municipio", "variavel"]])
    ]
    np.testing.assert_allclose(
        explanations.contribuicao, expected_by_predictor, atol=1e-5
    )
    assert explanations.descricao.equals(
        explanations.variavel.map(PREDICTOR_DESCRIPTIONS)
    )
