import numpy as np
import pandas as pd
import pytest

from letterlake.operators import evaluation
from letterlake.operators.isotonic import apply_isotonic, fit_isotonic
from letterlake.plans.scores import jobs
from tests.helpers import reference_isotonic_fit, pairwise_auc, to_pandas


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Return scores for four models: all distinct, three-valued, clustered near 0 and 1, and nearly constant."""
    rng = np.random.default_rng(1)
    probability = rng.random(600)
    scores_by_model = {
        "smooth": probability,
        "steps": np.round(probability * 2) / 2,
        "ends": 1 / (1 + np.exp(90 * (0.5 - probability))),
        "spot": 0.3 + probability * 1e-9,
    }
    label = (rng.random(600) < probability).astype(int)
    return pd.concat(
        pd.DataFrame({"model": name, "p": p, "label": label})
        for name, p in scores_by_model.items()
    )


def average_precision(pdf: pd.DataFrame) -> float:
    return np.mean([pdf.label[pdf.p >= p].mean() for p in pdf.p[pdf.label == 1]])


def test_auc_is_exact_with_tied_scores(spark, scores, many_slices):
    for row in evaluation.measure(
        spark.createDataFrame(scores), ["model"], "p", "label"
    ).collect():
        group = scores[scores.model == row.model]
        expected = (
            pairwise_auc(group.label, group.p),
            average_precision(group),
            ((group.p - group.label) ** 2).mean(),
        )
        assert (row.roc_auc, row.pr_auc, row.brier) == pytest.approx(
            expected, abs=1e-12
        )


def test_approx_auc_is_within_tolerance_across_score_distributions(spark, scores):
    estimates = evaluation.approx_auc_metrics(
        spark.createDataFrame(scores), ["model"], "p", "label"
    ).collect()
    assert sorted(row.model for row in estimates) == sorted(set(scores.model))
    for row in estimates:
        group = scores[scores.model == row.model]
        assert (row.positivos, row.negativos) == (
            group.label.sum(),
            len(group) - group.label.sum(),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(group.label, group.p), abs=0.001
        )
        assert row.pr_auc == pytest.approx(average_precision(group), abs=0.005)


def test_approximate_auc_job_is_close_to_exact_metrics(result_of):
    approx, exact = (
        result_of(job).sort_values("modelo")
        for job in (jobs.approximate_auc, jobs.metric_panel)
    )
    np.testing.assert_allclose(approx.roc_auc, exact.roc_auc, atol=0.001)
    np.testing.assert_allclose(approx.pr_auc, exact.pr_auc, atol=0.005)


def test_isotonic_regression_matches_reference(spark, scores, many_slices):
    steps = fit_isotonic(spark.createDataFrame(scores), ["model"], "p", "label")
    grid_scores = scores.assign(p=np.tile(np.linspace(0, 1, 600), 4))
    inputs = pd.concat(
        [scores, grid_scores, scores.head(1).assign(model="never judged")]
    )
    calibrated = to_pandas(
        apply_isotonic(spark.createDataFrame(inputs), steps, ["model"], "p", "mapped")
    )
    assert len(calibrated) == len(inputs)
    assert calibrated.model[calibrated.mapped.isna()].tolist() == ["never judged"]
    for model, group in scores.groupby("model"):
        actual = calibrated[calibrated.model == model]
        np.testing.assert_allclose(
            actual.mapped,
            np.interp(actual.p, *reference_isotonic_fit(group.p, group.label)),
            atol=1e-9,
        )


def test_calibrated_mean_matches_positive_rate_per_model(tables, result_of):
    valid_scores = pd.read_parquet(f"{tables}/escores.parquet").query(
        "modelo.notna() and 0 <= probabilidade <= 1"
    )
    calibrated = result_of(jobs.isotonic_calibration).merge(
        valid_scores, validate="1:1"
    )
    assert len(calibrated) == len(valid_scores)
    for _, group in calibrated.query("0 <= taxa_observada <= 100").groupby("modelo"):
        assert group.probabilidade_calibrada.mean() == pytest.approx(
            (group.taxa_observada >= 60).mean()
        )
        assert group.sort_values(
            "probabilidade"
        ).probabilidade_calibrada.is_monotonic_increasing
