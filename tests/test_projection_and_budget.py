import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from letterlake.operators import bandits
from letterlake.operators.forecasting import damped_path, with_shrinkage_estimate
from letterlake.plans import charts
from letterlake.plans.interventions import policy
from letterlake.plans.projection import series
from tests.helpers import index_by_municipality, collect_sorted, to_pandas

CATALOGUE = bandits.Catalogue([2, 5, 7], ["books", "tutors", "buses"], [1.0, 2.0, 3.0])


@pytest.fixture
def statistics(spark):
    """Reward statistics where profile 0 has negative rewards for two interventions and profile 1 has no history."""
    decisions = [(0, 2, -1.0)] * 3 + [(0, 5, -4.0)] * 8
    return bandits.reward_statistics(
        spark.createDataFrame(decisions, ["perfil", "id_intervencao", "recompensa"])
    )


@pytest.fixture
def members(spark):
    return spark.range(8000).selectExpr("id", "id % 2 AS perfil")


def test_national_projection_computes_linear_and_damped_trends_from_three_years(
    sources,
):
    observed = {2023: 55.9, 2024: 59.2, 2025: 66.0}
    sources.write(
        "meta_nacional",
        [{"ano": year, "taxa_alfabetizacao": rate} for year, rate in observed.items()],
    )
    projection_df = sources.run(series.national_projection)
    pdf = to_pandas(projection_df).sort_values("ano").round(2)
    assert set(pdf.crescimento_anual) == {5.05}
    assert (
        pdf.projecao_linear.tolist()
        == pdf.projecao_holt.tolist()
        == [70.47, 75.52, 80.57, 85.62, 90.67]
    )
    assert pdf.projecao_amortecida.tolist() == [70.29, 73.94, 77.04, 79.68, 81.92]
    outlook_df = charts.national_outlook(
        sources.run(series.national_series), projection_df
    )
    assert [row.meta for row in outlook_df.collect()] == [
        None,
        59.9,
        64,
        67,
        71,
        74,
        77,
        80,
    ]


def test_damped_path_is_clamped_between_0_and_100(spark):
    input_df = spark.createDataFrame(
        [(99.0, 12.0), (1.0, -12.0), (50.0, None)], "start double, change double"
    )
    paths_df = input_df.select(*damped_path(F.col("start"), F.col("change"), 2))
    assert collect_sorted(paths_df) == [(None, None), (0.0, 0.0), (100.0, 100.0)]


def test_shrinkage_estimate_rounds_half_to_even_at_two_decimals(spark):
    rows = [
        ("a", 0.1, 0.1),
        ("a", 0.1, 0.12),
        ("b", 0.12, 0.1),
        ("b", 0.1, 0.1),
        ("c", 1.0, 1.07),
        (None, 1.0, 2.0),
    ]
    estimates_df = with_shrinkage_estimate(
        spark.createDataFrame(rows, ["g", "before", "after"]), "g", "before", "after"
    )
    expected = [
        (None, None),
        ("a", 0.0),
        ("a", 0.02),
        ("b", -0.02),
        ("b", 0.0),
        ("c", 0.07),
    ]
    assert collect_sorted(estimates_df, "g", "delta_projetado") == expected


def test_epsilon_greedy_explores_uniformly_at_epsilon_rate(members, statistics):
    assignments = to_pandas(
        bandits.assign_epsilon_greedy(members, "id", statistics, CATALOGUE)
    )
    epsilon = 0.3 * 0.999**12
    exploration_rows = assignments[assignments.explorou]
    assert set(assignments.epsilon) == {epsilon}
    assert set(
        assignments[~assignments.explorou].groupby(["perfil", "id_intervencao"]).groups
    ) == {(0, 7), (1, 2)}
    expected = len(assignments) * epsilon / 3
    counts = exploration_rows.id_intervencao.value_counts().to_dict()
    assert counts == pytest.approx(
        dict.fromkeys(CATALOGUE.ids, expected), abs=4 * math.sqrt(expected)
    )


def test_thompson_samples_follow_posterior_distributions(members, statistics):
    assignments = to_pandas(
        bandits.assign_thompson(members, "id", statistics, CATALOGUE)
    )
    posteriors = {0: ([-1.0, -4.0, 0.0], [1.5, 1.0, 3.0]), 1: (0.0, 3.0)}
    for profile, profile_rows in assignments.groupby("perfil"):
        samples, (mean, std) = np.vstack(profile_rows.amostras), posteriors[profile]
        z_scores = (samples - mean) / std
        tolerance = 5 / math.sqrt(len(profile_rows))
        np.testing.assert_allclose(z_scores.mean(axis=0), 0, atol=tolerance)
        np.testing.assert_allclose(np.cov(z_scores.T), np.eye(3), atol=tolerance)
        assert (
            profile_rows.id_intervencao.tolist()
            == np.take(CATALOGUE.ids, samples.argmax(axis=1)).tolist()
        )


@pytest.mark.parametrize(
    "job", [policy.epsilon_greedy_assignment, policy.thompson_assignment]
)
def test_random_assignments_are_independent_of_partitioning(
    spark, tables, result_of, configure, job
):
    baseline = index_by_municipality(result_of(job))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert index_by_municipality(to_pandas(job(spark, tables))).id_intervencao.equals(
        baseline.id_intervencao
    )
    assert baseline.index.is_unique
