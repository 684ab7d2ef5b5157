"""Check results against hand-calculated values, using default and custom parameters."""

import math
from datetime import datetime, timedelta

import pytest

from letterlake.operators.bandits import EpsilonSchedule
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.profiling import boxplot_statistics
from letterlake.plans.interventions import policy
from letterlake.plans.lake import jobs as lake
from letterlake.plans.projection import pace, series
from letterlake.plans.scores import jobs as scores
from tests.helpers import result, collect_sorted


def assert_rows(df, expected: list[tuple], *columns: str) -> None:
    assert collect_sorted(df, *columns) == [pytest.approx(row) for row in expected]


def write_decision_log(sources, decisions: list[tuple[str, int, float]]) -> None:
    """Write one profile's (agent, intervention, reward) decisions in chronological order with descending IDs."""
    sources.write(
        "intervencoes",
        [{"id_intervencao": arm_id, "custo_relativo": 1.0} for arm_id in (1, 2)],
    )
    rows = [
        {
            "id_decisao": -step,
            "agente": agent,
            "id_intervencao": intervention_id,
            "recompensa": reward,
        }
        | {
            "perfil": 0,
            "id_municipio": "0100001",
            "decidido_em": datetime(2024, 1, 1) + timedelta(days=step),
        }
        for step, (agent, intervention_id, reward) in enumerate(decisions)
    ]
    sources.write("decisoes", rows)


def write_scores(sources, pairs: list[tuple[float, float]]) -> None:
    sources.write(
        "escores",
        [
            {"modelo": "m", "probabilidade": p, "taxa_observada": rate}
            for p, rate in pairs
        ],
    )


def test_holt_selects_smoothing_parameters_that_minimize_forecast_error(sources):
    # After 10 and 20, the forecast error at 40 is 10. The next forecast is 40 + 10 * alpha * (1 + beta), which
    # matches 47.5 only for alpha = beta = 0.5. The final level is then 47.5 and the trend is 12.5.
    rates = {2025: 10.0, 2026: 20.0, 2027: 40.0, 2028: 47.5}
    sources.write(
        "indicador_municipio",
        [result(year=year, rate=rate) for year, rate in rates.items()],
    )
    assert_rows(
        sources.run(series.holt_forecast),
        [("0100001", "holt", 0.5, 0.5, 47.5 + 2 * 12.5)],
    )


def test_damping_controls_trend_decay(sources):
    rows = [result(year=2027, rate=40.0), result(year=2028, rate=48.0)]
    sources.write("indicador_municipio", rows)
    sources.write("meta_nacional", rows)
    for job in (series.national_projection, series.municipal_trend_scenarios):
        assert_rows(
            sources.run(job, damping=0.5),
            [(2029, 52.0), (2030, 54.0)],
            "ano",
            "projecao_amortecida",
        )


def test_state_weight_controls_shrinkage_toward_state_mean(sources):
    rates_2024 = {"0100001": 50.0, "0100002": 66.0}
    microregion = {"mesorregiao": {"uf": {"sigla": "AA"}}}
    sources.write("estados", [{"codigo_uf": "01", "sigla_uf": "AA"}])
    sources.write(
        "localidades",
        [{"id": code, "microrregiao": microregion} for code in rates_2024],
    )
    rows = [result(code, 2023, 50.0) for code in rates_2024] + [
        result(code, 2024, rate) for code, rate in rates_2024.items()
    ]
    sources.write("indicador_municipio", rows)
    assert_rows(
        sources.run(pace.shrunken_change, state_weight=0.25),
        [(2.0,), (14.0,)],
        "delta_projetado",
    )
    projection_df = sources.run(
        pace.municipal_projection, damping=0.5, state_weight=0.25
    )
    assert_rows(
        projection_df, [(51.0, 51.5), (73.0, 76.5)], "projecao_2025", "projecao_2026"
    )


def test_ucb_exploration_bonus_can_outweigh_lower_mean_reward(sources):
    write_decision_log(
        sources, [("a", 1, 3.0), ("a", 1, 3.0), ("a", 2, 0.0), ("a", 2, 4.0)]
    )
    assert_rows(
        sources.run(policy.ucb_next_arm),
        [(0, 4, 2, False, 2 + 2 * math.sqrt(math.log(4)))],
    )
    assert_rows(
        sources.run(policy.ucb_next_arm, optimism=0.25), [(0, 4, 1, False, 3.0)]
    )


def test_epsilon_decays_to_configured_minimum(sources):
    write_decision_log(sources, [("a", 1, 3.0)])
    for min_epsilon, expected_epsilon in {0.1: 0.8 * 0.5**2, 0.3: 0.3}.items():
        assignments_df = sources.run(
            policy.epsilon_greedy_assignment,
            exploration=EpsilonSchedule(0.8, 0.5, min_epsilon),
        )
        assert_rows(assignments_df, [(expected_epsilon,)], "epsilon")


def test_regret_is_gap_to_best_mean_reward(sources):
    # Interventions 1 and 2 have mean rewards of 1 and 3, so each choice of intervention 1 adds 2 to the regret.
    write_decision_log(
        sources,
        [*[("a", 1, 0.5)] * 6, *[("a", 2, 3.0)] * 21, ("b", 1, 4.0), ("b", 2, 3.0)],
    )
    expected_comparison = [
        ("a", 27, 12.0, 66.0, 21 / 27, 1, 1, True),
        ("b", 2, 2.0, 7.0, 0.5, 1, 0, False),
    ]
    assert_rows(sources.run(policy.agent_comparison), expected_comparison)
    expected_history = [
        ("a", 0, 2.0, 0.5, 0.0),
        ("a", 25, 12.0, 63.0, 20 / 26),
        ("b", 0, 2.0, 4.0, 0.0),
    ]
    assert_rows(sources.run(policy.regret_history), expected_history)


def test_equal_probabilities_share_a_calibration_bin(sources):
    write_scores(
        sources,
        [
            (0.1, 0.0),
            *[(0.2, 59.0)] * 3,
            (0.2, 60.0),
            *[(0.9, 70.0)] * 3,
            *[(0.9, 10.0)] * 3,
        ],
    )
    expected_bins = [
        ("m", 1, 0.1, 0.2, 5, 0.18, 0.2, 0.02),
        ("m", 2, 0.2, 0.9, 6, 0.9, 0.5, 0.4),
    ]
    assert_rows(sources.run(scores.calibration_table), expected_bins)


def test_spearman_correlation_uses_average_rank_for_ties(sources):
    # Centred and rescaled, the values are (-2, -1, -1, 4) and (-3, -1, 1, 3),
    # and the ranks are (-3, 0, 0, 3) and (-3, -1, 1, 3).
    write_scores(sources, [(0.1, 10.0), (0.2, 30.0), (0.2, 50.0), (0.7, 70.0)])
    expected = [("m", 4, 18 / math.sqrt(22 * 20), 18 / math.sqrt(18 * 20))]
    assert_rows(sources.run(scores.score_rate_correlation), expected)


def test_boxplot_whiskers_exclude_outliers_and_are_clamped_to_quartiles(spark):
    groups = {"reach": [-5, 10, 15, 20, 36], "inside": [0, 0, 0, 100]}
    df = create_small_frame(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )
    assert_rows(
        boxplot_statistics(df, ["g"], "x"),
        [("inside", 0, 0, 25, 0, 25), ("reach", 10, 15, 20, -5, 20)],
    )


def test_indicator_is_left_joined_to_all_matching_targets(sources):
    sources.write(
        "indicador_municipio", [result(rate=60.0), result("0100002"), result(rede="2")]
    )
    sources.write(
        "meta_municipio",
        [result(meta_alfabetizacao_2025=target) for target in (60.0, 62.5)],
    )
    expected = [
        ("0100001", -2.5, "NAO_ATINGIU"),
        ("0100001", 0.0, "ATINGIU"),
        ("0100002", None, "NAO_ATINGIU"),
    ]
    gold_df = sources.run(lake.gold_indicator_vs_target)
    assert_rows(gold_df, expected, "id_municipio", "gap_meta_2025", "status_meta_2025")


def test_state_evolution_uses_sample_stddev_of_municipal_rates(sources):
    rows = [
        result(rate=40.0, media_portugues=700.0),
        result(rate=50.0),
        result(rate=66.0, media_portugues=705.0),
    ]
    rows += [result(rede="2"), result(serie=None), result(year=2024)]
    sources.write("indicador_uf", [row | {"sigla_uf": "AA"} for row in rows])
    # The squared deviations from the mean of 52 sum to 344, so the sample stddev is sqrt(344 / 2) = 13.11.
    expected = [
        ("AA", 2023, 2, 52.0, 40.0, 66.0, 13.11, 702.5),
        ("AA", 2024, 2, 50.0, 50.0, 50.0, None, None),
    ]
    assert_rows(sources.run(lake.gold_state_evolution), expected)
