"""Test the learners on small datasets against brute-force references, Spark ML and holdout data."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from letterlake.errors import MissingDataError, SingleClassError
from letterlake.learning import arrays, extra_trees, importance, logistic
from letterlake.learning.boosting import BoostingParams
from letterlake.learning.classifier import Classifier, fit_classifier, refit
from letterlake.learning.extra_trees import ExtraTreesParams
from letterlake.learning.families import MODEL_FAMILIES, fit_all
from letterlake.learning.forest import RandomForestParams
from letterlake.learning.importance import rank_by_permutation, add_donor_values
from letterlake.learning.logistic import LogisticParams
from letterlake.learning.shapley import TreeExplainer
from letterlake.learning.training_data import Problem, TrainingData
from tests.helpers import (
    reference_logistic_fit,
    pairwise_auc,
    reference_feature_vectors,
    collect_sorted,
    to_pandas,
)

PROBLEM = Problem("id", "label", ("a", "b", "gappy", "flat"), ("kind",))
TRAIN_FILTER = "id < 900"


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Synthetic data whose label depends on `a` and on an `a * b` interaction that only tree models can capture."""
    rng, num_rows = np.random.default_rng(3), 1500
    a, b = rng.integers(-4, 5, (2, num_rows)).astype(float)
    columns = {
        "id": range(num_rows),
        "a": a,
        "b": b,
        "gappy": rng.choice([0.0, 1.0, 5.0, math.nan], num_rows),
        "flat": 1.0,
        "kind": rng.choice(np.array(["x", "", None]), num_rows),
        "label": (0.4 * a + 0.5 * a * b + rng.logistic(size=num_rows) > 1).astype(int),
        "fold": np.arange(num_rows) % 5,
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(
        rows.astype(object).where(rows.notna(), None)
    ).checkpoint()


@pytest.fixture(scope="module")
def data(frame):
    with TrainingData(frame, PROBLEM, [F.expr(TRAIN_FILTER)]) as training_data:
        yield training_data


@pytest.fixture(scope="module")
def matrix(rows) -> np.ndarray:
    return reference_feature_vectors(
        rows.query(TRAIN_FILTER), rows, PROBLEM.numeric, PROBLEM.categorical
    ).to_numpy()


def fit_scorer(data: TrainingData, params):
    return refit(data, params).members[0].scorer


def predict_probabilities(model: Classifier, frame) -> np.ndarray:
    return to_pandas(model.transform(frame)).sort_values("id").probabilidade.to_numpy()


def spark_ml_probabilities(estimator, data: TrainingData, frame) -> np.ndarray:
    features_df = (
        data.preparation.transform(frame)
        .withColumn("features", array_to_vector("features"))
        .coalesce(1)
    )
    scored_df = estimator.fit(features_df.where(TRAIN_FILTER)).transform(features_df)
    return np.array(
        [
            row[1]
            for row in collect_sorted(
                scored_df.select("id", vector_to_array("probability")[1])
            )
        ]
    )


def brute_force_tree(
    matrix: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    predictions = np.full(len(labels), labels.mean())
    splits = [
        column <= threshold for column in matrix.T for threshold in np.unique(column)
    ]
    splits = [left for left in splits if min_leaf <= left.sum() <= len(left) - min_leaf]
    if depth and splits:
        left = min(
            splits,
            key=lambda left: sum(
                mask.sum() * labels[mask].var() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree(
                matrix[mask], labels[mask], depth - 1, min_leaf
            )
    return predictions


def brute_force_shapley(trees, row: np.ndarray) -> np.ndarray:
    def expected_value(node: int, coalition: tuple) -> float:
        feature = trees.feature[node]
        children = (trees.left[node], trees.right[node])
        if feature < 0:
            return trees.value[node]
        if feature in coalition:
            return expected_value(
                children[int(row[feature] > trees.threshold[node])], coalition
            )
        return (
            sum(
                trees.cover[child] * expected_value(child, coalition)
                for child in children
            )
            / trees.cover[node]
        )

    num_features = len(row)
    coalitions = [
        coalition
        for size in range(num_features + 1)
        for coalition in combinations(range(num_features), size)
    ]
    payoffs = {
        coalition: sum(expected_value(root, coalition) for root in trees.roots)
        for coalition in coalitions
    }
    shap_values = np.zeros(num_features)
    for coalition in coalitions:
        for feature in set(range(num_features)) - set(coalition):
            marginal_gain = (
                payoffs[tuple(sorted((*coalition, feature)))] - payoffs[coalition]
            )
            shap_values[feature] += (
                marginal_gain
                / num_features
                / math.comb(num_features - 1, len(coalition))
            )
    return shap_values


@pytest.mark.parametrize(
    "rule",
    [LogisticParams(), LogisticParams(c=0.01, balanced=True)],
    ids=["plain", "balanced"],
)
def test_logistic_regression_converges_to_reference_solution(data, rows, matrix, rule):
    labels = rows.label[:900].to_numpy()
    weights = (450 / np.bincount(labels))[labels] if rule.balanced else 1.0
    coefficients, intercept = reference_logistic_fit(
        matrix[:900], labels, rule.c, weights
    )
    scorer = fit_scorer(data, rule)
    np.testing.assert_allclose(
        [*scorer.coefficients, scorer.intercept], [*coefficients, intercept], atol=1e-6
    )


def test_logistic_regression_matches_spark_ml(data, frame):
    expected = spark_ml_probabilities(
        LogisticRegression(regParam=1 / 900, standardization=False), data, frame
    )
    np.testing.assert_allclose(
        predict_probabilities(refit(data, LogisticParams()), frame), expected, atol=1e-3
    )


def test_decision_tree_selects_best_split_at_every_node(data, frame, rows, matrix):
    params = replace(MODEL_FAMILIES["decision_tree"].default, max_depth=4)
    expected = brute_force_tree(
        matrix[:900], rows.label[:900].to_numpy(), params.max_depth, params.min_leaf
    )
    np.testing.assert_allclose(
        predict_probabilities(refit(data, params), frame)[:900], expected, atol=1e-12
    )


@pytest.mark.parametrize(
    ("rule", "rival"),
    [
        (
            RandomForestParams(trees=45),
            lambda: RandomForestClassifier(
                numTrees=45, maxDepth=30, minInstancesPerNode=5, seed=1
            ),
        ),
        (
            BoostingParams(trees=20),
            lambda: GBTClassifier(
                maxIter=20, maxDepth=5, minInstancesPerNode=20, seed=1
            ),
        ),
    ],
    ids=["forest", "boosting"],
)
def test_ensemble_holdout_auc_is_comparable_to_spark_ml(data, frame, rows, rule, rival):
    actual = predict_probabilities(refit(data, rule), frame)
    baseline = spark_ml_probabilities(rival(), data, frame)
    assert (
        pairwise_auc(rows.label[900:], actual[900:])
        > pairwise_auc(rows.label[900:], baseline[900:]) - 0.02
    )


def test_extra_trees_outperform_linear_model_on_feature_interaction(data, rows, matrix):
    model_params = (
        replace(MODEL_FAMILIES["extra_trees"].default, trees=60),
        LogisticParams(),
    )
    trees_auc, linear_auc = (
        pairwise_auc(rows.label[900:], fit_scorer(data, params).score(matrix[900:]))
        for params in model_params
    )
    assert trees_auc > 0.88 > linear_auc + 0.1


def test_boosting_stops_early_on_noise(frame):
    noise_df = frame.withColumn("label", F.pmod(F.hash("id"), F.lit(2)))
    assert (
        len(fit_classifier(noise_df, PROBLEM, BoostingParams()).members[0].scorer.roots)
        < 30
    )


def test_tree_growth_is_limited_by_leaf_size_not_depth(spark):
    alternating_df = spark.range(110).selectExpr(
        "id", "double(id DIV 5) AS x", "int(id DIV 5 % 2) AS label"
    )
    model = fit_classifier(
        alternating_df,
        Problem("id", "label", ("x",), ()),
        RandomForestParams(trees=1, bootstrap=False),
    )
    assert predict_probabilities(model, alternating_df).tolist() == [
        i // 5 % 2 for i in range(110)
    ]
    assert len(TreeExplainer(model.members[0].scorer).levels) > 12


def test_trees_fit_on_bounded_sample_and_score_all_rows(data, frame):
    model = refit(
        data,
        RandomForestParams(trees=1, max_depth=2, bootstrap=False, max_fit_rows=100),
    )
    assert model.members[0].scorer.cover.max() == 100
    assert np.isfinite(predict_probabilities(model, frame)).sum() == 1500


def test_boosting_scores_match_underlying_spark_ml_model(data, frame, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    actual = predict_probabilities(
        refit(data, BoostingParams(trees=4, max_depth=3)), frame
    )
    np.testing.assert_allclose(
        actual,
        spark_ml_probabilities(GBTClassifier(maxIter=1), data, frame),
        atol=1e-12,
    )


def test_extra_trees_node_statistics_match_routed_rows(
    frame, rows, matrix, monkeypatch
):
    monkeypatch.setattr(extra_trees, "MAX_OPEN_NODES", 24)
    params = ExtraTreesParams(trees=6, max_depth=3, min_leaf=40)
    with TrainingData(
        frame, PROBLEM, [F.expr("gappy IS NOT NULL"), F.expr(TRAIN_FILTER)]
    ) as two_subsets:
        _, trees = fit_all(two_subsets, [(0, params), (1, params)])
    queue = [(root, np.arange(900)) for root in trees.roots]
    for node, row_indices in queue:
        assert trees.cover[node] == len(row_indices) >= 40
        assert 6 * trees.value[node] == pytest.approx(rows.label[row_indices].mean())
        if trees.feature[node] >= 0:
            left_mask = (
                matrix[row_indices, trees.feature[node]] <= trees.threshold[node]
            )
            queue += [
                (trees.left[node], row_indices[left_mask]),
                (trees.right[node], row_indices[~left_mask]),
            ]
    thresholds = trees.threshold[trees.feature >= 0]
    assert (len(trees.roots), len(queue)) == (6, len(trees.cover))
    assert len(set(thresholds)) == len(thresholds) > 12


def test_fit_is_independent_of_partitioning_and_cache_eviction(
    spark, data, frame, monkeypatch
):
    monkeypatch.setattr(arrays, "MAX_TASK_ROWS", 200)
    tree_params = RandomForestParams(trees=12, max_depth=3), BoostingParams(
        trees=2, max_depth=2
    )
    with TrainingData(
        frame.repartition(5), PROBLEM, [F.expr(TRAIN_FILTER)]
    ) as repartitioned:
        linear_scorer = fit_scorer(repartitioned, LogisticParams())
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        tree_scorers = {
            params: fit_scorer(repartitioned, params) for params in tree_params
        }
    np.testing.assert_allclose(
        linear_scorer.coefficients,
        fit_scorer(data, LogisticParams()).coefficients,
        atol=1e-10,
    )
    for params in tree_params:
        np.testing.assert_array_equal(
            tree_scorers[params].value, fit_scorer(data, params).value
        )


@pytest.mark.parametrize(
    "rule",
    [RandomForestParams(trees=3, max_depth=6), BoostingParams(trees=3)],
    ids=["forest", "boosting"],
)
def test_shapley_values_match_brute_force(data, matrix, rule):
    trees = fit_scorer(data, rule)
    explainer = TreeExplainer(trees)
    shap_values = explainer.contributions(matrix)
    expected = [brute_force_shapley(trees, row) for row in matrix[:4]]
    np.testing.assert_allclose(shap_values[:4], expected, atol=1e-12)
    np.testing.assert_allclose(
        shap_values.sum(axis=1) + explainer.expected_score,
        trees.score(matrix),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "rule",
    [LogisticParams(), RandomForestParams(trees=3, max_depth=2)],
    ids=["logistic", "forest"],
)
def test_save_load_round_trip_preserves_scores(spark, data, frame, tmp_path, rule):
    model = replace(refit(data, rule), threshold=0.7, notes={"roc_auc": 0.9})
    model.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    edge_case_df = frame.withColumns({"a": F.lit(math.inf), "kind": F.lit("unseen")})
    assert (loaded.threshold, loaded.notes) == (0.7, {"roc_auc": 0.9})
    assert (
        predict_probabilities(loaded, edge_case_df).tolist()
        == predict_probabilities(model, edge_case_df).tolist()
    )


@pytest.mark.parametrize("steps", [1, 4, 50])
def test_tree_scores_equal_sum_of_leaf_values(data, matrix, monkeypatch, steps):
    monkeypatch.setattr("letterlake.learning.trees.STEPS_AT_ONCE", steps)
    trees = fit_scorer(data, ExtraTreesParams(trees=4))

    def leaf_value(node: int, row: np.ndarray) -> float:
        while trees.feature[node] >= 0:
            node = (
                trees.left[node]
                if row[trees.feature[node]] <= trees.threshold[node]
                else trees.right[node]
            )
        return trees.value[node]

    assert trees.score(matrix).tolist() == [
        sum(leaf_value(root, row) for root in trees.roots) for row in matrix
    ]
    assert trees.score(matrix[:0]).tolist() == []


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingDataError, match="train one first"):
        Classifier.load(spark, str(tmp_path))


def test_fit_raises_on_single_class(frame):
    with pytest.raises(SingleClassError):
        fit_classifier(frame.where("label = 1"), PROBLEM, LogisticParams())


def test_each_repeat_is_a_distinct_permutation_of_all_rows(spark, many_slices):
    df = spark.range(60).selectExpr("id", "if(id < 6, NULL, id) AS x")
    permutations = set()
    permuted = to_pandas(add_donor_values(df, "id", "x", range(1, 4), seed=1))
    for _, repeat_rows in permuted.fillna(-1).sort_values("id").groupby("repeat"):
        assert (
            sorted(repeat_rows.donor)
            == repeat_rows.x.tolist()
            == [-1] * 6 + list(range(6, 60))
        )
        permutations.add(tuple(repeat_rows.donor))
    assert len(permutations) == 3


def test_permutation_importance_equals_auc_drop_per_predictor(
    data, frame, rows, monkeypatch
):
    monkeypatch.setattr(importance, "MAX_SCORES_AT_ONCE", 1)
    model = refit(data, LogisticParams())
    permuted = to_pandas(
        add_donor_values(frame.select("id"), "id", "id", range(1, 3), seed=1)
    )
    permutations = permuted.sort_values("id").groupby("repeat").donor

    def compute_auc(pdf: pd.DataFrame) -> float:
        features = reference_feature_vectors(
            rows.query(TRAIN_FILTER), pdf, PROBLEM.numeric, PROBLEM.categorical
        )
        return pairwise_auc(
            rows.label, model.members[0].probability(features.to_numpy())
        )

    for name, mean, std, _ in rank_by_permutation(
        model, frame, PROBLEM, repeats=2, seed=1
    ).collect():
        auc_drops = [
            compute_auc(rows)
            - compute_auc(rows.assign(**{name: rows[name].to_numpy()[order]}))
            for _, order in permutations
        ]
        assert (mean, std) == pytest.approx(
            (np.mean(auc_drops), np.std(auc_drops)), abs=1e-12
        )


def test_constant_predictor_has_zero_permutation_importance(data, frame):
    ranking = rank_by_permutation(
        refit(data, LogisticParams()),
        frame.where(f"NOT {TRAIN_FILTER}"),
        PROBLEM,
        repeats=3,
    )
    ranking = to_pandas(ranking).set_index("variavel")
    assert ranking.posicao["a"] == 1
    assert (ranking.queda_roc_auc["flat"], ranking.desvio["flat"]) == (0, 0)


def test_training_sample_uses_large_partitions_to_amortize_histogram_cost(spark):
    large_df = spark.range(60_000).selectExpr(
        "id", "double(id % 9) AS x", "int(id % 2) AS label"
    )
    with TrainingData(
        large_df, Problem("id", "label", ("x",), ()), [F.lit(True)]
    ) as training_data:
        sample_df = training_data.sample(0, None)
    assert (sample_df.count(), sample_df.rdd.getNumPartitions()) == (60_000, 1)


def test_shapley_lookup_tables_match_integration(data, matrix, monkeypatch):
    trees = fit_scorer(data, ExtraTreesParams(trees=5, max_depth=6))
    lookup_explainer = TreeExplainer(trees)
    monkeypatch.setattr("letterlake.learning.shapley.MAX_TABLE_CELLS", 0)
    integration_explainer = TreeExplainer(trees)
    assert lookup_explainer.tables and integration_explainer.tables is None
    np.testing.assert_allclose(
        lookup_explainer.contributions(matrix),
        integration_explainer.contributions(matrix),
        atol=1e-12,
    )
