"""Test that an ensemble's per-row predictor contributions are computed without a shuffle."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from letterlake.learning.attribution import Attribution, add_predictor_contributions
from letterlake.learning.classifier import Classifier, Member
from letterlake.learning.families import fit_all
from letterlake.learning.forest import RandomForestParams
from letterlake.learning.logistic import LogisticParams
from letterlake.learning.training_data import Problem, TrainingData
from tests.helpers import get_query_plan, to_pandas

PROBLEM = Problem("id", "label", ("a", "gappy", "empty"), ("kind",))


@pytest.fixture(scope="module")
def frame(spark):
    return spark.range(0, 300, 1, 2 * spark.sparkContext.defaultParallelism).selectExpr(
        "id",
        "double(id % 11) AS a",
        "double(nullif(id % 7, 3)) AS gappy",
        "double(NULL) AS empty",
        "array('x', 'y', NULL)[id % 3] AS kind",
        "int(id % 11 + id % 7 + id % 3 + id % 5 > 10) AS label",
    )


@pytest.fixture(scope="module")
def model(frame) -> Classifier:
    subset_params = list(
        enumerate(
            [
                LogisticParams(),
                RandomForestParams(trees=2, max_depth=3),
                LogisticParams(c=0.1),
            ]
        )
    )
    with TrainingData(
        frame, PROBLEM, [F.col("id") % 4 != subset for subset, _ in subset_params]
    ) as data:
        members = [
            Member(subset, *fit_all(data, [(subset, params)]))
            for subset, params in subset_params
        ]
        return Classifier(data.preparation, members)


def to_contribution_matrix(contributions_df) -> np.ndarray:
    return np.vstack(to_pandas(contributions_df).sort_values("id").contributions)


def test_contributions_are_averaged_across_ensemble_members(model, frame):
    expected = 0
    for member in model.members:
        attribution = Attribution.of(replace(model, members=[member]), frame, "id")
        feature_to_predictor = np.array(attribution.layout.predictors)[
            :, None
        ] == np.array(PROBLEM.predictors)
        expected += (
            to_contribution_matrix(attribution.rows)
            @ feature_to_predictor
            / len(model.members)
        )
    actual = to_contribution_matrix(
        add_predictor_contributions(model, frame, "id", PROBLEM.predictors)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_contributions_column_is_appended_without_union_or_shuffle(model, frame):
    contributions_df = add_predictor_contributions(
        model, frame, "id", PROBLEM.predictors
    )
    assert [
        node
        for node in ("Union", "Aggregate", "Exchange", "Join")
        if node in get_query_plan(contributions_df)
    ] == []
    assert contributions_df.columns == [*frame.columns, "contributions"]
