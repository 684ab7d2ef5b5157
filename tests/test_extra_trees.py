"""Check that bundled and level-wise training produce identical extra trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from letterlake.functions.hashing import (
    array_bits,
    array_uniform,
    random_bits,
    uniform_draw,
)
from letterlake.learning import extra_trees
from letterlake.learning.extra_trees import ExtraTreesParams
from letterlake.learning.families import fit_all
from letterlake.learning.training_data import Problem, TrainingData


@pytest.fixture(scope="module")
def data(spark):
    feature_exprs = [
        "sin(id) AS a",
        "id % 2 AS b",
        "id % 2 AS twin",
        "if(id < 20, NULL, id % 7) AS gappy",
        "1 AS flat",
    ]
    df = spark.range(300).selectExpr(
        "id", *feature_exprs, "int(sin(id) + id % 2 + cos(id * id) > 0.5) AS label"
    )
    problem = Problem("id", "label", ("a", "b", "twin", "gappy", "flat"), ())
    with TrainingData(
        df, problem, [F.expr("id >= 20"), F.expr("id < 250")]
    ) as training_data:
        yield training_data


def test_numpy_random_draws_match_spark(spark):
    keys = np.array([-(2**63), -1, 0, 1, 2**32 + 1, 2**63 - 1])
    draw_exprs = [
        random_bits(7, "cut"),
        random_bits(7, "cut", "key"),
        uniform_draw(7, "cut", "key"),
    ]
    rows = (
        spark.createDataFrame([(key,) for key in keys.tolist()], "key bigint")
        .select(*draw_exprs)
        .collect()
    )
    salts, spark_bits, spark_uniforms = map(list, zip(*rows, strict=True))
    (numpy_bits,) = array_bits(np.array(salts[:1]), keys)
    assert (numpy_bits.tolist(), array_uniform(numpy_bits).tolist()) == (
        spark_bits,
        spark_uniforms,
    )


def test_small_training_set_does_not_persist_node_assignments(data, monkeypatch):
    monkeypatch.setattr(
        extra_trees,
        "temporary_folder",
        lambda spark: pytest.fail("placements were stored"),
    )
    (trees,) = fit_all(data, [(1, ExtraTreesParams())])
    assert trees.cover[trees.roots].tolist() == [250] * 400


def test_bundled_and_level_wise_training_produce_identical_trees(data, monkeypatch):
    monkeypatch.setattr(extra_trees, "PLACEMENTS_PER_TASK", 600)
    monkeypatch.setattr(extra_trees, "MAX_OPEN_NODES", 100)
    requests = [(subset, ExtraTreesParams(trees=5, max_depth=5)) for subset in (1, 0)]
    bundled_models = fit_all(data, requests)
    monkeypatch.setattr(extra_trees, "MAX_BUNDLE_ROWS", 0)
    for bundled, level_wise in zip(
        bundled_models, fit_all(data, requests), strict=True
    ):
        np.testing.assert_equal(vars(bundled), vars(level_wise))
