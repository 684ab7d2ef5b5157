"""Test that metrics computed from sorted runs of scores match metrics computed from individual rows."""

import numpy as np
import pyarrow as pa
import pytest

from letterlake.learning import score_runs
from letterlake.learning.score_runs import (
    RUN_SCHEMA,
    compute_run_metrics,
    build_sorted_run,
)
from letterlake.operators.evaluation import measure


@pytest.mark.parametrize("scores_per_range", [40, score_runs.SCORES_PER_RANGE])
def test_run_metrics_match_row_based_metrics(spark, monkeypatch, scores_per_range):
    monkeypatch.setattr(score_runs, "SCORES_PER_RANGE", scores_per_range)
    monkeypatch.setattr(score_runs, "EDGE_STEP", 3)
    rng = np.random.default_rng(5)
    scores = rng.random(600)
    labels = (rng.random(600) < scores).astype(int)
    groups = [
        (scores, labels),
        (scores.round(1), labels),
        (np.full(600, 0.5), labels),
        (scores, np.ones(600, int)),
    ]
    chunks = np.split(np.arange(600), [1, 150, 400])
    runs = [
        build_sorted_run(group, y_score[chunk], y_true[chunk])
        for group, (y_score, y_true) in enumerate(groups)
        for chunk in chunks
    ]
    row_tables = [
        pa.table({"group": [group] * 600, "p": y_score, "label": y_true})
        for group, (y_score, y_true) in enumerate(groups)
    ]

    actual = sorted(
        compute_run_metrics(
            spark.createDataFrame(pa.Table.from_batches(runs))
        ).collect()
    )
    expected = sorted(
        measure(
            spark.createDataFrame(pa.concat_tables(row_tables)), ["group"], "p", "label"
        ).collect()
    )
    assert [row.roc_auc for row in actual] == [row.roc_auc for row in expected]
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict(), abs=1e-12) for row in expected
    ]


def test_empty_input_returns_no_metrics(spark):
    assert compute_run_metrics(spark.createDataFrame([], RUN_SCHEMA)).collect() == []
