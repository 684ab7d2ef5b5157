import math

import numpy as np
import pandas as pd
import pytest

from letterlake.errors import LeakageError
from letterlake.operators import correlation, profiling
from letterlake.plans.exploration import jobs
from tests.helpers import collect_sorted


@pytest.fixture(scope="module")
def raw_results(tables) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/indicador_municipio.parquet")


@pytest.fixture
def candidates(spark):
    return spark.range(50).selectExpr(
        "double(id) AS outcome",
        "if(id % 5 = 0, NULL, -2 * id) AS mirror",
        "id + 40 * (id % 2) AS loose",
        "id % 3 AS unrelated",
        "7 AS flat",
        "'text' AS name",
    )


def test_approximate_quantiles_are_within_rank_error(raw_results, result_of):
    approx_quantiles = result_of(jobs.approximate_quantiles)
    assert len(approx_quantiles) == raw_results.ano.nunique() * 2 * 5
    for row in approx_quantiles.itertuples():
        values = raw_results.loc[raw_results.ano == row.ano, row.coluna].loc[
            np.isfinite
        ]
        rank = len(values) * row.percentil / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n == len(values)
        assert (values < row.valor).sum() <= rank + tolerance
        assert (values <= row.valor).sum() >= rank - tolerance


def test_null_and_approximate_distinct_counts_match_pandas(raw_results, result_of):
    profile = result_of(jobs.approximate_cardinality).set_index("coluna")
    assert profile.nulos.to_dict() == raw_results.isna().sum().to_dict()
    assert profile.distintos.to_dict() == pytest.approx(
        raw_results.nunique().to_dict(), rel=0.05, abs=2
    )


def test_nan_counts_as_null_but_empty_string_does_not(spark):
    rows = [(math.nan, "", None), (1.0, " ", None), (1.0, None, None)]
    profile_df = profiling.cardinalities(
        spark.createDataFrame(rows, "a double, b string, c int")
    )
    assert collect_sorted(profile_df) == [
        ("a", 1, 1, True),
        ("b", 1, 2, False),
        ("c", 3, 0, True),
    ]


@pytest.mark.parametrize("culprit", ["outcome", "mirror"])
def test_leakage_check_raises_with_leaking_predictor_name(candidates, culprit):
    with pytest.raises(LeakageError, match=f": {culprit}"):
        correlation.check_no_leakage(
            candidates, ["loose", culprit], "outcome", ["outcome"]
        )


def test_passing_leakage_check_returns_most_correlated_predictor(candidates):
    most_correlated = correlation.check_no_leakage(
        candidates, ["flat", "unrelated", "loose", "name"], "outcome", []
    )
    assert most_correlated.variavel == "loose"


def test_pruning_keeps_higher_priority_predictor_of_correlated_pair(candidates):
    pruning_log = correlation.prune_redundant(
        candidates, ["flat", "mirror", "loose", "outcome"]
    )
    assert collect_sorted(pruning_log, "variavel", "motivo", "par") == [
        ("flat", "constante", None),
        ("loose", "mantida", None),
        ("mirror", "mantida", None),
        ("outcome", "redundante", "mirror"),
    ]
