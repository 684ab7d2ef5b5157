import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from letterlake.learning import categories, scaling
from letterlake.learning.preparation import Preparation
from letterlake.operators.splitting import with_stratified_split
from letterlake.plans.base_table.jobs import analytical_base_table
from letterlake.plans.base_table.predictors import RISK_PROBLEM
from letterlake.plans.preparation import jobs
from letterlake.sources.workspace import Workspace
from tests.helpers import (
    index_by_municipality,
    read_json_report,
    reference_feature_vectors,
    collect_sorted,
    to_pandas,
)

NUMBERS = ["gappy", "flat", "absent", "late"]
CATEGORIES = ["kind", "blank"]


@pytest.fixture
def awkward_rows(spark):
    """Edge cases: nulls, NaN, a constant, leading nulls, and categories seen 10, 9 and 0 times in the first 60 rows."""
    return spark.range(90).selectExpr(
        "id",
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE sqrt(id) END AS gappy",
        "0.1D AS flat",
        "double(NULL) AS absent",
        "if(id < 60, NULL, id) AS late",
        "CASE WHEN id < 10 THEN 'ten' WHEN id < 19 THEN 'nine' WHEN id < 30 THEN NULL WHEN id < 45 THEN '' "
        "WHEN id < 60 THEN 'Ünï' ELSE 'new' END AS kind",
        "string(NULL) AS blank",
    )


@pytest.mark.parametrize("inline_values", [500, 0], ids=["inlined", "joined"])
def test_preprocessor_fits_each_subset_independently_and_round_trips(
    spark, awkward_rows, monkeypatch, tmp_path, inline_values
):
    monkeypatch.setattr(categories, "INLINE_VALUES", inline_values)
    subsets = ["id < 60", "id >= 5"]
    Preparation.fit(
        awkward_rows, NUMBERS, CATEGORIES, [F.expr(condition) for condition in subsets]
    ).save(str(tmp_path))
    preprocessor = Preparation.load(spark, str(tmp_path))
    pdf = to_pandas(awkward_rows)
    for subset_id, condition in enumerate(subsets):
        expected = reference_feature_vectors(
            pdf.query(condition), pdf, NUMBERS, ["kind"]
        )
        vectors = (
            to_pandas(preprocessor.transform(awkward_rows, subset_id))
            .sort_values("id")
            .features
        )
        assert preprocessor.layouts[subset_id].names == list(expected)
        np.testing.assert_allclose(np.vstack(vectors), expected, atol=1e-9)


def test_bracketed_medians_of_large_subsets_are_exact(spark):
    df = spark.range(40_001).selectExpr("id", "if(id % 10 = 0, NULL, sqrt(id)) AS x")
    subsets = ["id < 25000", "id % 3 > 0"]
    layouts = Preparation.fit(
        df, ["x"], [], [F.expr(condition) for condition in subsets]
    ).layouts
    expected = [to_pandas(df).query(condition).x.median() for condition in subsets]
    assert [layout.scales[0].fill for layout in layouts] == pytest.approx(
        expected, abs=1e-12
    )


def test_feature_matrix_and_names_match_reference(spark, tables, result_of):
    base_table = index_by_municipality(result_of(analytical_base_table))
    vectors = index_by_municipality(result_of(jobs.feature_matrix)).features
    expected = reference_feature_vectors(
        base_table, base_table, RISK_PROBLEM.numeric, RISK_PROBLEM.categorical
    )
    np.testing.assert_allclose(np.vstack(vectors), expected, atol=1e-9)
    assert read_json_report(Workspace.open(spark, tables), "feature_names")[
        "features"
    ] == list(expected)


def test_stratified_split_preserves_class_proportions(result_of):
    split = index_by_municipality(result_of(jobs.stratified_split_and_folds))
    assert split.fold.isna().equals(split.conjunto == "teste")
    for _, class_rows in split.groupby("alfabetizado"):
        assert abs((class_rows.conjunto == "teste").sum() - 0.2 * len(class_rows)) <= 1
        assert sorted(class_rows.fold.dropna().unique()) == [0, 1, 2, 3, 4]
        assert np.ptp(class_rows.fold.value_counts()) <= 1


def test_stratified_split_is_uncorrelated_with_municipality_code_order(
    results, shared_tables
):
    split = index_by_municipality(
        results(jobs.stratified_split_and_folds, tables=shared_tables)
    )
    assert (
        abs(split.fold.isna().reset_index(drop=True).corr(pd.Series(range(len(split)))))
        < 0.1
    )


def test_stratified_split_is_independent_of_row_order_and_partitioning(
    spark, many_slices
):
    df = spark.range(301).selectExpr("id", "int(id = 0) AS label")
    input_dfs = [df, df.orderBy(F.desc("id")).repartition(17)]
    original, repartitioned = (
        collect_sorted(with_stratified_split(input_df, "id", "label"))
        for input_df in input_dfs
    )
    assert original == repartitioned


def test_scaling_statistics_merged_from_many_sorted_runs_are_exact(spark, configure):
    configure(
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        4_000 // scaling.BATCHES_PER_SKETCH,
    )
    columns = {
        "rising": "sqrt(id)",
        "tied": "id % 2",
        "late": "if(id < 9000, NULL, sin(id))",
        "flat": "0.1D",
    }
    df = spark.range(0, 45_000, 1, 3).withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in columns.items()}
    )
    subsets = ["id < 25001", "id % 3 > 0", "id >= 20000", "id < 0"]
    pdf = to_pandas(df)
    *subset_scales, empty_subset_scales = scaling.fit_scales(
        df, list(columns), [F.expr(condition) for condition in subsets], flags=False
    )
    assert empty_subset_scales == []
    for scales, condition in zip(subset_scales, subsets[:-1], strict=True):
        subset_pdf = pdf.query(condition)[list(columns)]
        imputed = subset_pdf.fillna(subset_pdf.median())
        assert [scale.fill for scale in scales] == pytest.approx(
            subset_pdf.median().tolist(), abs=1e-12
        )
        assert [scale.mean for scale in scales] == pytest.approx(
            imputed.mean().tolist(), abs=1e-10
        )
        assert [scale.deviation for scale in scales] == pytest.approx(
            [*imputed.std(ddof=0)[:-1], 1.0], abs=1e-10
        )
