import json
from dataclasses import replace

import pytest

from letterlake.__main__ import main
from letterlake.errors import LeakageError
from letterlake.learning.classifier import Classifier
from letterlake.operators.splitting import holdout_rows
from letterlake.plans import full_run
from letterlake.plans.modelling.explanation import explain_risk
from letterlake.plans.modelling.training import MODEL_FOLDER, train_risk_model
from letterlake.plans.preparation.jobs import load_split_table
from letterlake.sources.workspace import WORKSPACE_SETTING, Workspace
from tests.helpers import read_json_report, pairwise_auc, read_report, result, to_pandas


@pytest.fixture(scope="module")
def workspace(spark, shared_tables, tmp_path_factory):
    spark.conf.set(WORKSPACE_SETTING, str(tmp_path_factory.mktemp("full-run")))
    yield Workspace.open(spark, shared_tables)
    spark.conf.unset(WORKSPACE_SETTING)


@pytest.fixture(scope="module")
def summary(spark, shared_tables, workspace):
    (row,) = full_run.full_run_summary(spark, shared_tables, quick=True).collect()
    return row


def test_saved_model_reproduces_reported_metrics(spark, summary, workspace):
    model = Classifier.load(spark, workspace.path(MODEL_FOLDER))
    scored = to_pandas(model.transform(holdout_rows(load_split_table(workspace))))
    assert model.threshold == summary.limiar_otimo
    assert summary.roc_auc_teste == pytest.approx(
        pairwise_auc(scored.alfabetizado, scored.probabilidade)
    )
    assert summary.roc_auc_teste > pairwise_auc(
        scored.alfabetizado, scored.taxa_alf_2023
    )
    default_metrics, tuned_metrics = (
        model.notes[name]
        for name in ("teste_calibrado", "teste_calibrado_limiar_otimo")
    )
    assert (
        3 * tuned_metrics["fp"] + tuned_metrics["fn"]
        <= 3 * default_metrics["fp"] + default_metrics["fn"]
    )
    assert model.notes == read_json_report(workspace, "model_metrics")


def test_chart_tables_have_expected_row_counts_labels_and_totals(summary, workspace):
    expected_counts = {
        "permutation_importance": 15,
        "attributions": 15,
        "highest_risks": 20,
        "lagging_states": 15,
    }
    assert {
        name: len(read_report(workspace, f"charts/{name}")) for name in expected_counts
    } == expected_counts
    assert read_report(workspace, "charts/highest_risks").rotulo.notna().all()
    assert (
        read_report(workspace, "charts/risk_bands").municipios.sum()
        == summary.municipios_analisados
    )


def test_cli_prints_summary_for_requested_stage(small_tables, sources, capsys):
    main([small_tables, str(sources.root), "--stage", "projection"])
    assert list(json.loads(capsys.readouterr().out)) == ["data", "projection"]


def test_target_leakage_aborts_training_before_fitting(sources):
    rows = [
        result(f"01000{rate}", year, float(rate))
        for rate in range(40, 80)
        for year in (2023, 2024)
    ]
    sources.write("indicador_municipio", rows)
    with pytest.raises(LeakageError, match="taxa_alf_2023"):
        sources.run(train_risk_model)
    assert not (sources.root / "models").exists()


def test_rejects_unknown_stage(sources):
    with pytest.raises(ValueError, match="unknown stage"):
        sources.run(full_run.full_run_summary, stage="everything")
