"""End-to-end training pipeline, from the target leakage check to the saved model and its reports."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.learning import validation
from letterlake.learning.classifier import Classifier, fit_calibrated
from letterlake.learning.families import MODEL_FAMILIES, ModelParams
from letterlake.learning.training_data import TrainingData
from letterlake.operators import evaluation
from letterlake.operators.correlation import check_no_leakage, pearson_and_spearman
from letterlake.operators.reshaping import explode_named_rows
from letterlake.operators.splitting import holdout_rows, training_rows
from letterlake.operators.thresholds import price_thresholds, sweep_report
from letterlake.plans.base_table.jobs import load_base_table
from letterlake.plans.base_table.predictors import (
    KEY_COL,
    LABEL_COL,
    OUTCOME_COL,
    OUTCOME_COLUMNS,
    RISK_PROBLEM,
)
from letterlake.plans.modelling import selection
from letterlake.plans.modelling.calibration import choose_threshold
from letterlake.plans.preparation.jobs import load_split_table
from letterlake.session import run_concurrently
from letterlake.sources.scratch import materialize
from letterlake.sources.workspace import Workspace

MODEL_FOLDER = "models/risk_model"
SCORE = "probabilidade"
PLAIN_SCORE = "probabilidade_bruta"


@dataclass(frozen=True)
class TrainingRun:
    """The tuned model before and after calibration. The run's metrics are stored in `calibrated.notes`."""

    plain: Classifier
    calibrated: Classifier
    panels: DataFrame


def _compute_test_metrics(
    test_scores: DataFrame, family: str, threshold: float
) -> DataFrame:
    variants = {
        "teste_sem_calibracao": (PLAIN_SCORE, evaluation.DEFAULT_THRESHOLD),
        "teste_calibrado": (SCORE, evaluation.DEFAULT_THRESHOLD),
        "teste_calibrado_limiar_otimo": (SCORE, threshold),
    }
    variant_cols = {
        name: [F.col(score_col).alias("score"), F.lit(cutoff).alias("limiar")]
        for name, (score_col, cutoff) in variants.items()
    }
    stacked_df = test_scores.select(
        LABEL_COL,
        F.lit(family).alias("modelo"),
        explode_named_rows("painel", variant_cols),
    )
    return materialize(
        evaluation.measure(
            stacked_df,
            ["painel", "modelo", "limiar"],
            "score",
            LABEL_COL,
            F.col("limiar"),
        )
    )


def _publish_score_reports(workspace: Workspace, test_scores: DataFrame) -> None:
    report_args = test_scores, [], SCORE, LABEL_COL
    workspace.publish("model_calibration", evaluation.reliability_bins(*report_args))
    workspace.publish("model_curves", evaluation.curve_points(*report_args))
    workspace.publish(
        "model_thresholds", sweep_report(price_thresholds(*report_args), [])
    )


def _calibrate_and_evaluate(
    workspace: Workspace,
    folds: TrainingData,
    family: str,
    rule: ModelParams,
    threshold_on_test: bool,
) -> TrainingRun:
    """Fit and calibrate a model with the `rule` hyperparameters, select its threshold and record its test metrics."""
    split_df = load_split_table(workspace)
    uncalibrated, calibrated = fit_calibrated(folds, rule)
    test_scores = calibrated.transform(
        uncalibrated.transform(holdout_rows(split_df), PLAIN_SCORE)
    )
    test_scores = materialize(
        test_scores.select(KEY_COL, LABEL_COL, OUTCOME_COL, PLAIN_SCORE, SCORE)
    )
    tuning_scores = (
        test_scores
        if threshold_on_test
        else calibrated.transform_out_of_fold(training_rows(split_df))
    )
    threshold = choose_threshold(tuning_scores)
    actions = [
        partial(_compute_test_metrics, test_scores, family, threshold),
        lambda: pearson_and_spearman(test_scores, [], SCORE, OUTCOME_COL).first(),
        partial(_publish_score_reports, workspace, test_scores),
    ]
    metrics_df, rate_correlation, _ = run_concurrently(workspace.spark, actions)
    metrics = {
        "limiar_otimo": threshold,
        **{row.painel: row.asDict() for row in sorted(metrics_df.collect())},
        "correlacao_com_taxa": rate_correlation.asDict(),
    }
    return TrainingRun(
        uncalibrated,
        replace(calibrated, threshold=threshold, notes=metrics),
        metrics_df,
    )


def train(
    workspace: Workspace,
    draws: int = selection.SEARCH_DRAWS,
    threshold_on_test: bool = True,
) -> TrainingRun:
    """Select a model family, tune and calibrate the model, evaluate it on the test set and save it.

    The test set is never used for fitting. By default it is used to select the threshold, so metrics at that
    threshold are optimistically biased. Pass `threshold_on_test=False` to use out-of-fold training scores instead.
    """
    spark = workspace.spark
    top_correlation = check_no_leakage(
        load_base_table(workspace),
        RISK_PROBLEM.predictors,
        OUTCOME_COL,
        OUTCOME_COLUMNS,
    )
    with selection.training_folds(workspace) as folds:
        trials = selection.compare_families(folds)
        family, reason = validation.choose_steadiest(trials)
        _, best_trial = validation.search(
            folds, MODEL_FAMILIES[family], draws, fitted_rows=False
        )
        actions = [
            partial(
                _calibrate_and_evaluate,
                workspace,
                folds,
                family,
                best_trial.rule,
                threshold_on_test,
            ),
            partial(
                selection.leave_region_out_validation,
                spark,
                workspace.source_dir,
                best_trial.rule,
            ),
            partial(
                selection.learning_curve, spark, workspace.source_dir, best_trial.rule
            ),
            partial(selection.publish_comparison, workspace, trials),
        ]
        run, *_ = run_concurrently(spark, actions)

    metrics = {
        "modelo_escolhido": family,
        "justificativa_da_escolha": reason,
        "melhores_parametros": asdict(best_trial.rule),
        "preditores": list(RISK_PROBLEM.predictors),
        "roc_auc_cv_treino": best_trial.mean(),
        **run.calibrated.notes,
        "diagnostico_vazamento": top_correlation.asDict() if top_correlation else None,
    }
    workspace.publish_json("model_metrics", metrics)
    replace(run.calibrated, notes=metrics).save(spark, workspace.path(MODEL_FOLDER))
    return replace(run, calibrated=Classifier.load(spark, workspace.path(MODEL_FOLDER)))


def train_risk_model(
    spark: SparkSession,
    source_dir: str,
    draws: int = selection.SEARCH_DRAWS,
    threshold_on_test: bool = True,
) -> DataFrame:
    """Train the model and return its test metrics: uncalibrated, calibrated, and at the minimum-cost threshold."""
    return train(Workspace.open(spark, source_dir), draws, threshold_on_test).panels
