"""Evaluation metrics, thresholds, recalibration and risk lists for each model in the external scores table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import as_flag
from letterlake.operators import evaluation, thresholds
from letterlake.operators.correlation import pearson_and_spearman
from letterlake.operators.isotonic import apply_isotonic, fit_isotonic
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import last_per_key
from letterlake.operators.profiling import class_distribution
from letterlake.operators.risk import RISK_BANDS, rank_by_risk, risk_band
from letterlake.settings import LITERACY_THRESHOLD
from letterlake.sources.workspace import Workspace

MODEL_KEYS = ["modelo"]
SCORE_COL = "probabilidade"
LABEL_COL = "alfabetizado"


def load_valid_scores(workspace: Workspace) -> DataFrame:
    """Load scores with a non-null model and a probability between 0 and 1."""
    return workspace.source("escores").filter(
        F.col("modelo").isNotNull() & F.col(SCORE_COL).between(0, 1)
    )


def load_labelled_scores(workspace: Workspace) -> DataFrame:
    """Load and label scores with a known outcome. Repeated scores for a municipality are not deduplicated."""
    rate = F.col("taxa_observada")
    return (
        load_valid_scores(workspace)
        .filter(rate.between(0, 100))
        .select(
            "id_escore",
            *MODEL_KEYS,
            SCORE_COL,
            rate,
            as_flag(rate >= LITERACY_THRESHOLD).alias(LABEL_COL)
        )
    )


def load_latest_scores(workspace: Workspace) -> DataFrame:
    """Load the latest score for each model and municipality."""
    scores_df = load_valid_scores(workspace).filter(F.col("id_municipio").isNotNull())
    return last_per_key(
        scores_df,
        [*MODEL_KEYS, "id_municipio"],
        F.struct("pontuado_em", "id_escore"),
        [SCORE_COL],
    )


def _find_best_thresholds(workspace: Workspace) -> DataFrame:
    costs_df = thresholds.price_thresholds(
        load_labelled_scores(workspace), MODEL_KEYS, SCORE_COL, LABEL_COL
    )
    return thresholds.cheapest_threshold(costs_df, MODEL_KEYS)


def metric_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and rates at threshold 0.5, ROC AUC, average precision and Brier score."""
    return evaluation.measure(
        load_labelled_scores(Workspace.open(spark, source_dir)),
        MODEL_KEYS,
        SCORE_COL,
        LABEL_COL,
    )


def approximate_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC (within 0.001) and average precision (within 0.005) without sorting scores."""
    return evaluation.approx_auc_metrics(
        load_labelled_scores(Workspace.open(spark, source_dir)),
        MODEL_KEYS,
        SCORE_COL,
        LABEL_COL,
    )


def roc_and_precision_recall_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return evaluation.curve_points(
        load_labelled_scores(Workspace.open(spark, source_dir)),
        MODEL_KEYS,
        SCORE_COL,
        LABEL_COL,
    )


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in up to ten quantile bins per model."""
    workspace = Workspace.open(spark, source_dir)
    bins_df = evaluation.reliability_bins(
        load_labelled_scores(workspace), MODEL_KEYS, SCORE_COL, LABEL_COL
    )
    return workspace.publish("calibration_table", bins_df)


def threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    missed_risk_cost: float = thresholds.MISSED_RISK_COST,
    needless_support_cost: float = thresholds.NEEDLESS_SUPPORT_COST,
) -> DataFrame:
    """Compute each model's misclassification counts and cost at each threshold from 0.05 to 0.95."""
    workspace = Workspace.open(spark, source_dir)
    scores_df = load_labelled_scores(workspace)
    costs_df = thresholds.price_thresholds(
        scores_df,
        MODEL_KEYS,
        SCORE_COL,
        LABEL_COL,
        missed_risk_cost,
        needless_support_cost,
    )
    return workspace.publish(
        "threshold_sweep", thresholds.sweep_report(costs_df, MODEL_KEYS)
    )


def best_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's minimum-cost threshold, along with the cost at the default threshold of 0.5."""
    return _find_best_thresholds(Workspace.open(spark, source_dir))


def score_rate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each model's scores and the observed rate."""
    return pearson_and_spearman(
        load_labelled_scores(Workspace.open(spark, source_dir)),
        MODEL_KEYS,
        SCORE_COL,
        "taxa_observada",
    )


def isotonic_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recalibrate all valid scores using an isotonic regression fitted per model on the labelled scores."""
    workspace = Workspace.open(spark, source_dir)
    calibration_map = fit_isotonic(
        load_labelled_scores(workspace), MODEL_KEYS, SCORE_COL, LABEL_COL
    )
    scores_df = load_valid_scores(workspace).select("id_escore", *MODEL_KEYS, SCORE_COL)
    return apply_isotonic(
        scores_df, calibration_map, MODEL_KEYS, SCORE_COL, "probabilidade_calibrada"
    )


def scored_risk_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank municipalities by descending risk per model and classify them at that model's minimum-cost threshold."""
    workspace = Workspace.open(spark, source_dir)
    scores_df = skew_aware_join(
        load_latest_scores(workspace),
        _find_best_thresholds(workspace).select(*MODEL_KEYS, "limiar"),
        MODEL_KEYS,
    )
    threshold = F.coalesce("limiar", F.lit(evaluation.DEFAULT_THRESHOLD))
    ranked_df = rank_by_risk(
        scores_df, MODEL_KEYS, "id_municipio", SCORE_COL, threshold
    ).select(
        *MODEL_KEYS,
        "id_municipio",
        "posicao",
        "probabilidade_alfabetizar",
        "risco",
        "classificacao",
        "faixa_de_risco"
    )
    return workspace.publish("scored_risk_list", ranked_df)


def risk_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count municipalities per model and risk band, including empty bands."""
    banded_df = load_latest_scores(Workspace.open(spark, source_dir)).withColumn(
        "faixa_de_risco", risk_band(SCORE_COL)
    )
    return class_distribution(
        banded_df,
        MODEL_KEYS,
        "faixa_de_risco",
        list(RISK_BANDS.values()),
        count="municipios",
    )
