"""Binary classification metrics for predicted probabilities against a 0/1 label, computed per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterlake.functions.aggregates import sum_or_zero, varies
from letterlake.functions.scalars import as_flag, clip, holds, ratio_or_zero
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import with_running_totals
from letterlake.operators.quantiles import exact_quantiles
from letterlake.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Histogram bins for approximate AUC: 256 per unit of log-odds from -40 to 40, so at most 20,481 per group.
CELLS_PER_LOG_ODDS = 256
LOG_ODDS_RANGE = 40.0


def class_counts(label_col: str) -> list[Column]:
    return [
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    ]


def confusion_ratios() -> dict[str, Column]:
    """Build standard metrics from the confusion matrix columns `vp` (TP), `vn` (TN), `fp` and `fn`.

    `recall_risco` is the recall of label 0.
    """
    tp, tn, fp, fn = map(F.col, ["vp", "vn", "fp", "fn"])
    return {
        "acuracia": ratio_or_zero(tp + tn, tp + tn + fp + fn),
        "precisao": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "recall_risco": ratio_or_zero(tn, tn + fp),
    }


def _cumulative_counts_by_score(
    scores_df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count rows by class for each distinct score, with cumulative counts at or above that score in `vp` and `fp`."""
    counts_df = scores_df.groupBy(*group_cols, score_col).agg(*class_counts(label_col))
    return with_running_totals(
        counts_df,
        group_cols,
        [F.desc(score_col)],
        {"vp": F.col("positives"), "fp": F.col("negatives")},
    )


def curve_points(
    scores_df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _cumulative_counts_by_score(
        scores_df, group_cols, score_col, label_col
    ).select(
        *group_cols,
        F.col(score_col).alias("limiar"),
        "vp",
        "fp",
        F.try_divide("vp", "vp_total").alias("recall"),
        F.try_divide("fp", "fp_total").alias("taxa_falso_positivo"),
        (F.col("vp") / (F.col("vp") + F.col("fp"))).alias("precisao"),
    )


def measure(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and its metrics at `threshold`, exact ROC AUC, average precision and Brier score.

    If `threshold` is a Column, it may only reference `group_cols`.
    """
    p, positives, negatives, tp, fp = map(
        F.col, [score_col, "positives", "negatives", "vp", "fp"]
    )
    predicted_positive = p >= threshold
    # Count the pairs in which a positive scores higher than a negative; ties count as half.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    ratios = confusion_ratios()
    return (
        _cumulative_counts_by_score(scores_df, group_cols, score_col, label_col)
        .groupBy(*group_cols)
        .agg(
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(F.sum(positives * (tp / (tp + fp))), F.sum(positives)).alias(
                "pr_auc"
            ),
            (
                F.sum(positives * (1 - p) * (1 - p) + negatives * p * p)
                / F.sum(positives + negatives)
            ).alias("brier"),
            sum_or_zero(F.when(predicted_positive, positives)).alias("vp"),
            sum_or_zero(F.when(~predicted_positive, negatives)).alias("vn"),
            sum_or_zero(F.when(predicted_positive, negatives)).alias("fp"),
            sum_or_zero(F.when(~predicted_positive, positives)).alias("fn"),
        )
        .withColumns(ratios)
        .select(
            *group_cols, "vp", "vn", "fp", "fn", *ratios, "roc_auc", "pr_auc", "brier"
        )
    )


def approx_auc_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    roc_error: float = 0.001,
    pr_error: float = 0.005,
) -> DataFrame:
    """Estimate ROC AUC and average precision within the given absolute errors, usually in one scan without a sort.

    Scores are counted in fixed-width log-odds bins. Only the ordering within a bin is unknown, which bounds the
    error. The rare groups whose error bound is too wide fall back to exact computation.
    """
    p = F.col(score_col)
    log_odds = F.coalesce(F.log(p) - F.log1p(-p), F.signum(p - 0.5) * LOG_ODDS_RANGE)
    bin_index = F.floor(
        clip(log_odds, -LOG_ODDS_RANGE, LOG_ODDS_RANGE) * CELLS_PER_LOG_ODDS
    )
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("cell"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    histogram_df = (
        scores_df.groupBy(*group_cols, bin_index.alias("cell"))
        .agg(*class_counts(label_col), varies(p).alias("mixed"))
        .withColumns(
            {
                "vp": F.sum("positives").over(cumulative_window),
                "fp": F.sum("negatives").over(cumulative_window),
            }
        )
    )

    positives, negatives, tp, fp, has_mixed_scores = map(
        F.col, ["positives", "negatives", "vp", "fp", "mixed"]
    )
    best_precision = F.when(
        has_mixed_scores, F.try_divide(tp, tp + fp - negatives)
    ).otherwise(tp / (tp + fp))
    worst_precision = F.when(
        has_mixed_scores, (tp - positives + 1) / (tp - positives + 1 + fp)
    ).otherwise(tp / (tp + fp))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    roc_error_bound = F.try_divide(
        F.sum(F.when(has_mixed_scores, negatives * (positives / 2))), total_pairs
    )
    pr_error_bound = F.try_divide(
        F.sum(positives * (best_precision - worst_precision) / 2), F.sum(positives)
    )
    estimates_df = materialize(
        histogram_df.groupBy(*group_cols).agg(
            F.sum(positives).alias("positivos"),
            F.sum(negatives).alias("negativos"),
            F.try_divide(F.sum(negatives * (tp - positives / 2)), total_pairs).alias(
                "roc_auc"
            ),
            F.try_divide(
                F.sum(positives * (best_precision + worst_precision) / 2),
                F.sum(positives),
            ).alias("pr_auc"),
            holds((roc_error_bound >= roc_error) | (pr_error_bound >= pr_error)).alias(
                "doubtful"
            ),
        )
    )

    approx_df = estimates_df.filter("NOT doubtful").drop("doubtful")
    fallback_groups_df = estimates_df.filter("doubtful").select(*group_cols)
    if fallback_groups_df.isEmpty():
        return approx_df
    exact_df = measure(
        (
            skew_aware_join(scores_df, fallback_groups_df, group_cols, "inner")
            if group_cols
            else scores_df
        ),
        group_cols,
        score_col,
        label_col,
    )
    return approx_df.union(
        exact_df.selectExpr(*group_cols, "vp + fn", "vn + fp", "roc_auc", "pr_auc")
    )


def reliability_bins(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute a calibration curve: mean predicted probability versus observed frequency per quantile bin.

    Bins include their upper edge and duplicate edges are merged, so equal scores always fall in the same bin.
    """
    quantiles_df = exact_quantiles(
        scores_df, group_cols, score_col, [j / num_bins for j in range(num_bins + 1)]
    )
    edges_df = quantiles_df.select(
        *group_cols, F.array_distinct("quantiles").alias("edges")
    )
    with_edges_df = (
        skew_aware_join(scores_df, edges_df, group_cols, "inner")
        if group_cols
        else scores_df.withColumn("edges", edges_df.scalar())
    )
    bin_number = sum(
        (as_flag(F.get("edges", j) < F.col(score_col)) for j in range(1, num_bins)),
        F.lit(1),
    )
    lower_edge = F.get("edges", F.col("faixa") - 1)
    upper_edge = F.coalesce(F.get("edges", F.col("faixa")), lower_edge)
    return (
        with_edges_df.withColumn("faixa", bin_number)
        .groupBy(
            *group_cols,
            "faixa",
            lower_edge.alias("limite_inferior"),
            upper_edge.alias("limite_superior"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(score_col).alias("prob_media_prevista"),
            F.avg(label_col).alias("frequencia_real"),
            F.abs(F.avg(score_col) - F.avg(label_col)).alias("erro_absoluto"),
        )
    )
