"""Gradient-boosted trees with log loss, trained with Spark ML."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from letterlake.functions.hashing import uniform_draw
from letterlake.functions.scalars import constant
from letterlake.learning.training_data import TrainingData
from letterlake.learning.trees import TreeParams, TreeScorer, extract_spark_ml_nodes


@dataclass(frozen=True)
class BoostingParams(TreeParams):
    """Boosting hyperparameters. Runs up to `trees` rounds, stopping at the first that does not lower validation loss.

    A tree of `max_depth` levels has at most 2 ** max_depth leaves, split at the edges of `max_bins` quantile bins.
    This bounds the model size for any input, so the training rows are not downsampled by default.
    """

    trees: int = 100
    max_depth: int = 5
    min_leaf: int = 20
    max_fit_rows: int | None = None
    learning_rate: float = 0.1
    max_bins: int = 256
    held_back_share: float = 0.15


def fit_boosting(data: TrainingData, subset: int, rule: BoostingParams) -> TreeScorer:
    is_validation = uniform_draw(rule.seed, "held back", "key") < rule.held_back_share
    train_df = data.sample(subset, rule.max_fit_rows)
    model = GBTClassifier(
        maxIter=rule.trees,
        stepSize=rule.learning_rate,
        maxDepth=rule.max_depth,
        maxBins=rule.max_bins,
        minInstancesPerNode=rule.min_leaf,
        validationIndicatorCol="held_back",
        validationTol=0.0,
        seed=rule.seed,
    ).fit(
        train_df.withColumns(
            {"features": array_to_vector("features"), "held_back": is_validation}
        )
    )
    # Spark's margin is half the log-odds.
    log_odds = (
        2
        * constant(model.treeWeights, "array<double>")[F.col("treeID")]
        * F.col("prediction")
    )
    return TreeScorer.of(
        [extract_spark_ml_nodes(data.spark, model, log_odds)], log_odds=True
    )
