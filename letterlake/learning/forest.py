"""Decision trees and random forests, fitted with Spark ML."""

import math
import threading
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from letterlake.learning.training_data import TrainingData
from letterlake.learning.trees import TreeParams, TreeScorer, extract_spark_ml_nodes
from letterlake.session import MAX_CONCURRENT_ACTIONS, run_concurrently

# Large forests are fitted in concurrent batches of at most this many leaves. During training, Spark's tree objects use
# many times the memory of their node table, so a semaphore limits concurrent fits across all forests.
LEAVES_PER_FIT = 125_000
_fit_semaphore = threading.Semaphore(MAX_CONCURRENT_ACTIONS)

# For 0/1 labels the variance is half the Gini impurity, so the regressor makes the same splits. It also preserves every
# leaf's positive rate, whereas the classifier merges sibling leaves that predict the same class.
CRITERIA = {
    "gini": (RandomForestRegressor, "variance", "prediction"),
    "entropy": (
        RandomForestClassifier,
        "entropy",
        "impurityStats[1] / (impurityStats[0] + impurityStats[1])",
    ),
}


@dataclass(frozen=True)
class RandomForestParams(TreeParams):
    """Random forest hyperparameters. The model's score is the leaf positive rate, averaged over the trees.

    `features` sets the number of candidate features per split: 'sqrt' or 'log2' of the feature count, or a fraction of
    it, rounded up. Numeric features are split at the edges of `max_bins` quantile bins.
    """

    features: str | float = "sqrt"
    max_bins: int = 32
    bootstrap: bool = True
    criterion: str = "gini"
    balanced: bool = False


def fit_forest(data: TrainingData, subset: int, rule: RandomForestParams) -> TreeScorer:
    weight = F.lit(data.class_weights(subset, rule.balanced).tolist())[F.col("label")]
    sample = data.sample(subset, rule.max_fit_rows)
    train_df = sample.withColumns(
        {"features": array_to_vector("features"), "weight": weight}
    )
    estimator_cls, impurity, positive_rate = CRITERIA[rule.criterion]
    num_batches = math.ceil(
        rule.trees * rule.leaves_per_tree(data.row_count(subset)) / LEAVES_PER_FIT
    )
    batch_size = math.ceil(rule.trees / num_batches)

    def fit_batch(first_tree: int) -> pa.Table:
        estimator = estimator_cls(
            numTrees=min(batch_size, rule.trees - first_tree),
            maxDepth=rule.max_depth,
            maxBins=rule.max_bins,
            minInstancesPerNode=rule.min_leaf,
            featureSubsetStrategy=str(rule.features),
            bootstrap=rule.bootstrap,
            impurity=impurity,
            weightCol="weight",
            cacheNodeIds=True,
            seed=rule.seed + first_tree,
        )
        with _fit_semaphore:
            return extract_spark_ml_nodes(
                data.spark,
                estimator.fit(train_df),
                F.expr(positive_rate) / rule.trees,
                first_tree,
            )

    node_tables = run_concurrently(
        data.spark,
        [partial(fit_batch, start) for start in range(0, rule.trees, batch_size)],
    )
    return TreeScorer.of(node_tables, log_odds=False)
