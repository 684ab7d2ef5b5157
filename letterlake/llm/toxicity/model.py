"""Fit the toxicity model on a bounded sample of labelled texts and use it to score documents."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.llm.columns import (
    nest_input_columns,
    named,
    unnest_input_columns,
    sanitize_text,
)
from letterlake.llm.toxicity.features import Lexicon, extract_features, extract_terms
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.splitting import bounded_sample
from letterlake.settings import SEED
from letterlake.sources import files
from letterlake.sources.scratch import materialize

MAX_EXAMPLES = 40_000
MAX_TERMS = 20_000
MIN_STRENGTH = 0.2
MIN_TOXIC_TEXTS = 2
THRESHOLD = 0.5

# Examples are assigned to folds by text hash. Lexicon version f is learned without fold f, so the trees train on
# out-of-fold features, which avoids target leakage. The last version is learned from all folds and used for scoring.
FOLDS = 5
CALIBRATION_FOLD = 0

BOOSTING_PARAMS = {
    "maxIter": 30,
    "maxDepth": 3,
    "stepSize": 0.2,
    "maxBins": 128,
    "minInstancesPerNode": 3,
    "seed": SEED,
}
EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon and calibrated trees. `trees` is None unless the training data contained both classes."""

    lexicon: Lexicon
    trees: PipelineModel | None
    toxic_share: float

    def score(
        self, documents: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score >= threshold`.

        The score depends only on the text, so duplicates get the same score. Null or empty text is scored as having
        no hostile words. A model without trees assigns `toxic_share` to every row. Texts are never truncated, empty
        input gives empty output, and existing `score` and `predicted` columns are overwritten. Does not shuffle.
        """
        if self.trees is None:
            scored = nest_input_columns(documents, score=F.lit(self.toxic_share))
        else:
            features = array_to_vector(
                extract_features(sanitize_text(text), self.lexicon, F.lit(FOLDS))
            )
            scored = self.trees.transform(
                nest_input_columns(documents, features=features)
            )
        return unnest_input_columns(
            scored,
            score=F.col("score"),
            predicted=(F.col("score") >= threshold).cast("int"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        if files.exists(spark, folder):
            raise FileExistsError(
                f"{folder} exists; a model is only saved to a new folder"
            )
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
        lexicon = {
            "terms": self.lexicon.terms.to_pylist(),
            "weights": self.lexicon.weights.tolist(),
        }
        files.write_json(
            spark, f"{folder}/model.json", lexicon | {"toxic_share": self.toxic_share}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        if not (saved := files.read_json(spark, f"{folder}/model.json")):
            raise FileNotFoundError(f"{folder} holds no finished toxicity model")
        trees = (
            PipelineModel.load(f"{folder}/trees")
            if files.exists(spark, f"{folder}/trees")
            else None
        )
        lexicon = Lexicon(
            pa.array(saved["terms"], pa.string()), np.array(saved["weights"])
        )
        return cls(lexicon, trees, saved["toxic_share"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a lexicon, boosted trees and a calibrator on at most `max_examples` distinct labelled texts.

    Rows with a null key or a label other than 0 or 1 are ignored. Texts are deduplicated and labelled by majority
    vote, with ties counted as toxic. A fifth of the examples is held out from tree training for calibration.
    """
    examples = _sample_examples(documents, labels, key, text, label, max_examples)
    counts = np.zeros((FOLDS, 2), int)
    for fold, toxic, count in examples.groupBy("fold", "label").count().collect():
        counts[fold, toxic] = count
    toxic_share = float(counts[:, 1].sum() / max(counts.sum(), 1))
    if not np.delete(counts, CALIBRATION_FOLD, axis=0).sum(axis=0).all():
        return ToxicityModel(
            Lexicon(pa.array([], pa.string()), np.zeros((FOLDS + 1, 0))),
            None,
            toxic_share,
        )

    lexicon = _learn_lexicon(examples, toxic_share)
    features = array_to_vector(extract_features(F.col("text"), lexicon, F.col("fold")))
    featurized = materialize(
        examples.select("content", "fold", "label", features.alias("features"))
    )
    return ToxicityModel(
        lexicon, _fit_calibrated_trees(featurized, int(counts.sum())), toxic_share
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int
) -> DataFrame:
    """Sample distinct labelled texts by content hash, so that only the sampled texts are shuffled."""
    texts = documents.select(named(key).alias("key"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    raw_labels = labels.select(
        named(key).alias("key"), named(label).try_cast("double").alias("mark")
    )
    mean_labels = (
        raw_labels.filter("mark IN (0, 1)")
        .groupBy("key")
        .agg(F.avg("mark").alias("mark"))
    )
    labelled = texts.select("key", "content").distinct().join(mean_labels, "key")
    deduplicated = materialize(
        labelled.groupBy("content").agg(
            (F.avg("mark") >= 0.5).cast("int").alias("label")
        )
    )
    sample = F.broadcast(
        bounded_sample(deduplicated, "content", deduplicated.count(), limit)
    )
    sampled_texts = (
        texts.join(sample, "content").select("content", "label", "text").distinct()
    )
    return materialize(
        sampled_texts.withColumn("fold", F.pmod("content", F.lit(FOLDS)))
    )


def _learn_lexicon(examples: DataFrame, toxic_share: float) -> Lexicon:
    """Build a lexicon of the top `MAX_TERMS` words and stems by strength, with one weight per version."""
    occurrences = examples.select(
        "fold", "label", F.inline(extract_terms(F.col("text")))
    )
    strengths = F.array(
        *[
            _term_strength(F.col("fold") != version, toxic_share)
            for version in range(FOLDS + 1)
        ]
    )
    terms = (
        occurrences.groupBy("term")
        .agg(strengths.alias("weights"))
        .filter(F.array_max("weights") > 0)
    )
    top_terms = (
        terms.orderBy(F.array_max("weights").desc(), "term").limit(MAX_TERMS).toArrow()
    )
    weights = np.array(top_terms["weights"].to_pylist()).reshape(-1, FOLDS + 1)
    return Lexicon(top_terms["term"].combine_chunks(), weights.T)


def _term_strength(is_included: Column, toxic_share: float) -> Column:
    """Return an aggregate expression for how far a term's toxic rate exceeds the base rate `toxic_share`.

    The term's rate is estimated conservatively, as the lower bound of the Wilson score interval with z = 2.
    """
    forms = F.col("forms") * is_included.cast("int")
    n_total = F.sum(forms)
    n_toxic = F.sum(forms * F.col("label"))
    lower_bound = (
        n_toxic
        + 2
        - 2 * F.sqrt(F.try_divide(n_toxic * (n_total - n_toxic), n_total) + 1)
    ) / (n_total + 4)
    strength = (lower_bound - toxic_share) / (1 - toxic_share)
    has_min_support = F.count_if(is_included & (F.col("label") == 1)) >= MIN_TOXIC_TEXTS
    return F.when(has_min_support & (strength >= MIN_STRENGTH), strength).otherwise(0.0)


def _fit_calibrated_trees(featurized: DataFrame, n_examples: int) -> PipelineModel:
    # A global sort and a fixed partition count make the fit independent of the input partitioning.
    ordered = (
        featurized.orderBy("content")
        .limit(n_examples)
        .repartition(math.ceil(n_examples / EXAMPLES_PER_TASK))
    )
    examples = materialize(ordered.sortWithinPartitions("content"))
    trees = GBTClassifier(**BOOSTING_PARAMS).fit(
        examples.filter(F.col("fold") != CALIBRATION_FOLD)
    )

    # Anchor points at 0 and 1 keep the calibration curve increasing even if the fold is empty or has only one class.
    anchors = create_small_frame(
        examples.sparkSession,
        [([1.0, 0.0], 0), ([0.0, 1.0], 1)],
        "shares array<double>, label int",
    )
    holdout = trees.transform(
        examples.filter(F.col("fold") == CALIBRATION_FOLD)
    ).select("probability", "label")
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return PipelineModel(
        [
            trees,
            isotonic.fit(
                holdout.union(anchors.select(array_to_vector(F.col("shares")), "label"))
            ),
        ]
    )
