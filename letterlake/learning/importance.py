"""Permutation importance: the drop in a model's ROC AUC when one predictor is permuted across all rows."""

from collections.abc import Iterator, Sequence
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from letterlake.errors import SingleClassError
from letterlake.functions.hashing import random_bits
from letterlake.learning.arrays import Arrays, to_arrays, to_arrow_lists, to_numpy
from letterlake.learning.classifier import Classifier
from letterlake.learning.preparation import raw_name
from letterlake.learning.score_runs import (
    RUN_SCHEMA,
    compute_run_metrics,
    build_sorted_run,
)
from letterlake.learning.training_data import Problem
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.evaluation import measure
from letterlake.operators.ordering import with_row_number
from letterlake.session import run_concurrently, get_shuffle_partitions
from letterlake.settings import SEED
from letterlake.sources.scratch import materialize

REPEATS = 15

# Repeats are batched into one job up to this many scores, so a large table is processed one repeat at a time.
MAX_SCORES_AT_ONCE = 10_000_000


def _rank_keys_randomly(
    keys: DataFrame, key: str, repeats: range, seed: int
) -> DataFrame:
    """Replicate the keys once per `repeat` and add `_place`, their row number in that repeat's random order."""
    replicated = keys.withColumn("repeat", F.explode(F.lit(list(repeats))))
    return with_row_number(
        replicated,
        ["repeat"],
        [random_bits(seed, "permutation", "repeat", key), key],
        "_place",
    )


def add_donor_values(
    rows: DataFrame, key: str, column: str, repeats: range, seed: int
) -> DataFrame:
    """Replicate each row once per `repeat` (numbered from 1) and add the permuted value of `column` as `donor`.

    Only the keys are ranked, in one random order per repeat. A row's donor is the row whose rank in that repeat equals
    its own rank in order 0. This gives a true permutation of the whole table using joins on unique keys.
    """
    receivers = _rank_keys_randomly(rows.select(key), key, range(1), seed).drop(
        "repeat"
    )
    donors = _rank_keys_randomly(
        rows.select(key), key, repeats, seed
    ).withColumnRenamed(key, "_donor")
    donor_values = rows.select(F.col(key).alias("_donor"), F.col(column).alias("donor"))
    pairs = (
        receivers.join(donors, "_place")
        .join(donor_values, "_donor")
        .drop("_place", "_donor")
    )
    # Scoring the pairs is expensive, so repartition explicitly to stop AQE from coalescing the partitions by size.
    partitioning = get_shuffle_partitions(rows.sparkSession), key
    return pairs.repartition(*partitioning).join(rows.repartition(*partitioning), key)


def _permuted_variants(
    own: pa.Array, donor: pa.Array, predictors: Sequence[str]
) -> list[Arrays]:
    """Return one variant of `own` per predictor, with that predictor's values taken from `donor`."""
    own, donor = to_arrays(own), to_arrays(donor)
    return [
        {name: donor[name] if name == permuted else own[name] for name in own}
        for permuted in map(raw_name, predictors)
    ]


def _permuted_predictions(model: Classifier, predictors: Sequence[str]) -> Column:
    """Return a column with the ensemble members' predictions for each permuted variant of a row."""
    predict = model.voter()

    @F.arrow_udf("array<array<double>>")
    def predict_variants(own: pa.Array, donor: pa.Array) -> pa.Array:
        return to_arrow_lists(
            np.stack(
                [
                    predict(variant)
                    for variant in _permuted_variants(own, donor, predictors)
                ],
                axis=1,
            )
        )

    return predict_variants("own", "donor")


def _permuted_metrics(
    model: Classifier, pairs: DataFrame, predictors: Sequence[str], label: str
) -> DataFrame:
    """Compute metrics per `group`, defined as repeat * len(predictors) + the index of the permuted predictor."""
    if not model.votes_are_probabilities:
        variants = F.posexplode(_permuted_predictions(model, predictors)).alias(
            "swap", "probability"
        )
        scored_df = model.count_votes(
            pairs.select("repeat", label, variants), "probability"
        )
        grouped_df = scored_df.withColumn(
            "group", F.col("repeat") * len(predictors) + F.col("swap")
        )
        return measure(grouped_df, ["group"], "probability", label)
    predict = model.voter()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, labels = to_numpy(batch["repeat"]), to_numpy(batch[label])
            rows_by_repeat = {
                repeat: np.flatnonzero(repeats == repeat)
                for repeat in np.unique(repeats)
            }
            for index, predictions in enumerate(
                map(
                    predict,
                    _permuted_variants(batch["own"], batch["donor"], predictors),
                )
            ):
                probability = np.clip(sum(predictions.T) / len(predictions.T), 0.0, 1.0)
                for repeat, rows in rows_by_repeat.items():
                    yield build_sorted_run(
                        repeat * len(predictors) + index,
                        probability[rows],
                        labels[rows],
                    )

    labelled_df = pairs.select("repeat", label, "own", "donor").filter(
        F.col(label).isin(0, 1)
    )
    return compute_run_metrics(labelled_df.mapInArrow(score_batches, RUN_SCHEMA))


def rank_by_permutation(
    model: Classifier,
    rows: DataFrame,
    problem: Problem,
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean and standard deviation of each predictor's drop in ROC AUC, largest mean drop first."""

    def collect_aucs(pairs: DataFrame, predictors: Sequence[str]) -> list[Row]:
        metrics_df = _permuted_metrics(model, pairs, predictors, problem.label)
        return metrics_df.select(
            (F.col("group") % len(predictors)).alias("swap"), "roc_auc"
        ).collect()

    def collect_permuted_aucs() -> list[Row]:
        batch_size = max(
            1, MAX_SCORES_AT_ONCE // max(1, rows.count() * len(problem.predictors))
        )
        batches = [
            range(1, repeats + 1)[start : start + batch_size]
            for start in range(0, repeats, batch_size)
        ]
        pair_dfs = (
            add_donor_values(rows, problem.key, "own", batch, seed) for batch in batches
        )
        return [
            row for pairs in pair_dfs for row in collect_aucs(pairs, problem.predictors)
        ]

    raw_struct = F.struct(*model.preparation.raw_columns()).alias("own")
    rows = materialize(
        model.preparation.with_slots(rows).select(
            problem.key, problem.label, raw_struct
        )
    )
    # The baseline uses the same arithmetic as the permutations, with every row as its own donor.
    baseline_df = rows.withColumns({"repeat": F.lit(0), "donor": F.col("own")})
    baseline, permuted_aucs = run_concurrently(
        rows.sparkSession,
        [
            lambda: collect_aucs(baseline_df, problem.predictors[:1]),
            collect_permuted_aucs,
        ],
    )
    baseline_auc = baseline[0].roc_auc if baseline else None
    if baseline_auc is None:
        raise SingleClassError("both classes are needed to measure a loss of ROC AUC")

    auc_drops = {
        name: [baseline_auc - row.roc_auc for row in permuted_aucs if row.swap == index]
        for index, name in enumerate(problem.predictors)
    }
    ranked = sorted(auc_drops, key=lambda name: (-fmean(auc_drops[name]), name))
    records = [
        (name, fmean(auc_drops[name]), pstdev(auc_drops[name]), rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_frame(
        rows.sparkSession,
        records,
        "variavel string, queda_roc_auc double, desvio double, posicao int",
    )
