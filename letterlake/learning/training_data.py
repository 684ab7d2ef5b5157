"""Labelled data with the training and held-out subsets used to fit and evaluate models."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.hashing import random_bits
from letterlake.functions.scalars import holds
from letterlake.learning.arrays import persist_blocks, to_arrays, unpacked
from letterlake.learning.preparation import FeatureLayout, Preparation
from letterlake.learning.score_runs import RUN_SCHEMA, build_sorted_run
from letterlake.operators.splitting import bottom_k_by_hash
from letterlake.session import run_concurrently
from letterlake.settings import SEED
from letterlake.sources.scratch import materialize

# At every tree level, each task sends a count per active node, feature and bin, regardless of its row count. Across
# all boosting rounds this overhead dominates compute and network traffic unless partitions are very large.
SAMPLE_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Problem:
    """The key column, 0/1 label column and predictor columns of a classification problem."""

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


class Scorer(Protocol):
    """A fitted classifier. Scores are log-odds if `log_odds` is true, and probabilities otherwise."""

    log_odds: bool

    def score(self, matrix: np.ndarray) -> np.ndarray: ...


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


class TrainingData:
    """Persisted rows with per-subset preprocessing, reusable across many fits. Use as a context manager.

    Subset i trains on the rows matching `train_filters[i]` and is evaluated on those matching `held_out[i]`. The `rows`
    attribute holds `serialize_blocks` blocks of those two masks, a `key` hash, the `label` and the raw predictors.
    """

    def __init__(
        self,
        rows: DataFrame,
        problem: Problem,
        train_filters: Sequence[Column],
        held_out: Sequence[Column] | None = None,
    ):
        self.spark = rows.sparkSession
        fit_preprocessor = partial(
            Preparation.fit, rows, problem.numeric, problem.categorical, train_filters
        )
        label = F.when(
            F.col(problem.label).isin(0, 1), F.col(problem.label).cast("int")
        )
        class_counts_df = rows.groupBy(label).agg(
            F.count("*"), F.array(*map(F.count_if, train_filters))
        )
        self.preparation, counts = run_concurrently(
            self.spark, [fit_preprocessor, class_counts_df.collect]
        )

        self.class_counts = np.zeros((len(train_filters), 2), np.int64)
        for label_value, _, subset_counts in counts:
            if label_value is None:
                raise ValueError(f"{problem.label} must be 0 or 1 in every row")
            self.class_counts[:, label_value] = subset_counts

        self._source = self.preparation.with_slots(rows)
        self._fitted = train_filters
        self._last_keys = {}
        self._identity = [
            random_bits(SEED, "training", problem.key).alias("key"),
            label.alias("label"),
        ]
        subset_masks = [
            F.array(*map(holds, train_filters)).alias("fitted"),
            F.array(*map(holds, held_out or [F.lit(False)] * len(train_filters))).alias(
                "held_out"
            ),
        ]
        selected_df = self._source.select(
            *self._identity, *subset_masks, *self.preparation.raw_columns()
        )
        self.rows = persist_blocks(selected_df, sum(row[1] for row in counts))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    @property
    def layouts(self) -> list[FeatureLayout]:
        return self.preparation.layouts

    def has_both_classes(self, subset: int) -> bool:
        return bool(self.class_counts[subset].all())

    def row_count(self, subset: int) -> int:
        return int(self.class_counts[subset].sum())

    def class_weights(self, subset: int, balanced: bool) -> np.ndarray:
        """Return the per-row weight of each class. Balanced weights give both classes the same total weight."""
        counts = self.class_counts[subset]
        return counts.sum() / (2 * counts) if balanced else np.ones(2)

    def sample(self, subset: int, max_rows: int | None) -> DataFrame:
        """Return `key`, `label` and `features` for the subset's training rows, or the `max_rows` with the lowest key hashes.

        Partitioning and row order depend only on the keys, which makes Spark ML's random sampling reproducible.
        """
        count = self.row_count(subset)
        features = self.layouts[subset].vector().alias("features")
        train_df = self._source.filter(self._fitted[subset]).select(
            *self._identity, features
        )
        num_partitions = math.ceil(min(count, max_rows or count) / SAMPLE_ROWS_PER_TASK)
        sampled_df = train_df.filter(F.col("key") <= self._last_key(subset, max_rows))
        return materialize(
            sampled_df.repartition(num_partitions, "key").sortWithinPartitions("key")
        )

    def _last_key(self, subset: int, max_rows: int | None) -> int:
        """Return the inclusive upper bound on the key hashes in the subset's sample."""
        count = self.row_count(subset)
        if count <= (max_rows or count):
            return np.iinfo(np.int64).max
        if (subset, max_rows) not in self._last_keys:
            train_df = self._source.filter(self._fitted[subset]).select(*self._identity)
            sampled_keys = bottom_k_by_hash(
                train_df.select("key"), "key", count, max_rows
            )
            self._last_keys[subset, max_rows] = sampled_keys.agg(F.max("key")).first()[
                0
            ]
        return self._last_keys[subset, max_rows]

    def scores(
        self,
        fits: Sequence[tuple[int, Scorer]],
        train_row_limits: Sequence[int | None] = (),
    ) -> DataFrame:
        """Score the held-out rows of each (subset, scorer) pair. The `fit` column is the pair's index.

        If `train_row_limits` gives each fit's row limit, also score the exact rows that it was trained on.
        """
        schema = (
            "fit int, held_out boolean, label int, score double, probability double"
        )
        return self.rows.mapInArrow(self._scoring(fits, train_row_limits), schema)

    def score_runs(
        self,
        fits: Sequence[tuple[int, Scorer]],
        train_row_limits: Sequence[int | None] = (),
    ) -> DataFrame:
        """Return the probabilities from `scores` as sorted runs. The group is `2 * fit`, plus 1 for held-out rows."""
        score_batches = self._scoring(fits, train_row_limits)

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for scored in map(
                to_arrays, map(pa.RecordBatch.to_struct_array, score_batches(batches))
            ):
                for group_offset, mask in enumerate(
                    [~scored["held_out"], scored["held_out"]]
                ):
                    if mask.any():
                        yield build_sorted_run(
                            2 * scored["fit"][0] + group_offset,
                            scored["probability"][mask],
                            scored["label"][mask],
                        )

        return self.rows.mapInArrow(build_runs, RUN_SCHEMA)

    def _scoring(
        self, fits: Sequence[tuple[int, Scorer]], train_row_limits: Sequence[int | None]
    ) -> Callable:
        """Build a `mapInArrow` function that turns each batch of `rows` into one batch of `scores` per fit."""
        layouts = self.layouts
        max_keys = [
            self._last_key(subset, limit)
            for (subset, _), limit in zip(fits, train_row_limits, strict=False)
        ]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in unpacked(batches):
                for subset, subset_fits in groupby(
                    enumerate(fits), lambda entry: entry[1][0]
                ):
                    held_out = batch["held_out"][:, subset]
                    row_indices = np.flatnonzero(
                        held_out | (batch["fitted"][:, subset] & bool(max_keys))
                    )
                    matrix = layouts[subset].matrix(batch, row_indices)
                    for fit_index, (_, scorer) in subset_fits:
                        score = scorer.score(matrix)
                        columns = {
                            "fit": np.full(len(row_indices), fit_index, np.int32),
                            "held_out": held_out[row_indices],
                            "label": batch["label"][row_indices],
                            "score": score,
                            "probability": sigmoid(score) if scorer.log_odds else score,
                        }
                        in_sample = (
                            batch["key"][row_indices] <= max_keys[fit_index]
                            if max_keys
                            else False
                        )
                        yield pa.record_batch(columns).filter(
                            held_out[row_indices] | in_sample
                        )

        return score_batches
