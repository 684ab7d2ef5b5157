"""A fitted classifier bundled with its preprocessor, supporting batch and streaming inference and persistence."""

import io
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.errors import MissingDataError
from letterlake.functions.scalars import clip
from letterlake.learning.arrays import Arrays, to_arrays, to_arrow_lists
from letterlake.learning.families import ModelParams, fit_all
from letterlake.learning.logistic import LinearScorer
from letterlake.learning.preparation import Preparation
from letterlake.learning.training_data import Problem, Scorer, TrainingData, sigmoid
from letterlake.learning.trees import TreeScorer
from letterlake.operators.evaluation import DEFAULT_THRESHOLD
from letterlake.operators.isotonic import apply_isotonic, fit_isotonic
from letterlake.operators.reshaping import union_all
from letterlake.sources import files, formats

# Calibration maps with at most this many steps in total are inlined in the task closure; larger ones are joined.
MAX_INLINE_STEPS = 100_000
CALIBRATION_STEPS_SCHEMA = "fit int, low double, high double, value double"

_SCORERS = {scorer.__name__: scorer for scorer in (LinearScorer, TreeScorer)}


@dataclass(frozen=True)
class Member:
    """A scorer and the index of the training subset whose feature layout it uses."""

    subset: int
    scorer: Scorer

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return the uncalibrated probability for each row."""
        score = self.scorer.score(matrix)
        return sigmoid(score) if self.scorer.log_odds else score


@dataclass(frozen=True)
class Classifier:
    """Binary classifier that averages its members' probabilities of label 1. `notes` is saved with the model.

    For a calibrated model, `steps` holds each member's isotonic calibration map, keyed by subset in the `fit` column.
    """

    preparation: Preparation
    members: list[Member]
    steps: DataFrame | None = None
    threshold: float = DEFAULT_THRESHOLD
    notes: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, output_col: str = "probabilidade") -> DataFrame:
        """Add the probability column, which is never null, even when predictors are missing.

        A single uncalibrated linear model uses native column expressions. Trees and ensembles are scored in Arrow
        batches: several linear models in one expression would generate a method too large for the JVM to compile.
        """
        indexed_df = self.preparation.with_slots(df)
        first_member = self.members[0]
        if (
            isinstance(first_member.scorer, LinearScorer)
            and self.steps is None
            and len(self.members) == 1
        ):
            log_odds = first_member.scorer.score_column(
                self.preparation.layouts[first_member.subset]
            )
            return indexed_df.select(
                *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
            )
        predict_batch = self.voter()

        @F.arrow_udf("array<double>")
        def predict_udf(raw: pa.Array) -> pa.Array:
            return to_arrow_lists(predict_batch(to_arrays(raw)))

        scored_df = indexed_df.select(
            *df.columns,
            predict_udf(F.struct(*self.preparation.raw_columns())).alias(output_col),
        )
        return self.count_votes(scored_df, output_col)

    def transform_out_of_fold(self, train_df: DataFrame) -> DataFrame:
        """Score each training row of a cross-fitted model with the member that was not trained on it."""
        return union_all(
            replace(self, members=[member]).transform(
                train_df.filter(F.col("fold") == member.subset)
            )
            for member in self.members
        )

    def voter(self) -> Callable[[Arrays], np.ndarray]:
        """Return an executor-side function that maps a batch of `Preprocessor.raw_columns` to per-member predictions.

        Predictions are probabilities, or raw scores if the calibration maps are too large to inline.
        """
        members = self.members
        layouts = self.preparation.layouts
        knots = self._knots
        is_calibrated = self.steps is not None

        def predict_member(member: Member, matrix: np.ndarray) -> np.ndarray:
            if not is_calibrated:
                return member.probability(matrix)
            score = member.scorer.score(matrix)
            return np.interp(score, *knots[member.subset]) if knots else score

        return lambda batch: np.column_stack(
            [
                predict_member(
                    member, layouts[member.subset].matrix(batch, slice(None))
                )
                for member in members
            ]
        )

    @property
    def votes_are_probabilities(self) -> bool:
        return self.steps is None or bool(self._knots)

    def count_votes(self, df: DataFrame, col_name: str) -> DataFrame:
        """Replace the per-member predictions in `col_name` with their mean probability, calibrating first if needed."""
        columns = df.columns
        predictions = [F.col(col_name)[i] for i in range(len(self.members))]
        if not self.votes_are_probabilities:
            for i, member in enumerate(self.members):
                scores_df = df.withColumns(
                    {"_fit": F.lit(member.subset), "_score": predictions[i]}
                )
                steps_df = self.steps.withColumnRenamed("fit", "_fit").filter(
                    F.col("_fit") == member.subset
                )
                df = apply_isotonic(
                    scores_df, steps_df, ["_fit"], "_score", f"_mapped{i}"
                )
                predictions[i] = F.col(f"_mapped{i}")
        return df.withColumn(
            col_name, clip(sum(predictions) / len(predictions), 0.0, 1.0)
        ).select(*columns)

    @cached_property
    def _knots(self) -> dict[int, np.ndarray]:
        """The (score, probability) knots of each subset's calibration map; empty if there are too many to inline."""
        steps = [] if self.steps is None else self.steps.take(MAX_INLINE_STEPS + 1)
        if len(steps) > MAX_INLINE_STEPS:
            return {}
        knots = np.array(
            sorted(
                {
                    (row.fit, score, row.value)
                    for row in steps
                    for score in (row.low, row.high)
                }
            )
        )
        return {
            subset: knots[knots[:, 0] == subset, 1:].T
            for subset in {row.fit for row in steps}
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The metadata is written last, so a partially saved model cannot be loaded."""
        files.write_json(spark, f"{path}/model.json", {})
        self.preparation.save(path)
        if self.steps is not None:
            formats.replace_table(self.steps, f"{path}/steps")
        members = []
        for i, member in enumerate(self.members):
            buffer = io.BytesIO()
            np.savez(buffer, **vars(member.scorer))
            files.write_bytes(spark, f"{path}/member{i}.npz", buffer.getvalue())
            members.append(
                {"subset": member.subset, "kind": type(member.scorer).__name__}
            )
        metadata = {
            "threshold": self.threshold,
            "notes": self.notes,
            "members": members,
        }
        files.write_json(
            spark,
            f"{path}/model.json",
            metadata | {"calibrated": self.steps is not None},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, f"{path}/model.json")
        if not metadata:
            raise MissingDataError(
                f"no model has been saved at {path}; train one first"
            )
        members = []
        for i, member_metadata in enumerate(metadata["members"]):
            arrays = np.load(
                io.BytesIO(files.read_bytes(spark, f"{path}/member{i}.npz"))
            )
            scorer = _SCORERS[member_metadata["kind"]](
                **{name: array[()] for name, array in arrays.items()}
            )
            members.append(Member(member_metadata["subset"], scorer))
        steps_df = (
            spark.read.schema(CALIBRATION_STEPS_SCHEMA).parquet(f"{path}/steps")
            if metadata["calibrated"]
            else None
        )
        return cls(
            Preparation.load(spark, path),
            members,
            steps_df,
            metadata["threshold"],
            metadata["notes"],
        )


def refit(data: TrainingData, params: ModelParams) -> Classifier:
    """Fit a model with the given hyperparameters on the last subset, which in `fold_data` contains all rows."""
    subset = data.layouts[-1].subset
    return Classifier(
        data.preparation, [Member(subset, *fit_all(data, [(subset, params)]))]
    )


def fit_classifier(df: DataFrame, problem: Problem, params: ModelParams) -> Classifier:
    """Fit the preprocessor and model on all rows of `df`."""
    with TrainingData(df, problem, [F.lit(True)]) as data:
        return refit(data, params)


def fit_calibrated(
    folds: TrainingData, params: ModelParams
) -> tuple[Classifier, Classifier]:
    """Return an uncalibrated model fitted on all rows of `fold_data`, and a cross-fitted, calibrated ensemble.

    Each fold's model is calibrated by isotonic regression on its held-out rows, and the predictions are averaged.
    """
    *fold_fits, full_fit = enumerate(
        fit_all(folds, [(layout.subset, params) for layout in folds.layouts])
    )
    steps_df = fit_isotonic(folds.scores(fold_fits), ["fit"], "score", "label")
    members = [Member(*fit) for fit in fold_fits]
    return Classifier(folds.preparation, [Member(*full_fit)]), Classifier(
        folds.preparation, members, steps_df
    )
