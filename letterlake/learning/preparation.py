"""Preprocessing that converts raw predictors into the numeric feature vector used by the models."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.errors import MissingDataError
from letterlake.learning.arrays import Arrays
from letterlake.learning.categories import CategoryVocabulary
from letterlake.learning.scaling import FeatureScaler, fit_scales
from letterlake.session import run_concurrently
from letterlake.sources import files, formats


def raw_name(predictor: str) -> str:
    """Return the predictor's training column name, prefixed to avoid colliding with the key, label or other columns."""
    return f"_raw_{predictor}"


@dataclass(frozen=True)
class FeatureLayout:
    """The feature vector layout fitted on one subset: numeric features, then each column's one-hot indicators."""

    subset: int
    scales: list[FeatureScaler]
    indicators: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        return [scaler.name for scaler in self.scales] + [
            name for names in self.indicators.values() for name in names
        ]

    @property
    def predictors(self) -> list[str]:
        """The raw predictor that each feature is derived from."""
        encoded = [column for column, names in self.indicators.items() for _ in names]
        return [scaler.column for scaler in self.scales] + encoded

    def slot_sql(self, column: str) -> str:
        return f"`_slots_{column}`[{self.subset}]"

    def vector(self) -> Column:
        """Return the feature vector as an array column. Requires the columns added by `Preprocessor.with_slots`."""
        parts = [f"array({', '.join(scaler.sql() for scaler in self.scales)})"]
        for column, names in self.indicators.items():
            # One-hot encode by slicing a constant array of zeros that has a single 1 in the middle.
            width = len(names)
            template = f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
            parts.append(
                f"slice({template}, {width + 1} - {self.slot_sql(column)}, {width})"
            )
        return F.expr(f"concat({', '.join(parts)})").cast("array<double>")

    def matrix(self, batch: Arrays, rows: np.ndarray | slice) -> np.ndarray:
        """Build the feature matrix for the selected rows. The batch holds raw values so all subsets can share it."""
        numeric = [
            scaler.apply(batch[raw_name(scaler.column)][rows]) for scaler in self.scales
        ]
        one_hot = [
            batch[raw_name(column)][rows, self.subset] == np.arange(len(names))[:, None]
            for column, names in self.indicators.items()
        ]
        return np.vstack([*numeric, *one_hot], dtype=float).T


@dataclass(frozen=True)
class Preparation:
    """Fitted imputation, scaling and one-hot encoding, with one layout per training subset.

    Each fold's layout is fitted only on that fold's training rows, so held-out rows never leak into it.
    """

    layouts: list[FeatureLayout]
    vocabulary: CategoryVocabulary

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        subsets: Sequence[Column] | None = None,
        flags: bool = True,
    ) -> Self:
        """Fit on each subset, or on all rows if none are given. `flags` adds missing indicators (see `fit_scales`)."""
        subsets = subsets or [F.lit(True)]
        fit_scalers = partial(fit_scales, frame, numeric, subsets, flags)
        fit_vocabulary = partial(CategoryVocabulary.fit, frame, categorical, subsets)
        scalers, vocabulary = run_concurrently(
            frame.sparkSession, [fit_scalers, fit_vocabulary]
        )
        layout_args = zip(scalers, vocabulary.indicator_names(), strict=True)
        return cls(
            [FeatureLayout(subset, *args) for subset, args in enumerate(layout_args)],
            vocabulary,
        )

    def with_slots(self, frame: DataFrame) -> DataFrame:
        return self.vocabulary.with_slots(frame)

    def raw_columns(self) -> list[Column]:
        """Return the inputs of `FeatureLayout.matrix`, one column per predictor. Requires `with_slots` first."""
        numeric = dict.fromkeys(
            scaler.column for layout in self.layouts for scaler in layout.scales
        )
        numeric_cols = {name: F.col(name).cast("double") for name in numeric}
        slot_cols = {name: F.col(f"_slots_{name}") for name in self.vocabulary.columns}
        return [
            column.alias(raw_name(name))
            for name, column in (numeric_cols | slot_cols).items()
        ]

    def transform(self, frame: DataFrame, subset: int = 0) -> DataFrame:
        """Add the `features` array column."""
        return self.with_slots(frame).select(
            *frame.columns, self.layouts[subset].vector().alias("features")
        )

    def save(self, path: str) -> None:
        spark = self.vocabulary.table.sparkSession
        files.write_json(spark, f"{path}/layouts.json", {})
        formats.replace_table(self.vocabulary.table, f"{path}/vocabulary")
        files.write_json(
            spark,
            f"{path}/layouts.json",
            {"layouts": [asdict(layout) for layout in self.layouts]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, f"{path}/layouts.json")
        if not metadata:
            raise MissingDataError(f"no fitted preparation has been saved at {path}")
        layouts = [
            FeatureLayout(
                saved["subset"],
                [FeatureScaler(**scaler) for scaler in saved["scales"]],
                saved["indicators"],
            )
            for saved in metadata["layouts"]
        ]
        vocabulary_df = spark.read.schema(CategoryVocabulary.SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        return cls(
            layouts,
            CategoryVocabulary(
                vocabulary_df, list(layouts[0].indicators), len(layouts)
            ),
        )
