"""Median imputation and standardisation of numeric columns, using statistics from the training rows only."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from letterlake.functions.scalars import finite_or_null, holds
from letterlake.learning.arrays import to_numpy
from letterlake.operators.quantiles import clamp_to_brackets, subset_quantiles
from letterlake.operators.reshaping import unpivot_numeric

MISSING_INDICATOR_PREFIX = "missingindicator_"

# A task sorts this many batches at a time and keeps up to SKETCH_QUANTILES evenly spaced values per column and subset.
BATCHES_PER_SKETCH = 16
SKETCH_QUANTILES = 257

SKETCH_SCHEMA = "coluna string, subset bigint, rows bigint, present bigint, mean double, variance double, marks array<double>"
MERGED_SKETCH_SCHEMA = (
    "coluna string, subset bigint, rows bigint, present bigint, mean double, variance double, "
    "varies boolean, bounds array<double>"
)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises one numeric feature: the column imputed with `fill`, or its missing indicator if `fill` is None."""

    column: str
    fill: float | None
    mean: float
    deviation: float

    @property
    def name(self) -> str:
        return (
            MISSING_INDICATOR_PREFIX + self.column if self.fill is None else self.column
        )

    def sql(self) -> str:
        is_finite = f"abs(`{self.column}`) < double('inf')"
        unscaled = (
            f"if({is_finite}, 0D, 1D)"
            if self.fill is None
            else f"if({is_finite}, `{self.column}`, {self.fill!r}D)"
        )
        return f"(({unscaled} - {self.mean!r}D) / {self.deviation!r}D)"

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Apply the same transformation as `sql` in NumPy, for use inside a training pass."""
        is_finite = np.isfinite(values)
        unscaled = (
            ~is_finite if self.fill is None else np.where(is_finite, values, self.fill)
        )
        return (unscaled - self.mean) / self.deviation


def _quantile_ranks(count: int) -> np.ndarray:
    return (
        np.linspace(0, count - 1, min(count, SKETCH_QUANTILES)).round().astype(np.int64)
    )


def _build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a `SKETCH_SCHEMA` row per column and subset for each chunk of batches. All subsets share a column's sort."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_SKETCH)):
        combined = pa.concat_batches(chunk)
        membership = to_numpy(combined["_member"])
        subset_sizes = membership.sum(axis=0)
        for name in combined.schema.names[:-1]:
            values, sketches = to_numpy(combined[name]), []
            order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
            sorted_values = values[order]
            for subset, mask in enumerate(membership[order].T.copy()):
                selected = sorted_values.compress(mask)
                mean, variance = (
                    (selected.mean(), selected.var()) if len(selected) else (0.0, 0.0)
                )
                counts = {
                    "coluna": name,
                    "subset": subset,
                    "rows": subset_sizes[subset],
                    "present": len(selected),
                }
                sketches.append(
                    counts
                    | {
                        "mean": mean,
                        "variance": variance,
                        "marks": selected[_quantile_ranks(len(selected))],
                    }
                )
            yield pa.RecordBatch.from_pylist(sketches)


def _merge_sketches(runs: pa.Table) -> pa.Table:
    """Merge the sketches of one column and subset into a `MERGED_SKETCH_SCHEMA` row of moments and median `bounds`.

    Rounding every value down to the nearest quantile in its sketch gives a lower bound on the middle values, and
    rounding up gives an upper bound.
    """
    rows, present, means, variances = (
        runs[name].to_numpy() for name in ("rows", "present", "mean", "variance")
    )
    total = present.sum()
    quantiles = runs["marks"].combine_chunks().flatten().to_numpy()
    order = np.argsort(quantiles)
    floor_ranks = np.concatenate(
        [np.diff(_quantile_ranks(count), append=count) for count in present]
    )[order].cumsum()
    ceil_ranks = np.concatenate(
        [np.diff(_quantile_ranks(count), prepend=-1) for count in present]
    )[order].cumsum()
    bound_indices = [
        floor_ranks.searchsorted((total - 1) // 2, "right"),
        ceil_ranks.searchsorted(total // 2, "right"),
    ]
    # Sort the terms so that the floating-point sums do not depend on the order in which the sketches arrive.
    mean = np.sort(present / total * means).sum()
    variance = np.sort(
        (present / total * (variances + (means - mean) ** 2))[present > 0]
    ).sum()
    moments = {"rows": rows.sum(), "present": total, "mean": mean, "variance": variance}
    range_stats = {
        "varies": quantiles.min() < quantiles.max(),
        "bounds": quantiles[order[bound_indices]],
    }
    return pa.Table.from_pylist(
        [runs.select(["coluna", "subset"])[:1].to_pylist()[0] | moments | range_stats]
    )


def _imputed_scaler(
    name: str, moments: Row, missing_rate: float, median: float
) -> FeatureScaler:
    """Build a scaler, deriving the post-imputation mean and standard deviation from those of the non-missing values."""
    if not moments.varies:
        return FeatureScaler(name, median, median, 1.0)
    mean = (1 - missing_rate) * moments.mean + missing_rate * median
    variance = (1 - missing_rate) * (
        moments.variance + missing_rate * (moments.mean - median) ** 2
    )
    return FeatureScaler(name, median, mean, math.sqrt(variance))


def fit_scales(
    frame: DataFrame,
    columns: Sequence[str],
    subsets: Sequence[Column],
    flags: bool = True,
) -> list[list[FeatureScaler]]:
    """Fit the scalers for each subset: the imputed columns first, then the missing indicators if `flags` is set.

    A column that is entirely missing in a subset produces no feature, and one with no missing values produces no
    indicator. All subsets share two scans. The first computes the moments and bounds the medians; the second sorts
    only the values within those bounds to get exact medians.
    """
    if not columns:
        return [[] for _ in subsets]
    numeric_cols = [
        finite_or_null(F.col(name).cast("double")).alias(name) for name in columns
    ]
    values_df = frame.select(
        *numeric_cols, F.array(*map(holds, subsets)).alias("_member")
    )
    has_values = F.max("present").over(Window.partitionBy("coluna", "subset")) > 0
    sketches_df = (
        values_df.mapInArrow(_build_sketches, SKETCH_SCHEMA)
        .withColumn("filled", has_values)
        .filter("filled")
    )
    merged = (
        sketches_df.groupBy("coluna", "subset")
        .applyInArrow(_merge_sketches, MERGED_SKETCH_SCHEMA)
        .collect()
    )

    clamped_cols = {
        name: clamp_to_brackets(
            F.col(name), [row for row in merged if row.coluna == name]
        )
        for name in columns
    }
    unpivoted_df = unpivot_numeric(
        values_df.withColumns(clamped_cols), columns, keep=["_member"]
    )
    # Nearly all values are now clamped to a bound. Pre-aggregating duplicates avoids a counter per subset on every row.
    counts_df = unpivoted_df.groupBy("coluna", "valor", "_member").count()
    subset_filters = [F.col("_member")[i] for i in range(len(subsets))]
    medians = subset_quantiles(
        counts_df, ["coluna"], "valor", [0.5], subset_filters, copies=F.col("count")
    )
    medians = {(row.subset, row.coluna): row.quantiles[0] for row in medians.collect()}

    scalers = [[] for _ in subsets]
    for subset in range(len(subsets)):
        stats = {row.coluna: row for row in merged if row.subset == subset}
        missing_rates = {
            name: 1 - stats[name].present / stats[name].rows
            for name in columns
            if name in stats
        }
        scalers[subset] = [
            _imputed_scaler(name, stats[name], rate, medians[subset, name])
            for name, rate in missing_rates.items()
        ]
        if flags:
            scalers[subset] += [
                FeatureScaler(name, None, rate, math.sqrt(rate * (1 - rate)))
                for name, rate in missing_rates.items()
                if rate
            ]
    return scalers
