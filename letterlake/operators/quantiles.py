"""Exact quantiles, approximate quantiles and winsorization."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from letterlake.functions.aggregates import sum_or_zero
from letterlake.functions.scalars import clip, finite_or_null
from letterlake.operators.ordering import with_running_totals
from letterlake.operators.reshaping import unpivot_numeric

QUARTILES = (0.25, 0.5, 0.75)
MAX_DENOMINATOR = 100_000

# A sketch brackets each exact quantile between the approximate quantiles at level +/- BRACKET_MARGIN. Sketch
# error uses a quarter of that margin; with at least MIN_BRACKETED_ROWS rows, the remainder still spans many rows.
BRACKET_MARGIN = 0.002
MIN_BRACKETED_ROWS = 10_000


def _interpolate(
    ranges_df: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Interpolate quantiles per group, given each distinct `_value`'s sorted positions [_start, _end) out of `_n`."""
    # Scale positions to integers: with doubles, rounding in a product like 0.7 * 10 could select the wrong row.
    fractions = [Fraction(level).limit_denominator(MAX_DENOMINATOR) for level in levels]
    scale = math.lcm(*[fraction.denominator for fraction in fractions])
    if scale > MAX_DENOMINATOR or list(map(float, fractions)) != list(levels):
        raise ValueError(
            f"quantile levels need a common denominator of at most {MAX_DENOMINATOR}"
        )
    positions = ", ".join(
        f"(_n - 1) * {int(fraction * scale)}" for fraction in fractions
    )

    # Only values at or just after a multiple of (n - 1) / scale are needed: at most 2 * (scale + 1) per group.
    last_position = f"(_end * {scale} - 1) DIV greatest(_n - 1, 1) * (_n - 1)"
    lower_value = (
        f"array_max(filter(_near, span -> span._start <= place DIV {scale}))._value"
    )
    upper_value = (
        f"array_max(filter(_near, span -> span._start <= place DIV {scale} + 1))._value"
    )
    quantile = (
        f"{lower_value} + ({upper_value} - {lower_value}) * (place % {scale} / {scale})"
    )
    return (
        ranges_df.filter(f"_start < _end AND {last_position} >= (_start - 1) * {scale}")
        .groupBy(*by, "_n")
        .agg(F.collect_list(F.struct("_start", "_value")).alias("_near"))
        .select(
            *by,
            F.expr(f"transform(array({positions}), place -> {quantile})").alias(
                "quantiles"
            ),
        )
    )


def subset_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    subset_filters: Sequence[Column],
    copies: Column | int = 1,
) -> DataFrame:
    """Compute `exact_quantiles` for several overlapping subsets with one sort; `subset` holds the filter's index.

    `copies` is a frequency weight: each row counts as that many identical rows.
    """
    subset_ids = range(len(subset_filters))
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).alias("_value"))
        .agg(
            *[
                sum_or_zero(F.when(condition, copies)).alias(f"_ties{i}")
                for i, condition in enumerate(subset_filters)
            ]
        )
    )
    ranked_df = with_running_totals(
        counts_df, by, ["_value"], {f"_end{i}": F.col(f"_ties{i}") for i in subset_ids}
    )
    ranges_sql = ", ".join(
        f"struct({i} AS subset, _end{i} - _ties{i} AS _start, _end{i} AS _end, _end{i}_total AS _n)"
        for i in subset_ids
    )
    return _interpolate(
        ranked_df.select(*by, "_value", F.expr(f"inline(array({ranges_sql}))")),
        [*by, "subset"],
        levels,
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Sequence[float]
) -> DataFrame:
    """Return a `quantiles` array per group with non-null values, linearly interpolated at position level * (n - 1).

    Spark's `percentile` holds all of a group's distinct values in one task. This function counts occurrences
    first and ranks the distinct values with a distributed sort.
    """
    return subset_quantiles(df, by, value_col, levels, [F.lit(True)]).drop("subset")


def quantile_bounds_sketch(value: Column, levels: Sequence[float]) -> Column:
    """Aggregate to the non-null count (`present`) and guaranteed lower and upper `bounds` for each quantile."""
    bound_levels = [
        min(max(level + sign * BRACKET_MARGIN, 0.0), 1.0)
        for level in sorted(levels)
        for sign in (-1, 1)
    ]
    bounds = F.percentile_approx(value, bound_levels, round(4 / BRACKET_MARGIN))
    return F.struct(F.count(value).alias("present"), bounds.alias("bounds"))


def clamp_to_brackets(value: Column, sketches: Sequence[Row]) -> Column:
    """Clamp values outside the sketches' combined brackets to a bracket edge. Values inside keep their ranks."""
    if not sketches or min(sketch.present for sketch in sketches) < MIN_BRACKETED_ROWS:
        return value
    edges = list(zip(*[sketch.bounds for sketch in sketches], strict=True))
    brackets = list(zip(map(min, edges[::2]), map(max, edges[1::2]), strict=True))
    clamp_exprs = [
        F.when(value <= high, F.greatest(value, F.lit(low))) for low, high in brackets
    ]
    return F.coalesce(*clamp_exprs, F.when(value.isNotNull(), brackets[-1][1]))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values in two scans, omitting columns that have none.

    The first scan brackets each quantile with a sketch. The second collapses values outside the brackets
    before the shuffle, so only values near a quantile are sorted.
    """
    sketches = df.agg(
        *[
            quantile_bounds_sketch(finite_or_null(name), levels).alias(name)
            for name in columns
        ]
    ).first()
    clamped_df = df.withColumns(
        {
            name: clamp_to_brackets(finite_or_null(name), [sketches[name]])
            for name in columns
        }
    )
    return dict(
        exact_quantiles(
            unpivot_numeric(clamped_df, columns), ["coluna"], "valor", levels
        ).collect()
    )


def winsorize(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each column to its exact `lower` and `upper` quantiles. Non-finite values become null."""
    clipped = {
        name: clip(name, *bounds)
        for name, bounds in column_quantiles(df, columns, [lower, upper]).items()
    }
    return df.withColumns({name: finite_or_null(name) for name in columns}).withColumns(
        clipped
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return one row per group and percentile, using a mergeable sketch accurate to within rank_error * n ranks."""
    levels = [percentile / 100 for percentile in percentiles]
    approx_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(value_col, levels, round(1 / rank_error)).alias(
                value_col
            ),
        )
        .withColumn("percentil", F.lit(list(percentiles)))
    )
    return approx_df.select(
        *by, "n", F.inline(F.arrays_zip("percentil", value_col))
    ).select(*by, "percentil", "n", value_col)
