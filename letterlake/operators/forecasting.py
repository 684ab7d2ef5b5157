"""Trend fitting and forecasting for yearly rates. Each series is a short array in one row, processed independently."""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.scalars import as_flag, clip, constant
from letterlake.operators.joins import skew_aware_join

# Annual damping factor for the trend, and the weight of the group mean in the shrinkage estimate.
DAMPING = 0.85
GROUP_WEIGHT = 0.5

MIN_HOLT_POINTS = 4

# Search grid of (alpha, beta) pairs. Errors within HOLT_TIE_TOLERANCE of the minimum tie, and the first pair wins.
HOLT_GRID = [[alpha / 10, beta / 10] for alpha, beta in product(range(1, 10), repeat=2)]
HOLT_TIE_TOLERANCE = 1e-6


def clip_rate(value: Column) -> Column:
    return clip(value, 0.0, 100.0)


def fit_trends(
    df: DataFrame,
    by: Sequence[str],
    year_col: str,
    rate_col: str,
    order: str,
    years: range,
) -> DataFrame:
    """Return `rates`, `last_year` and a least-squares fit for each series observed in at least two of `years`.

    Duplicate rates within a year are resolved by taking the first by `order`. Years are pivoted to columns in
    one aggregation, so there is a single shuffle of one narrow row per series.
    """
    rate_aggs = [
        F.min_by(rate_col, F.when(F.col(year_col) == year, F.col(order))).alias(
            f"_{year}"
        )
        for year in years
    ]
    rates = [F.col(f"_{year}") for year in years]
    observed_years = [
        F.when(rate.isNotNull(), year) for year, rate in zip(years, rates, strict=True)
    ]
    offsets = [year - F.col("mean_year") for year in observed_years]

    def row_sum(terms: Iterable[Column]) -> Column:
        return sum(map(F.zeroifnull, terms))

    sum_xy = row_sum(
        offset * (rate - F.col("mean_rate"))
        for offset, rate in zip(offsets, rates, strict=True)
    )
    return (
        df.groupBy(*by)
        .agg(*rate_aggs)
        .withColumn("rates", F.array_compact(F.array(*rates)))
        .filter(F.size("rates") >= 2)
        .withColumns(
            {
                "mean_year": row_sum(observed_years) / F.size("rates"),
                "mean_rate": row_sum(rates) / F.size("rates"),
            }
        )
        .withColumns(
            {
                "last_year": F.greatest(*observed_years),
                "slope": sum_xy / row_sum(x * x for x in offsets),
            }
        )
        .select(*by, "rates", "last_year", "mean_year", "mean_rate", "slope")
    )


def linear_trend_at(year: Column) -> Column:
    """Evaluate the linear trend of a `fit_trends` row at `year`, clipped to [0, 100]."""
    return clip_rate(F.col("mean_rate") + F.col("slope") * (year - F.col("mean_year")))


def damped_path(
    start: Column,
    annual_change: Column,
    horizon: int,
    floor: float | None = 0.0,
    damping: float = DAMPING,
) -> list[Column]:
    """Return damped-trend forecasts for 1 to `horizon` years ahead.

    The value is clipped at every step and carried forward without rounding.
    """
    path, value = [], start
    for step in range(1, horizon + 1):
        value = F.greatest(
            F.least(value + annual_change * damping**step, F.lit(100.0)), F.lit(floor)
        )
        path.append(F.when(start.isNotNull() & annual_change.isNotNull(), value))
    return path


def project_trends(
    trends_df: DataFrame,
    years: range,
    floor: float | None = 0.0,
    damping: float = DAMPING,
) -> DataFrame:
    """Return `projecao_linear` and `projecao_amortecida` for each series and year after its last observation."""
    path = F.array(
        *damped_path(
            F.element_at("rates", -1), F.col("slope"), len(years), floor, damping
        )
    )
    return (
        trends_df.select("*", F.posexplode(path).alias("_step", "projecao_amortecida"))
        .withColumn(
            "ano", F.greatest(F.col("last_year") + 1, F.lit(years[0])) + F.col("_step")
        )
        .filter(F.col("ano") <= years[-1])
        .withColumn("projecao_linear", linear_trend_at(F.col("ano")))
        .withColumn("projecao_amortecida", clip_rate(F.col("projecao_amortecida")))
        .drop("_step")
    )


def _holt_smooth(rates: Column, alpha: Column, beta: Column) -> Column:
    """Run Holt smoothing for one (alpha, beta) pair and return the final level, trend and sum of squared errors."""

    def make_state(**fields: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for name, value in dict(alpha=alpha, beta=beta, **fields).items()
            ]
        )

    def update_state(state: Column, rate: Column) -> Column:
        predicted = state["level"] + state["trend"]
        residual = rate - predicted
        trend = state["trend"] + alpha * beta * residual
        return make_state(
            level=predicted + alpha * residual,
            trend=trend,
            error=state["error"] + residual * residual,
        )

    # Initialize from the first two values. The second has zero error for any alpha and beta.
    initial_state = make_state(
        level=rates[1], trend=rates[1] - rates[0], error=F.lit(0.0)
    )
    return F.aggregate(F.slice(rates, 3, F.size(rates)), initial_state, update_state)


def add_holt_fit(trends_df: DataFrame) -> DataFrame:
    """Add a `holt` struct with each series' best alpha and beta, final level and trend, and squared error.

    The struct is null for fewer than four points, where all parameter pairs have the same error and cannot be tuned.
    """
    rates, fits = F.col("rates"), F.col("holt")
    grid_fits = F.transform(
        constant(HOLT_GRID, "array<array<double>>"),
        lambda pair: _holt_smooth(rates, pair[0], pair[1]),
    )

    def first_within_tolerance(min_error: Column) -> Column:
        return F.get(
            F.filter(fits, lambda fit: fit["error"] <= min_error + HOLT_TIE_TOLERANCE),
            0,
        )

    best_fit = F.aggregate(
        fits,
        F.lit(math.inf),
        lambda acc, fit: F.least(acc, fit["error"]),
        first_within_tolerance,
    )
    return trends_df.withColumn(
        "holt", F.when(F.size(rates) >= MIN_HOLT_POINTS, grid_fits)
    ).withColumn("holt", best_fit)


def holt_at(year: Column) -> Column:
    """Return the Holt forecast for an `add_holt_fit` row, falling back to the linear trend for short series."""
    return F.coalesce(
        clip_rate(
            F.col("holt.level") + F.col("holt.trend") * (year - F.col("last_year"))
        ),
        linear_trend_at(year),
    )


def with_shrinkage_estimate(
    df: DataFrame,
    group_col: str,
    before_col: str,
    after_col: str,
    group_weight: float = GROUP_WEIGHT,
) -> DataFrame:
    """Add the row's change `delta_observado`, the group mean `delta_uf`, and their weighted mean `delta_projetado`.

    Rates are rounded to hundredths and the weight to thousandths, so the estimate is rounded half to even in
    integer arithmetic; with doubles, ties would depend on summation order. Rows with a null group get null for
    both the group mean and the estimate.
    """
    weight_num, weight_den = Fraction(
        round(group_weight * 1000), 1000
    ).as_integer_ratio()
    changes_df = df.withColumn(
        "_change",
        (F.rint(F.col(after_col) * 100) - F.rint(F.col(before_col) * 100)).cast(
            "bigint"
        ),
    )
    group_stats_df = changes_df.groupBy(group_col).agg(
        F.sum("_change").alias("_sum"), F.count("_change").alias("_members")
    )
    numerator = (weight_den - weight_num) * F.col("_change") * F.col(
        "_members"
    ) + weight_num * F.col("_sum")
    denominator = weight_den * F.col("_members")
    remainder = F.pmod(numerator, denominator)
    quotient = F.call_function("div", numerator - remainder, denominator)
    estimate = quotient + as_flag(
        2 * remainder + F.pmod(quotient, F.lit(2)) > denominator
    )
    return skew_aware_join(changes_df, group_stats_df, [group_col]).select(
        *df.columns,
        (F.col("_change") / 100).alias("delta_observado"),
        (F.col("_sum") / F.col("_members") / 100).alias("delta_uf"),
        (estimate / 100).alias("delta_projetado"),
    )
