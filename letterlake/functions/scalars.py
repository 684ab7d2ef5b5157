"""Row-level column expressions with explicit null handling."""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given type, sent to the JVM in one call and constant-folded by the optimiser."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def round_half_even(col: ColumnLike, digits: int) -> Column:
    """Scale the double, round half to even and scale back.

    Spark's `round` and `bround` use the decimal string representation instead, and differ on values such as 1.015.
    """
    scale = 10.0**digits
    return F.rint(as_column(col) * scale) / scale


def gap_to_target(col: ColumnLike, target: ColumnLike) -> Column:
    """Return the signed difference from the target, rounded to two decimal places."""
    return round_half_even(as_column(col) - as_column(target), 2)


def nan_to_null(col: ColumnLike) -> Column:
    """Replace NaN with null. Apply before any comparison, since Spark orders NaN above every number."""
    return F.nanvl(col, F.lit(None).cast("double"))


def finite_or_null(col: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(col) < math.inf, as_column(col))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that the result and its negation cover every row."""
    return F.coalesce(condition, F.lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return holds(condition).cast("int")


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(col: ColumnLike, lower: float, upper: float) -> Column:
    """Clip to [lower, upper]. Preserves nulls, unlike plain `least` and `greatest`."""
    col = as_column(col)
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lower)), F.lit(upper)))


def first_match(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for condition, label in rules], F.lit(default)
    )


def bucket_by_lower_bounds(
    col: ColumnLike, lower_bounds: Mapping[float, str]
) -> Column:
    """Return the bucket label using inclusive lower bounds, or null below the lowest bound."""
    buckets = sorted(lower_bounds.items(), reverse=True)
    return first_match((as_column(col) >= bound, label) for bound, label in buckets)


def bucket_by_upper_bounds(
    col: ColumnLike, upper_bounds: Mapping[float, str]
) -> Column:
    """Return the bucket label using inclusive upper bounds, or null above the highest bound."""
    return first_match(
        (as_column(col) <= bound, label)
        for bound, label in sorted(upper_bounds.items())
    )


def lookup(key: ColumnLike, mapping: Mapping) -> Column:
    """Look up the key in a small static mapping. Returns null for an unknown key."""
    return F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])[
        as_column(key)
    ]


def parse_number(text: ColumnLike, pattern: str, data_type: str) -> Column:
    """Cast the text to a number if it fully matches the pattern and fits the type; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
