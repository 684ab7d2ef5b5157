"""Aggregate expressions with fixed-size state, which allows partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterlake.functions.scalars import (
    ColumnLike,
    as_column,
    clip,
    finite_or_null,
    holds,
)

EXACT_DECIMAL = "decimal(38,18)"


def varies(col: ColumnLike) -> Column:
    """Return whether the group has more than one distinct non-null value, without a distinct count."""
    return holds(F.min(col) < F.max(col))


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there.

    On a constant column, Spark's `corr` raises in ANSI mode or returns floating-point noise.
    """
    x, y = as_column(x), as_column(y)
    is_complete = x.isNotNull() & y.isNotNull()
    correlation = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )
    return F.when(
        varies(F.when(is_complete, x)) & varies(F.when(is_complete, y)),
        clip(finite_or_null(correlation), -1.0, 1.0),
    )


def sum_or_zero(col: ColumnLike) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def deterministic_sum(col: ColumnLike) -> Column:
    """Sum doubles independently of row order, so that floating-point error does not break ties.

    Uses decimal arithmetic, falling back to doubles only for groups outside the decimal range.
    """
    decimal_col = as_column(col).try_cast(EXACT_DECIMAL)
    in_range = F.count(decimal_col) == F.count(col)
    return F.coalesce(
        F.when(in_range, F.try_sum(decimal_col).cast("double")), F.sum(col)
    )


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows, from 0 to 1, where the condition is true."""
    return F.avg(holds(condition).cast("double"))
