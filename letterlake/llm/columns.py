"""Helpers for adding intermediate columns without colliding with the input column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_STRUCT_COLUMN = "row"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row no matter how often `body` references it.

    A separate column is not enough: the optimiser inlines its expression into filters, and from there into
    lambdas, where it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_input_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the `ROW_STRUCT_COLUMN` struct and add temporary columns without name collisions."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *[value.alias(name) for name, value in temp_columns.items()]
    )


def unnest_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the nested input columns and add the result columns, replacing input columns of the same name."""
    # Use two selects: a name inside a lambda would otherwise resolve to an input column unnested in the same select.
    if results:
        df = df.select(
            ROW_STRUCT_COLUMN,
            F.struct(*[value.alias(name) for name, value in results.items()]).alias(
                "results"
            ),
        )
    new_columns = {name.lower(): F.col("results")[name].alias(name) for name in results}
    columns = [
        new_columns.pop(name.lower(), F.col(ROW_STRUCT_COLUMN)[name].alias(name))
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
    ]
    return df.select(*columns, *new_columns.values())
