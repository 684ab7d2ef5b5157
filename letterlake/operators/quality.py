"""Apply data quality rules as flag columns and split rows into valid and invalid sets."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.scalars import holds

DQ_PASSED_COL = "_dq_passou"


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a flag per rule, plus `_dq_passou` indicating whether all passed. A rule that evaluates to null fails."""
    flags = {name: holds(rule) for name, rule in rules.items()}
    return df.withColumns(flags).withColumn(
        DQ_PASSED_COL, reduce(and_, map(F.col, flags), F.lit(True))
    )


def split_valid_invalid(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid rows. Every row appears in exactly one of the two DataFrames."""
    return flagged_df.filter(F.col(DQ_PASSED_COL)), flagged_df.filter(
        ~F.col(DQ_PASSED_COL)
    )
