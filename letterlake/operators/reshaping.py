"""Helpers to union, repartition and unpivot DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from letterlake.functions.scalars import finite_or_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_small(df: DataFrame, key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition a materialized table before expensive per-row work if it has too few partitions to balance load.

    This applies below two partitions per core or below `min_tasks` partitions. The new partition count is a
    multiple of the core count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= max(2 * num_cores, min_tasks):
        return df
    return df.repartition(num_cores * max(1, math.ceil(min_tasks / num_cores)), key)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format, with names in `coluna` and values in `valor`. Non-finite values become null."""
    doubles_df = df.selectExpr(
        *keep, *[f"CAST(`{name}` AS double) AS `{name}`" for name in columns]
    )
    return doubles_df.unpivot(list(keep), list(columns), "coluna", "valor").withColumn(
        "valor", finite_or_null("valor")
    )


def explode_named_rows(key_col: str, rows: Mapping[str, Sequence[Column]]) -> Column:
    """Return a generator expression that emits one row per entry: its key in `key_col`, then its aliased values."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(key_col), *values)
                for key, values in rows.items()
            ]
        )
    )
