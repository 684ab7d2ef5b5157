"""Skew-aware equi-joins using broadcasting and key salting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from letterlake.session import get_shuffle_partitions
from letterlake.sources.scratch import materialize

BROADCAST_SETTING = "spark.letterlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Only the most frequent keys are salted. Any other key has under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000

# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

# Salting a key is only worthwhile if each salt gets at least this many rows.
MIN_ROWS_PER_SALT = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as 8 bytes plus any variable-length or nested payload."""
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case VariantType():
            payload_bytes = F.octet_length(F.to_json(value))
        case StructType(fields=fields):
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                zero,
            )
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            payload_bytes = _estimate_value_bytes(
                F.map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
        case _:
            payload_bytes = zero
    return 8 + F.coalesce(payload_bytes, zero)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size as 8 bytes per value plus the payload of string, binary and nested values."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames, either of which may have hot keys; `how` is 'left' or 'inner'.

    `right_df` is materialized and its size estimated. If it is small, it is broadcast to avoid shuffling
    `left_df`. Otherwise the join is salted. A streaming `left_df` cannot be counted in advance, so `hot` must
    then provide the small set of keys to salt.
    """
    right_df = materialize(right_df)
    if estimate_size_bytes(right_df) <= get_broadcast_threshold(left_df.sparkSession):
        return left_df.join(F.broadcast(right_df), list(on), how)
    return (
        salted_join(left_df, right_df, on, how)
        if hot is None
        else _join_with_salted_left(left_df, right_df, on, how, hot)
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that distributes the rows of each hot key across all partitions.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Rows with potentially
    hot keys should therefore include a unique identifier.
    """
    right_hot_keys = find_hot_keys(right_df, on)
    if right_hot_keys.isEmpty():
        return _join_with_salted_left(left_df, right_df, on, how)

    def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(F.broadcast(right_hot_keys), list(on), join_type)

    # A key that is hot in `right_df` always has a match, so its rows can be inner-joined with the sides swapped.
    swapped_df = _join_with_salted_left(
        filter_keys(right_df, "semi"), filter_keys(left_df, "semi"), on, "inner"
    )
    return _join_with_salted_left(
        filter_keys(left_df, "anti"), filter_keys(right_df, "anti"), on, how
    ).unionByName(swapped_df)


def salted_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "left",
) -> DataFrame:
    """Shuffle-join facts to a materialized lookup table that has one row per key.

    `count_col` holds each key's fact count, which identifies hot keys without scanning the facts. Only the
    bounded list of hot keys is broadcast.
    """
    hot = _top_keys_by_count(lookup_df, on, count_col)
    return (
        facts_df.join(lookup_df, list(on), how)
        if hot.isEmpty()
        else _join_with_salted_left(facts_df, lookup_df, on, how, hot)
    )


def _num_salts(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _top_keys_by_count(
    counts_df: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    frequent_df = counts_df.filter(
        F.col(count_col) >= MIN_ROWS_PER_SALT * _num_salts(counts_df)
    )
    return materialize(
        frequent_df.orderBy(F.desc(count_col)).limit(MAX_HOT_KEYS).select(*on)
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` join keys that are frequent enough to salt."""
    return _top_keys_by_count(df.groupBy(*on).count(), on, "count")


def _join_with_salted_left(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join after salting hot keys on the left and replicating their right-side rows once per salt."""
    hot = find_hot_keys(left_df, on) if hot is None else hot
    # Wrap the join key in a struct for null-safe equality, so null keys are salted too.
    join_key = F.struct(*on).alias("_salted_key")
    salt_counts_df = F.broadcast(
        hot.select(join_key, F.lit(_num_salts(left_df)).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", join_key)
            .join(salt_counts_df, "_salted_key", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    # Exclude floating-point columns from the salt hash because recomputed sums may differ in the last digit.
    # Maps and variants are excluded because they are not hashable.
    hash_cols = [
        name
        for name, data_type in left_df.dtypes
        if not re.search(r"\b(double|float|map|variant)\b", data_type)
    ]
    salted_df = with_salt(left_df, F.pmod(F.hash(*on, *hash_cols), num_salts))
    replicated_df = with_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
