"""Reproducible stratified splits and bounded-size samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.functions.hashing import random_bits
from letterlake.functions.scalars import ColumnLike, as_column
from letterlake.operators.ordering import with_running_totals
from letterlake.settings import SEED

NUM_FOLDS = 5
TEST_FRACTION = 0.2
TRAINING, TEST = "treino", "teste"


def with_stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add the train/test assignment `conjunto` and, for training rows, the cross-validation `fold`.

    Each class is ordered by a hash of the key. The first rows form the test set and the rest are assigned to
    folds round-robin, so split sizes are exact and the result is independent of input order and partitioning.
    """
    ranked_df = with_running_totals(
        df, [label_col], [random_bits(seed, "split", key), key], {"_place": F.lit(1)}
    )
    train_index = (
        F.col("_place")
        - F.rint(F.col("_place_total") * test_fraction).cast("bigint")
        - 1
    )
    return ranked_df.select(
        *df.columns,
        F.when(train_index >= 0, TRAINING).otherwise(TEST).alias("conjunto"),
        F.when(train_index >= 0, train_index % num_folds).cast("int").alias("fold"),
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("conjunto") == TRAINING)


def holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("conjunto") == TEST)


def bottom_k_by_hash(
    df: DataFrame, hash_col: ColumnLike, row_count: int, limit: int
) -> DataFrame:
    """Return the `limit` rows with the lowest values of a uniform 64-bit hash. `row_count` is the size of `df`.

    Rows with a hash well above the expected cutoff are filtered during the scan, so only slightly more than
    `limit` rows are sorted.
    """
    keep_fraction = (limit + 10 * math.sqrt(limit) + 30) / row_count
    return (
        df.filter(as_column(hash_col) < (keep_fraction - 0.5) * 2.0**64)
        .orderBy(hash_col)
        .limit(limit)
    )


def bounded_sample(
    df: DataFrame, key: str, row_count: int, limit: int, seed: int = SEED
) -> DataFrame:
    """Return a random sample of `limit` rows, or all rows if `row_count` is within the limit. Keys must be unique."""
    return (
        df
        if row_count <= limit
        else bottom_k_by_hash(df, random_bits(seed, "sample", key), row_count, limit)
    )
