"""Descriptive statistics and aggregations for common charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterlake.functions.aggregates import varies
from letterlake.functions.scalars import as_flag, constant, nan_to_null
from letterlake.operators.bounded import collect_bounded
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from letterlake.operators.reshaping import (
    unpivot_numeric,
    explode_named_rows,
    union_all,
)
from letterlake.sources.scratch import materialize

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
HLL_PRECISION_BITS = 16
MAX_CROSSTAB_COLUMNS = 10_000
WHISKER_IQR_MULTIPLIER = 1.5


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    counts_df = df.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in df.columns]
    )
    null_count_exprs = {
        name: [(F.col("_rows") - F.col(name)).alias("nulos")] for name in df.columns
    }
    return (
        counts_df.select("_rows", explode_named_rows("coluna", null_count_exprs))
        .filter("nulos > 0")
        .select(
            "coluna",
            "nulos",
            (100.0 * F.col("nulos") / F.col("_rows")).alias("percentual"),
        )
    )


def cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact null count (including NaN), approximate distinct count and exact is-constant flag."""

    def profile_column(name: str, data_type: str) -> Column:
        value = nan_to_null(name) if data_type in ("float", "double") else F.col(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION_BITS
        )
        return F.struct(
            F.lit(name).alias("coluna"),
            F.count_if(value.isNull()).alias("nulos"),
            F.hll_sketch_estimate(sketch).alias("distintos"),
            (~varies(value)).alias("constante"),
        )

    profiles_df = df.agg(
        F.array(*[profile_column(*column) for column in df.dtypes]).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column, even if all null."""
    values_df = unpivot_numeric(df, columns)
    all_columns_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("coluna")
    )
    stats_df = (
        union_all([values_df, all_columns_df])
        .groupBy("coluna")
        .agg(
            F.count("valor").alias("n"),
            F.avg("valor").alias("media"),
            F.stddev_samp("valor").alias("desvio"),
            F.min("valor").alias("minimo"),
            F.max("valor").alias("maximo"),
        )
    )
    quartile_array = constant(
        column_quantiles(df, columns, QUARTILES), "map<string, array<double>>"
    )[F.col("coluna")]
    quartiles = [
        quartile_array[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])
    ]
    return stats_df.select(
        "coluna", "n", "media", "desvio", "minimo", *quartiles, "maximo"
    )


def histogram(
    df: DataFrame, value_col: str, num_bins: int, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition in equal-width bins from the minimum to the maximum value.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are included.
    """
    x = F.col(value_col)
    start, end = df.agg(F.min(x), F.max(x)).first()
    all_bins_df = df.sparkSession.range(0 if start is None else num_bins).select(
        F.col("id").alias("faixa")
    )
    if start == end:
        start = (start or 0.0) - 0.5
        end = (end or 0.0) + 0.5
    width = (end - start) / num_bins

    # Floating-point division can put a value in an adjacent bin, so correct the index against the bin edges.
    raw_index = F.floor((x - start) / width)
    index = (
        raw_index
        - as_flag(x < start + raw_index * width)
        + as_flag(x >= start + (raw_index + 1) * width)
    )
    binned_df = df.filter(x.isNotNull()).select(
        F.least(index, F.lit(num_bins - 1)).alias("faixa"),
        *[condition.alias(name) for name, condition in conditions.items()],
    )
    bin_id = F.col("faixa")
    return (
        union_all([binned_df, all_bins_df])
        .groupBy("faixa")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
        .select(
            bin_id.cast("int"),
            (start + bin_id * width).alias("limite_inferior"),
            F.when(bin_id < num_bins - 1, start + (bin_id + 1) * width)
            .otherwise(end)
            .alias("limite_superior"),
            *conditions,
        )
    )


def boxplot_statistics(
    df: DataFrame, by: Sequence[str], value_col: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return each group's exact quartiles, `extra_aggs`, and whiskers at the extreme values within the IQR fences."""
    quartiles_df = exact_quantiles(df, by, value_col, QUARTILES).select(
        *by,
        *[
            F.col("quantiles")[i].alias(name)
            for i, name in enumerate(["q25", "mediana", "q75"])
        ],
    )
    x = F.col(value_col)
    q25 = F.col("q25")
    q75 = F.col("q75")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    return (
        skew_aware_join(df, quartiles_df, by, "inner")
        .groupBy(*quartiles_df.columns)
        .agg(
            *extra_aggs,
            F.least(F.min(F.when(x >= q25 - max_whisker_length, x)), q25).alias(
                "bigode_inferior"
            ),
            F.greatest(F.max(F.when(x <= q75 + max_whisker_length, x)), q75).alias(
                "bigode_superior"
            ),
        )
    )


def bin_scatter_points(
    df: DataFrame, x_widths: Mapping[str, float], y_col: str, y_width: float, count: str
) -> DataFrame:
    """Count rows per non-empty 2D bin for each x variable against `y_col`, so scatter plots scale to any row count."""
    x_bins = {
        name: [F.floor(F.col(name) / width).alias("celula_x")]
        for name, width in x_widths.items()
    }
    return (
        df.select(
            explode_named_rows("variavel", x_bins),
            F.floor(F.col(y_col) / y_width).alias("celula_y"),
        )
        .dropna()
        .groupBy("variavel", "celula_x", "celula_y")
        .agg(F.count("*").alias(count))
    )


def class_distribution(
    df: DataFrame, by: Sequence[str], class_col: str, classes: Sequence[str], count: str
) -> DataFrame:
    """Return the count and percentage of each listed class per group, numbered in `ordem`. Includes empty classes."""
    class_stats = [
        F.struct(
            F.lit(name).alias(class_col),
            F.lit(position).alias("ordem"),
            F.count_if(F.col(class_col) == name).alias(count),
            F.try_divide(
                100.0 * F.count_if(F.col(class_col) == name), F.count("*")
            ).alias("percentual"),
        )
        for position, name in enumerate(classes, start=1)
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*class_stats).alias("tallies"))
        .select(*by, F.inline("tallies"))
    )


def crosstab(df: DataFrame, row_col: str, pivot_col: str, count: str) -> DataFrame:
    """Return the count and row percentage for every combination of the two columns' values, in long format."""
    counts_df = materialize(
        df.select(row_col, pivot_col)
        .dropna()
        .groupBy(row_col, pivot_col)
        .agg(F.count("*").alias(count))
    )
    pivot_values = collect_bounded(
        counts_df.select(pivot_col).distinct(),
        MAX_CROSSTAB_COLUMNS,
        f"values of {pivot_col}",
    )
    exploded_values = F.explode(
        constant(
            [row[0] for row in pivot_values],
            f"array<{dict(counts_df.dtypes)[pivot_col]}>",
        )
    )
    zero_counts_df = (
        counts_df.select(row_col)
        .distinct()
        .select(row_col, exploded_values.alias(pivot_col), F.lit(0).alias(count))
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(row_col, pivot_col)
        .agg(F.sum(count).alias(count))
        .withColumn(
            "percentual",
            100.0 * F.col(count) / F.sum(count).over(Window.partitionBy(row_col)),
        )
    )


def mode_per_group(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the smallest value."""
    counts_df = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    return counts_df.groupBy(*by).agg(
        F.min_by(value_col, F.struct(-F.col("count"), value_col)).alias(value_col)
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each column to z-scores using the population standard deviation. Constant columns become 0."""
    stats = df.agg(
        *[F.struct(varies(name), F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    return df.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev
                if has_variance
                else F.col(name) - F.col(name)
            )
            for name, (has_variance, mean, stddev) in zip(columns, stats, strict=True)
        }
    )
