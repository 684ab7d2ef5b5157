"""Column correlations, and correlation-based checks for target leakage and redundant features."""

from collections.abc import Collection, Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from letterlake.errors import LeakageError
from letterlake.functions.aggregates import pearson, varies
from letterlake.functions.scalars import constant, first_match
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import average_ranks
from letterlake.operators.reshaping import unpivot_numeric, numeric_columns, union_all
from letterlake.sources.scratch import materialize

CORRELATION_LIMIT = 0.95


def pair_correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute the row count `n` and Pearson `correlacao` for each column pair, over rows where both are non-null.

    Runs in a single scan: rows are exploded into pairs within each task, and only partial aggregates are shuffled.
    """
    pairs = list(pairs)
    names = sorted({name for pair in pairs for name in pair})
    pair_indices = constant(
        [{"a": names.index(a), "b": names.index(b)} for a, b in pairs],
        "array<struct<a int, b int>>",
    )
    values_df = df.select(
        F.array(*[F.col(name).cast("double") for name in names])
        .cast("array<double>")
        .alias("values")
    )
    # Append a null row so that every pair appears in the output, even when the input is empty.
    exploded_df = union_all([values_df, df.sparkSession.range(1).select()]).select(
        "values", F.inline(pair_indices)
    )
    values = F.col("values")
    labels = constant(names, "array<string>")
    return (
        exploded_df.select(
            "a", "b", values[F.col("a")].alias("x"), values[F.col("b")].alias("y")
        )
        .groupBy("a", "b")
        .agg(F.regr_count("x", "y").alias("n"), pearson("x", "y").alias("correlacao"))
        .select(
            labels[F.col("a")].alias("variavel_a"),
            labels[F.col("b")].alias("variavel_b"),
            "n",
            "correlacao",
        )
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format by computing the upper triangle and mirroring it."""
    upper_triangle_df = pair_correlations(df, combinations_with_replacement(columns, 2))
    a = F.col("variavel_a")
    b = F.col("variavel_b")
    correlation = F.col("correlacao")
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias("variavel_a"), a.alias("variavel_b")))
    )
    exact_diagonal = F.when((a == b) & correlation.isNotNull(), 1.0).otherwise(
        correlation
    )
    return upper_triangle_df.select(
        symmetric_pairs.alias("names"), "n", exact_diagonal.alias("correlacao")
    ).select(F.inline("names"), "n", "correlacao")


def pearson_and_spearman(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute Pearson and Spearman correlations per group, over rows with both values. Ties get their average rank."""
    complete_df = df.dropna(subset=[x, y])
    ranks_df = materialize(
        average_ranks(
            unpivot_numeric(complete_df, [x, y], group_cols),
            [*group_cols, "coluna"],
            "valor",
        )
    )
    for column in (x, y):
        column_ranks_df = ranks_df.filter(F.col("coluna") == column).select(
            *group_cols,
            F.col("valor").alias(column),
            F.col("average_rank").alias(f"_rank_{column}"),
        )
        complete_df = skew_aware_join(
            complete_df, column_ranks_df, [*group_cols, column]
        )
    return complete_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        pearson(x, y).alias("correlacao_pearson"),
        pearson(f"_rank_{x}", f"_rank_{y}").alias("correlacao_spearman"),
    )


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at most one distinct non-null value."""
    has_variance = df.agg(
        F.count("*"), *[varies(name).alias(name) for name in columns]
    ).first()
    return [name for name in columns if not has_variance[name]]


def leakage_report(
    df: DataFrame,
    columns: Sequence[str],
    target_col: str,
    forbidden_cols: Collection[str],
    threshold: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Report each numeric column's absolute correlation with the target and whether it is usable as a predictor."""
    name = F.col("variavel_a")
    abs_correlation = F.abs("correlacao")
    verdict_rules = [
        (name.isin(list(forbidden_cols)), "proibida"),
        (name.isin(find_constant_columns(df, columns)), "constante"),
        (abs_correlation > threshold, "suspeita"),
    ]
    return pair_correlations(df, [(column, target_col) for column in columns]).select(
        name.alias("variavel"),
        abs_correlation.alias("correlacao"),
        first_match(verdict_rules, "ok").alias("veredito"),
    )


def check_no_leakage(
    df: DataFrame,
    predictors: Sequence[str],
    target_col: str,
    forbidden_cols: Collection[str],
) -> Row | None:
    """Raise `LeakageError` listing any forbidden or suspect predictors; otherwise return the most correlated one."""
    if forbidden_predictors := [name for name in predictors if name in forbidden_cols]:
        raise LeakageError(
            f"these predictors describe the outcome itself: {', '.join(forbidden_predictors)}"
        )
    report = leakage_report(
        df, numeric_columns(df.select(*predictors)), target_col, forbidden_cols
    ).collect()
    if suspect_predictors := sorted(
        row.variavel for row in report if row.veredito == "suspeita"
    ):
        raise LeakageError(
            f"these predictors follow {target_col} almost perfectly: {', '.join(suspect_predictors)}"
        )
    non_null_rows = [row for row in report if row.correlacao is not None]
    return max(
        non_null_rows, key=lambda row: (row.correlacao, row.variavel), default=None
    )


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_LIMIT
) -> DataFrame:
    """Return the unordered column pairs whose absolute correlation is at least `threshold`."""
    return (
        pair_correlations(df, combinations(sorted(columns), 2))
        .select("variavel_a", "variavel_b", F.abs("correlacao").alias("correlacao"))
        .filter(F.col("correlacao") >= threshold)
    )


def prune_redundant(
    df: DataFrame,
    columns_by_priority: Sequence[str],
    threshold: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Select columns in priority order, skipping those that are constant or highly correlated with a selected one.

    Returns one row per column with the reason it was kept or dropped. Spark computes the correlations; the greedy
    selection runs on the driver, since it only needs one value per column pair.
    """
    constant_cols = find_constant_columns(df, columns_by_priority)
    pairs = (
        pair_correlations(df, combinations(columns_by_priority, 2)).dropna().collect()
    )
    abs_correlations = {
        (row.variavel_a, row.variavel_b): abs(row.correlacao) for row in pairs
    }
    selected_cols, report_rows = [], []
    for column in columns_by_priority:
        correlated_col = next(
            (
                c
                for c in selected_cols
                if abs_correlations.get((c, column), -1.0) >= threshold
            ),
            None,
        )
        if column in constant_cols:
            report_rows.append((column, "constante", None, None))
        elif correlated_col:
            report_rows.append(
                (
                    column,
                    "redundante",
                    correlated_col,
                    abs_correlations[correlated_col, column],
                )
            )
        else:
            report_rows.append((column, "mantida", None, None))
            selected_cols.append(column)
    return create_small_frame(
        df.sparkSession,
        report_rows,
        "variavel string, motivo string, par string, correlacao double",
    )
