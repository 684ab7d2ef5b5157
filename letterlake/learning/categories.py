"""One-hot encoding with a shared indicator for infrequent categories."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from letterlake.functions.aggregates import sum_or_zero
from letterlake.functions.scalars import as_flag, constant
from letterlake.operators.bounded import collect_bounded, create_small_frame
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import with_running_totals
from letterlake.sources.scratch import materialize

# Categories in fewer than MIN_FREQUENCY training rows share one indicator, named after INFREQUENT_CATEGORY.
MIN_FREQUENCY = 10
INFREQUENT_CATEGORY = "infrequent"

# A category's slots hold its indicator index for each subset, or NO_SLOT if it is unseen in that subset.
SLOTS_TYPE = "array<smallint>"
NO_SLOT = -1

# A vocabulary with at most this many values per subset is inlined in the query plan; a larger one is joined.
INLINE_VALUES = 500

# Maximum number of one-hot indicators in a dense feature vector.
MAX_INDICATORS = 2_000


def _null_safe_key(value: str) -> Column:
    """Build a string join key that distinguishes null from every other value, including the empty string."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit("null"))


class CategoryVocabulary:
    """Mapping from categories to one-hot indicators, for one or more training subsets.

    Every infrequent category is stored, since only unseen categories encode as all zeros. With free-text columns
    the vocabulary grows with the data, so it is kept as a DataFrame.
    """

    SCHEMA = "subset int, coluna string, key string, variavel string, posicao int"

    def __init__(self, vocab_df: DataFrame, columns: Sequence[str], subset_count: int):
        self.table = vocab_df
        self.columns = list(columns)
        self.subset_count = subset_count

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        subsets: Sequence[Column],
        min_frequency: int = MIN_FREQUENCY,
    ) -> Self:
        """Fit the vocabulary, imputing nulls with the mode. Indicators are sorted by value, the infrequent one last."""
        if not columns:
            return cls(
                create_small_frame(df.sparkSession, [], cls.SCHEMA),
                columns,
                len(subsets),
            )
        group_cols = ["subset", "coluna"]
        value = F.col("valor")
        count = F.col("count")
        counts_df = materialize(
            df.select(
                *columns, F.posexplode(F.array(*subsets)).alias("subset", "member")
            )
            .filter("member")
            .unpivot("subset", list(columns), "coluna", "valor")
            .groupBy(*group_cols, "valor")
            .count()
        )
        modes_df = counts_df.groupBy(*group_cols).agg(
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "mode"
            ),
            sum_or_zero(F.when(value.isNull(), count)).alias("nulls"),
        )
        is_mode = value == F.col("mode")
        is_frequent = F.col("frequent")
        # Safe to broadcast: there is one row per subset and column, regardless of data size.
        values_df = counts_df.filter(value.isNotNull()).join(
            F.broadcast(modes_df), group_cols
        )
        values_df = values_df.withColumn(
            "frequent", count + as_flag(is_mode) * F.col("nulls") >= min_frequency
        )
        vocab_df = with_running_totals(
            values_df, group_cols, ["valor"], {"place": as_flag(is_frequent)}
        ).select(
            *group_cols,
            F.explode(
                F.when(is_mode, F.array(value, F.lit(None))).otherwise(F.array(value))
            ).alias("key"),
            F.concat_ws(
                "_", "coluna", F.when(is_frequent, value).otherwise(INFREQUENT_CATEGORY)
            ).alias("variavel"),
            F.when(is_frequent, F.col("place") - 1)
            .otherwise(F.col("place_total"))
            .cast("int")
            .alias("posicao"),
        )
        return cls(
            materialize(vocab_df.withColumn("key", _null_safe_key("key"))),
            columns,
            len(subsets),
        )

    def encode(self, df: DataFrame, key: str, subset: int = 0) -> DataFrame:
        """Return the indicator name and index for each input row and column. Both are null for unseen categories."""
        values_df = df.unpivot(key, self.columns, "coluna", "valor").withColumn(
            "_key", _null_safe_key("valor")
        )
        vocab_df = self.table.filter(F.col("subset") == subset).withColumnRenamed(
            "key", "_key"
        )
        return skew_aware_join(values_df, vocab_df, ["coluna", "_key"]).select(
            key, "coluna", "variavel", "posicao"
        )

    def indicator_names(self) -> list[dict[str, list[str]]]:
        """Return the ordered indicator names for each subset and column."""
        rows = self._inline_rows
        if rows is None:
            indicators_df = self.table.drop("key").distinct()
            rows = collect_bounded(
                indicators_df, MAX_INDICATORS * self.subset_count, "category indicators"
            )
        names = [
            {column: [] for column in self.columns} for _ in range(self.subset_count)
        ]
        for subset, column, _, name in sorted(
            {(row.subset, row.coluna, row.posicao, row.variavel) for row in rows}
        ):
            names[subset][column].append(name)
        return names

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add a `_slots_<column>` array for each column, holding the row's indicator index in each subset."""
        unseen_slots = constant([NO_SLOT] * self.subset_count, SLOTS_TYPE)
        slot_cols = {}
        for column in self.columns:
            name = f"_slots_{column}"
            if self._inline_rows is None:
                df = self._join_slots(df, column, name)
                matched_slots = F.col(name)
            else:
                matched_slots = constant(
                    self._slot_map(column), f"map<string, {SLOTS_TYPE}>"
                )[_null_safe_key(column)]
            slot_cols[name] = F.coalesce(matched_slots, unseen_slots)
        return df.withColumns(slot_cols)

    @cached_property
    def _inline_rows(self) -> list[Row] | None:
        limit = INLINE_VALUES * self.subset_count
        rows = self.table.take(limit + 1)
        return rows if len(rows) <= limit else None

    def _slot_map(self, column: str) -> dict[str, list[int]]:
        slots_by_key = {}
        for row in self._inline_rows:
            if row.coluna == column:
                slots_by_key.setdefault(row.key, [NO_SLOT] * self.subset_count)[
                    row.subset
                ] = row.posicao
        return slots_by_key

    def _join_slots(self, df: DataFrame, column: str, name: str) -> DataFrame:
        vocab_df = self.table.filter(F.col("coluna") == column).withColumnRenamed(
            "key", "_key"
        )
        indices = [
            F.max(F.when(F.col("subset") == subset, F.col("posicao")))
            for subset in range(self.subset_count)
        ]
        slots = (
            F.array(*[F.coalesce(index, F.lit(NO_SLOT)) for index in indices])
            .cast(SLOTS_TYPE)
            .alias(name)
        )
        # For streaming input, assume the hot keys are the few categories that have their own indicator.
        frequent_df = (
            vocab_df.filter(F.col("variavel") != f"{column}_{INFREQUENT_CATEGORY}")
            .select("_key")
            .distinct()
        )
        keyed_df = df.withColumn("_key", _null_safe_key(column))
        hot_keys_df = frequent_df if df.isStreaming else None
        return skew_aware_join(
            keyed_df, vocab_df.groupBy("_key").agg(slots), ["_key"], hot=hot_keys_df
        ).drop("_key")
