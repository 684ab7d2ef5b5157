"""Additive feature attribution: each preprocessed feature's contribution to each row's score, without sampling."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.scalars import constant
from letterlake.learning.arrays import (
    Arrays,
    serialize_blocks,
    sum_over_blocks,
    to_arrays,
    to_arrow_lists,
    to_numpy,
)
from letterlake.learning.classifier import Classifier, Member
from letterlake.learning.logistic import LinearScorer
from letterlake.learning.preparation import FeatureLayout
from letterlake.learning.shapley import TreeExplainer
from letterlake.learning.training_data import Scorer
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.reshaping import repartition_if_small
from letterlake.sources.scratch import materialize

RANKING_SCHEMA = (
    "variavel string, coeficiente double, contribuicao_media_absoluta double, direcao string, "
    "posicao int, descricao string"
)


def _linear_contributions(
    scorer: LinearScorer, features_df: DataFrame
) -> tuple[Column, float]:
    """Return a linear model's Shapley values, coefficient * (feature - mean), and its baseline score."""
    mean_rows = (
        features_df.select(F.posexplode_outer("features"))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    means = [mean for _, mean in sorted(mean_rows)]
    weights = scorer.coefficients.tolist()
    terms = ", ".join(
        f"{weight!r}D * (features[{i}] - {means[i]!r}D)"
        for i, weight in enumerate(weights)
    )
    return F.expr(f"array({terms})"), float(scorer.score(np.array(means)))


def _tree_contributions(explainer: TreeExplainer) -> tuple[Column, float]:
    @F.arrow_udf("array<double>")
    def shapley_values(features: pa.Array) -> pa.Array:
        return to_arrow_lists(explainer.contributions(to_numpy(features)))

    return shapley_values("features"), explainer.expected_score


@dataclass(frozen=True)
class Attribution:
    """`rows` holds the key and the `features` and `contributions` arrays. Contributions sum to score - `baseline`."""

    rows: DataFrame
    key: str
    layout: FeatureLayout
    scorer: Scorer
    baseline: float

    @classmethod
    def of(cls, model: Classifier, df: DataFrame, key: str) -> Self:
        """Compute an uncalibrated model's feature attributions for every row of `df`."""
        (member,) = model.members
        features_df = model.preparation.transform(
            repartition_if_small(df, key), member.subset
        ).select(key, "features")
        if isinstance(member.scorer, LinearScorer):
            contributions, baseline = _linear_contributions(member.scorer, features_df)
        else:
            contributions, baseline = _tree_contributions(TreeExplainer(member.scorer))
        layout = model.preparation.layouts[member.subset]
        return cls(
            features_df.withColumn("contributions", contributions),
            key,
            layout,
            member.scorer,
            baseline,
        )

    def _entries(self, *prefix_cols: Column) -> Column:
        """Zip any `prefix_cols` arrays with the feature names, values and contributions into an array of structs."""
        names = constant(self.layout.names, "array<string>").alias("variavel")
        values = F.col("features").alias("valor_padronizado"), F.col(
            "contributions"
        ).alias("contribuicao")
        return F.arrays_zip(*prefix_cols, names, *values)

    def per_feature(self) -> DataFrame:
        """Return one row per key and feature."""
        return self.rows.select(
            self.key,
            F.inline(self._entries()),
            F.lit(self.baseline).alias("valor_base"),
        )

    def strongest(self, k: int) -> DataFrame:
        """Return each row's top `k` contributions by absolute value, sorting within the row to avoid a shuffle."""
        sort_key = F.transform(
            "contributions", lambda contribution: -F.abs(contribution)
        ).alias("_descending")
        top_df = self.rows.select(
            self.key, F.posexplode(F.slice(F.sort_array(self._entries(sort_key)), 1, k))
        )
        return top_df.select(
            self.key, (F.col("pos") + 1).alias("posicao"), "col.*"
        ).drop("_descending")

    def ranking(self, descriptions: Mapping[str, str]) -> DataFrame:
        """Rank features by mean absolute contribution. For trees, `coeficiente` is the contribution's OLS slope."""
        feature_stats = (
            self.rows.select(F.posexplode(F.arrays_zip("features", "contributions")))
            .groupBy("pos")
            .agg(
                F.avg(F.abs("col.contributions")),
                F.regr_slope("col.contributions", "col.features"),
            )
            .collect()
        )
        display_names = dict(descriptions)
        for column, indicators in self.layout.indicators.items():
            display_names |= {
                name: f"{descriptions[column]} = {name.removeprefix(column + '_')}"
                for name in indicators
            }

        names, ranked_rows = self.layout.names, []
        for index, importance, slope in sorted(
            feature_stats, key=lambda row: (-row[1], names[row.pos])
        ):
            slope = (
                float(self.scorer.coefficients[index])
                if isinstance(self.scorer, LinearScorer)
                else slope or 0.0
            )
            name, direction = names[index], (
                "aumenta a chance" if slope >= 0 else "reduz a chance"
            )
            ranked_rows.append(
                (
                    name,
                    slope,
                    importance,
                    direction,
                    len(ranked_rows) + 1,
                    display_names.get(name, name),
                )
            )
        return create_small_frame(self.rows.sparkSession, ranked_rows, RANKING_SCHEMA)


def _mean_vectors(model: Classifier, df: DataFrame) -> dict[int, np.ndarray]:
    """Compute the mean feature vector of `df` for every linear member in a single scan, keyed by subset."""
    preprocessor = model.preparation
    layouts = [
        preprocessor.layouts[m.subset]
        for m in model.members
        if isinstance(m.scorer, LinearScorer)
    ]
    if not layouts:
        return {}

    def compute_sums_and_counts(batch: Arrays) -> Iterator[np.ndarray]:
        for layout in layouts:
            matrix = layout.matrix(batch, slice(None))
            yield np.append(matrix.sum(axis=0), len(matrix))

    blocks_df = materialize(
        serialize_blocks(
            preprocessor.with_slots(df).select(*preprocessor.raw_columns())
        )
    )
    totals = sum_over_blocks(blocks_df, compute_sums_and_counts)
    return {
        layout.subset: sums[:-1] / sums[-1]
        for layout, sums in zip(layouts, totals, strict=False)
    }


def _make_explainer(
    member: Member, means: Mapping[int, np.ndarray]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side function that maps the member's feature matrix to Shapley values."""
    if isinstance(member.scorer, LinearScorer):
        return lambda matrix: member.scorer.coefficients * (
            matrix - means[member.subset]
        )
    return TreeExplainer(member.scorer).contributions


def add_predictor_contributions(
    model: Classifier, df: DataFrame, key: str, predictors: Sequence[str]
) -> DataFrame:
    """Add a `contributions` array with each raw predictor's contribution to the ensemble's mean score.

    Shapley values are additive, so they are summed over a predictor's indicators and flag, then averaged over
    members. They explain the uncalibrated score; calibration changes its scale but not its direction.
    All members process a batch in turn, so a task holds only one batch in memory regardless of partition size.
    """
    preprocessor = model.preparation
    means = _mean_vectors(model, df)
    explainers = [
        (preprocessor.layouts[member.subset], _make_explainer(member, means))
        for member in model.members
    ]

    @F.arrow_udf("array<double>")
    def contributions_udf(raw: pa.Array) -> pa.Array:
        batch = to_arrays(raw)
        totals = {name: np.zeros(len(raw)) for name in predictors}
        for layout, explain in explainers:
            for name, values in zip(
                layout.predictors,
                explain(layout.matrix(batch, slice(None))).T,
                strict=True,
            ):
                totals[name] += values
        return to_arrow_lists(
            np.column_stack([totals[name] for name in predictors]) / len(explainers)
        )

    indexed_df = preprocessor.with_slots(repartition_if_small(df, key))
    return indexed_df.select(
        *df.columns,
        contributions_udf(F.struct(*preprocessor.raw_columns())).alias("contributions"),
    )
