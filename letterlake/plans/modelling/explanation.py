"""Global feature importance and per-municipality feature attributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import lookup
from letterlake.learning.attribution import Attribution, add_predictor_contributions
from letterlake.learning.classifier import Classifier
from letterlake.learning.importance import rank_by_permutation
from letterlake.operators.splitting import holdout_rows
from letterlake.plans.base_table.jobs import load_base_table
from letterlake.plans.base_table.predictors import (
    PREDICTOR_DESCRIPTIONS,
    KEY_COL,
    RISK_PROBLEM,
)
from letterlake.plans.modelling.calibration import calibrated_model, risk_model
from letterlake.plans.modelling.candidates import family_model, whole_table_model
from letterlake.plans.preparation.jobs import load_split_table
from letterlake.sources.workspace import Workspace

NUM_EXPLAINED_FEATURES = 8


def publish_importance(workspace: Workspace, model: Classifier) -> DataFrame:
    """Publish each predictor's permutation importance on the test set, along with its description."""
    ranking_df = rank_by_permutation(
        model, holdout_rows(load_split_table(workspace)), RISK_PROBLEM
    )
    report_df = ranking_df.withColumn(
        "descricao", lookup("variavel", PREDICTOR_DESCRIPTIONS)
    )
    return workspace.publish("permutation_importance", report_df)


def permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank predictors by the drop in the calibrated model's test ROC AUC when each is permuted."""
    workspace = Workspace.open(spark, source_dir)
    return publish_importance(workspace, calibrated_model(workspace)).drop("descricao")


def _logistic_attribution(workspace: Workspace) -> Attribution:
    return Attribution.of(
        whole_table_model(workspace), load_base_table(workspace), KEY_COL
    )


def linear_attribution_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank preprocessed features by their mean absolute contribution to the logistic model's log-odds."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.publish(
        "linear_attribution_ranking",
        _logistic_attribution(workspace).ranking(PREDICTOR_DESCRIPTIONS),
    )


def _municipality_filter(workspace: Workspace, municipality: str | None) -> Column:
    """Return a predicate matching the municipality code, or all rows if None. Raise LookupError for unknown codes."""
    if municipality is None:
        return F.lit(True)
    if load_base_table(workspace).filter(F.col(KEY_COL) == municipality).isEmpty():
        raise LookupError(f"the base table has no municipality {municipality!r}")
    return F.col(KEY_COL) == municipality


def _contribution_direction() -> Column:
    return F.when(F.col("contribuicao") >= 0, "puxa para alfabetizado").otherwise(
        "puxa para nao alfabetizado"
    )


def explain_municipalities(
    spark: SparkSession, source_dir: str, municipality: str | None = None
) -> DataFrame:
    """Return the eight features that contribute most to the logistic prediction, for one or all municipalities."""
    workspace = Workspace.open(spark, source_dir)
    predicate = _municipality_filter(workspace, municipality)
    return (
        _logistic_attribution(workspace)
        .strongest(NUM_EXPLAINED_FEATURES)
        .filter(predicate)
        .withColumn("efeito", _contribution_direction())
    )


def explain_risk(
    spark: SparkSession,
    source_dir: str,
    municipality: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Explain the scores behind the risk list, for one or all municipalities.

    Uses the same saved model as the risk list. Returns the top eight predictors by absolute contribution,
    each with its description and value.
    """
    workspace = Workspace.open(spark, source_dir)
    predicate = _municipality_filter(workspace, municipality)
    base_df = load_base_table(workspace)
    model = risk_model(workspace, model_path)

    def build_contribution_struct(index: int, name: str) -> Column:
        contribution = F.col("contributions")[index]
        return F.struct(
            (-F.abs(contribution)).alias("descending"),
            F.lit(name).alias("variavel"),
            F.col(name).cast("string").alias("valor"),
            contribution.alias("contribuicao"),
        )

    sorted_contributions = F.sort_array(
        F.array(
            *[
                build_contribution_struct(*entry)
                for entry in enumerate(RISK_PROBLEM.predictors)
            ]
        )
    )
    scored_df = model.transform(
        add_predictor_contributions(model, base_df, KEY_COL, RISK_PROBLEM.predictors)
    ).filter(predicate)
    return (
        scored_df.select(
            KEY_COL,
            "probabilidade",
            F.posexplode(F.slice(sorted_contributions, 1, NUM_EXPLAINED_FEATURES)),
        )
        .select(KEY_COL, "probabilidade", (F.col("pos") + 1).alias("posicao"), "col.*")
        .withColumns(
            {
                "descricao": lookup("variavel", PREDICTOR_DESCRIPTIONS),
                "efeito": _contribution_direction(),
            }
        )
        .drop("descending")
    )


def tree_attributions(
    spark: SparkSession, source_dir: str, family: str = "gradient_boosting"
) -> DataFrame:
    """Compute exact Shapley values for a tree model, per municipality and preprocessed feature.

    A municipality's contributions and `valor_base` sum to its score: log-odds for boosting, and the
    probability for the other tree families.
    """
    workspace = Workspace.open(spark, source_dir)
    return Attribution.of(
        family_model(workspace, family), load_base_table(workspace), KEY_COL
    ).per_feature()
