"""Preprocessing jobs that prepare data for modelling. Fitted parameters are saved for reuse on new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.scalars import constant
from letterlake.learning.categories import CategoryVocabulary
from letterlake.learning.preparation import Preparation
from letterlake.operators.quantiles import winsorize
from letterlake.operators.splitting import with_stratified_split
from letterlake.plans.base_table.jobs import load_base_table, stored_base_table
from letterlake.plans.base_table.predictors import KEY_COL, LABEL_COL, RISK_PROBLEM
from letterlake.settings import BASE_YEAR
from letterlake.sources import formats
from letterlake.sources.workspace import Workspace

TARGET_NUMERIC_COLUMNS = (
    "taxa_alfabetizacao",
    "meta_alfabetizacao_2025",
    "meta_alfabetizacao_2030",
    "percentual_participacao",
)
TARGET_CATEGORICAL_COLUMNS = ("rede", "nivel_alfabetizacao")


def load_split_table(workspace: Workspace) -> DataFrame:
    """Load the base table with `conjunto` and `fold` columns.

    The split is persisted once per base table build and shared by all modelling jobs.
    """
    base_table = stored_base_table(workspace)

    def build() -> DataFrame:
        return with_stratified_split(workspace.read(base_table), KEY_COL, LABEL_COL)

    return workspace.read(workspace.snapshot("modelling/split", build, [base_table]))


def stratified_split_and_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each municipality's train/test split and fold. Publish each split's size and positive rate as JSON."""
    workspace = Workspace.open(spark, source_dir)
    split_df = load_split_table(workspace).select(
        KEY_COL, LABEL_COL, "conjunto", "fold"
    )
    split_stats = (
        split_df.groupBy("conjunto").agg(F.count("*"), F.avg(LABEL_COL)).collect()
    )
    report = {
        name: {"municipios": size, "proporcao_alfabetizados": positive_rate}
        for name, size, positive_rate in sorted(split_stats)
    }
    workspace.publish_json("split", report)
    return split_df


def impute_and_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute and standardize the numeric columns of the municipal targets, adding missing-value indicators.

    The preprocessor is fitted on the base year. The result is in long format.
    """
    workspace = Workspace.open(spark, source_dir)
    targets_df = workspace.source("meta_municipio")
    preprocessor = Preparation.fit(
        targets_df.filter(F.col("ano") == BASE_YEAR),
        TARGET_NUMERIC_COLUMNS,
        categorical=(),
    )
    preprocessor.save(workspace.path("models/target_scales"))
    (layout,) = preprocessor.layouts
    features = F.arrays_zip(constant(layout.names, "array<string>"), layout.vector())
    return targets_df.select("linha", F.inline(features).alias("variavel", "valor"))


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode the categorical columns of the municipal targets.

    The vocabulary is fitted on the base year. The result has one row per input row and column.
    """
    workspace = Workspace.open(spark, source_dir)
    targets_df = workspace.source("meta_municipio")
    vocabulary = CategoryVocabulary.fit(
        targets_df.filter(F.col("ano") == BASE_YEAR),
        TARGET_CATEGORICAL_COLUMNS,
        [F.lit(True)],
    )
    formats.replace_table(vocabulary.table, workspace.path("models/target_categories"))
    return vocabulary.encode(targets_df, "linha")


def winsorize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clip the raw rates and scores to their exact 1st and 99th percentiles."""
    columns = ["taxa_alfabetizacao", "media_portugues"]
    return winsorize(
        Workspace.open(spark, source_dir)
        .source("indicador_municipio")
        .select("linha", *columns),
        columns,
    )


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assemble each municipality's predictors into a feature vector and publish the feature names as JSON."""
    workspace = Workspace.open(spark, source_dir)
    base_df = load_base_table(workspace)
    preprocessor = Preparation.fit(
        base_df, RISK_PROBLEM.numeric, RISK_PROBLEM.categorical
    )
    preprocessor.save(workspace.path("models/feature_matrix"))
    workspace.publish_json("feature_names", {"features": preprocessor.layouts[0].names})
    return preprocessor.transform(base_df).select(KEY_COL, "features")
