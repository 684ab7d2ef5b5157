"""Score municipalities with a saved model as their base table rows arrive."""

from pyspark.sql import DataFrame, SparkSession

from letterlake.learning.classifier import Classifier
from letterlake.operators.risk import risk_band
from letterlake.plans.base_table.jobs import stored_base_table
from letterlake.plans.base_table.predictors import KEY_COL, RISK_PROBLEM
from letterlake.plans.modelling.candidates import whole_table_model
from letterlake.sources.workspace import Workspace
from letterlake.streaming.runner import FILES_PER_BATCH, append_table, read_table_stream


def score_stream(model: Classifier, stream_df: DataFrame, folder: str) -> DataFrame:
    """Append the probability and risk band of each streamed row to the table under `folder`."""
    scored_df = model.transform(
        stream_df.select(KEY_COL, *RISK_PROBLEM.predictors)
    ).select(KEY_COL, "sigla_uf", "probabilidade")
    return append_table(
        scored_df.withColumn("faixa_de_risco", risk_band("probabilidade")), folder
    )


def stream_risk_scoring(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Score the stored base table as a stream using the saved logistic regression model.

    The model, checkpoint and scores are tied to one version of the base table. A restart resumes with the same
    model, while a rebuilt table gets a new checkpoint and output, so no municipality is scored twice.
    """
    workspace = Workspace.open(spark, source_dir)
    base_table = stored_base_table(workspace)
    stream_df = read_table_stream(
        spark, base_table.path, base_table.schema, files_per_batch
    )
    return score_stream(
        whole_table_model(workspace),
        stream_df,
        workspace.path(f"streams/risk_scores/{base_table.version}"),
    )
