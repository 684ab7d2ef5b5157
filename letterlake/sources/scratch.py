"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from letterlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out. It then works in Spark's own folder for the application,
    which Spark clears when the session stops.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and context.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            context.setCheckpointDir(
                configured_dir or f"{SparkFiles.getRootDirectory()}/checkpoints"
            )
        return context.getCheckpointDir()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared temporary directory and delete it on exit. DataFrames that read it must not outlive the block."""
    temp_dir = f"{get_scratch_dir(spark)}/temporary-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitions."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
