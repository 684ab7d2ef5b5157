import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from letterlake.llm.batches import BATCH_BYTES_CONFIG_KEY, SLICE_BYTES, sliced_udf


def test_limits_worker_batches_to_slice_size(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    texts_df = spark.range(0, 2_000, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    buffer_size_udf = sliced_udf(
        lambda values: pa.array(np.full(len(values), values.get_total_buffer_size())),
        "bigint",
        spark,
    )
    row_count, max_buffer_bytes = (
        texts_df.select(buffer_size_udf("text").alias("held"))
        .agg(F.count("held"), F.max("held"))
        .first()
    )
    assert row_count == 2_000
    assert max_buffer_bytes < 1.1 * SLICE_BYTES


def test_preserves_configured_batch_size(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, 1_000)
    sliced_udf(lambda values: values, "string")
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"
