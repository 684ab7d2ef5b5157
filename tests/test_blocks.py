"""Tests for partitioning and block serialization of rows that are scanned repeatedly."""

import numpy as np
import pytest

from letterlake.learning import arrays


def test_large_input_partition_count_is_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        arrays.repartition_evenly(
            spark.range(9), "id", cores * arrays.MAX_TASK_ROWS + 1
        ).rdd.getNumPartitions()
        == 2 * cores
    )


def test_scan_limits_blocks_per_arrow_batch(spark, monkeypatch):
    session = spark.newSession()
    blocks = arrays.serialize_blocks(
        session.range(0, 200_000, 1, 1).selectExpr(
            "array_repeat(double(id), 15) AS features"
        )
    )
    monkeypatch.setattr(arrays, "unpacked", iter)
    (totals,) = arrays.sum_over_blocks(
        blocks, lambda batch: [np.array([len(batch), len(batch) > 5], float)]
    )
    assert totals.tolist() == [20, 0]
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
