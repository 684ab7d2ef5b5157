"""Helpers for configuring a SparkSession and running independent Spark actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Iterative fits rerun the same query plans. These three settings let Spark compile generated code once
    # and avoid remote class lookups.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode runs many short tasks in one JVM: GC throughput matters more than pause times, and large pages waste memory.
LOCAL_MODE_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "8m",
}
MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")

_setting_ref_counts_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_MODE_SETTINGS if master and master.split("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("letterlake").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a Spark config value for the duration of a `with` block, unless the session already sets it explicitly.

    Config is session-wide, so the setting is reference counted and only unset when the last concurrent block exits.
    """
    with _setting_ref_counts_lock:
        if (
            is_managed := (spark, name) in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions in a thread pool, so small jobs can use the task slots that large jobs leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
