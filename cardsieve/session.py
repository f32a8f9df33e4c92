"""Spark session setup and parallelism helpers for steps too small to saturate the cluster."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings are optional. They only reduce overhead in jobs that run many short steps.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming queries reuse the parent session's generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "cardsieve") -> SparkSession:
    """Get or create the Spark session. No job depends on the session's time zone."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (default parallelism)."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the target task count for a large stage, allowing for a cluster still scaling up."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def use_all_cores(scan: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan of few files across all cores before expensive per-row processing.

    Batch inputs with more partitions than cores are returned unchanged to avoid shuffling large
    tables. Smaller inputs may consist of a single row group, which only one task can read.
    Streams are always repartitioned: their partition count is not known in advance, and messages
    that share a key all land in one topic partition. Partitioning on the ``by`` columns avoids
    another shuffle when grouping by them later.
    """
    num_cores = core_count(scan.sparkSession)
    if scan.isStreaming or scan.rdd.getNumPartitions() <= num_cores:
        return scan.repartition(num_cores, *by)
    return scan


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 6,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
