"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources.files import FileSystem
from cardsieve.sources.tables import write_table

_MAX_INLINE_ROWS = 10_000
_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_get_checkpoint_dir(spark)}/cardsieve/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new directory path, cleaned up by the enclosing :func:`scratch_scope`, if any."""
    scope = _active_scope.get()
    if scope is None:
        return new_folder(spark, "scratch")
    prefix = f"{_get_checkpoint_dir(spark)}/cardsieve/scratch"
    return scope.enter_context(FileSystem(spark, prefix).temporary_folder(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, fixes the row order within partitions, and gives Spark accurate
    size statistics.
    """
    return write_table(rows, scratch_folder(rows.sparkSession))


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate that usually has few rows.

    Small results are collected and inlined in the query plan. Larger ones fall back to
    :func:`materialize`.
    """
    arrow_table = summary.limit(_MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > _MAX_INLINE_ROWS:
        return materialize(summary)
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple sinks and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
