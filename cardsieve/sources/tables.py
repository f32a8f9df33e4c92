"""Parquet tables: input tables in a data directory, and output tables managed by jobs.

A job's table is a directory with one numbered subdirectory (a commit) per write. A commit becomes
visible once Spark writes its ``_SUCCESS`` marker, and is never overwritten. Writes are idempotent
by label, so replaying a batch is safe. Each table supports a single writer.
"""

import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cardsieve.functions.sql_text import identifier_list, aliased_columns, quoted
from cardsieve.schema import to_ddl
from cardsieve.session import core_count
from cardsieve.sources.files import FileSystem, literal_path

_SNAPSHOT = "snapshot"
_BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it. The path must not exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader that limits the size of each micro-batch."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes or _BATCH_BYTES_PER_CORE * core_count(spark),
        # By default Spark ignores files more than a week older than the newest one.
        maxFileAge="36500d",
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all files that arrive under a directory."""
    reader = file_stream(spark, batch_bytes).schema(to_ddl(types))
    # The file source only accepts a single file if its path is a glob pattern.
    parent, slash, name = literal_path(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few driver-side records. Missing fields are null."""
    schema = StructType.fromDDL(to_ddl(types))
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


class AppendTable:
    """An append-only table, read as the union of its commits and optionally partitioned.

    Set ``sorted_by`` to the lookup column to sort each file by it and enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        partition_col: str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.types = dict(types)
        self._files = FileSystem(spark, path)
        self._pattern = f"{literal_path(path)}/commit={'[0-9]' * 10}-"
        self._partition_by = [partition_col] if partition_col else []
        self._sorted_by = sorted_by

    def holds(self, label: str) -> bool:
        """Return whether a completed commit with this label exists."""
        return bool(self.commits_under(label))

    def commits_under(self, label_pattern: str) -> list[str]:
        """Return the paths of completed commits whose label matches a glob, oldest first."""
        markers = self._files.paths(f"{self._pattern}{label_pattern}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def commits(self) -> list[str]:
        """Return completed commit paths, oldest first, starting at the latest snapshot if any."""
        paths = self.commits_under("*")
        snapshot_indices = [
            i for i, path in enumerate(paths) if path.endswith(f".{_SNAPSHOT}")
        ]
        return paths[max(snapshot_indices, default=0) :]

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Append the rows as one commit, unless this label is already committed."""
        if label and self.holds(label):
            return
        last_path = self._files.last_path(f"{self._pattern}*")
        version = (
            int(last_path.rpartition("/commit=")[2].partition("-")[0]) + 1
            if last_path
            else 0
        )
        typed_df = df.selectExpr(
            *[
                f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
                for name, data_type in self.types.items()
            ]
        )
        if self._sorted_by:
            typed_df = typed_df.sortWithinPartitions(self._sorted_by)
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        commit_path = f"{self.path}/commit={version:010d}-{label or uuid.uuid4().hex}"
        writer.partitionBy(*self._partition_by).parquet(commit_path)

    def read(self) -> DataFrame:
        return self._scan(self.commits()).drop("commit")

    def written_under(self, label: str) -> DataFrame:
        """Return the rows committed with this label."""
        return self._scan(self.commits_under(label)).drop("commit")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        types = {**self.types, "commit": "string"}
        if not paths:
            return create_small_dataframe(self.spark, [], types)
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).selectExpr(*map(quoted, types))


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts rows by key.

    Write cost is proportional to the number of changed rows. Keys must be unique within a write.
    Compaction runs only once the deltas reach half the size of the base commit, which keeps its
    cost proportional to the data written.
    """

    commits_per_size_check = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        key: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, types, sorted_by=sorted_by)
        self.key = list(key)

    def write(self, df: DataFrame, label: str | None = None) -> None:
        is_replay = label and self.holds(label)
        if not is_replay and self._is_worth_compacting():
            self.compact()
        super().write(df, label)

    def load(self, df: DataFrame, label: str) -> None:
        """Bulk load rows, sorting them globally if ``sorted_by`` is set."""
        super().write(df.orderBy(self._sorted_by) if self._sorted_by else df, label)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot that supersedes all earlier commits."""
        self.load(self.read(), f"{uuid.uuid4().hex}.{_SNAPSHOT}")

    def _is_worth_compacting(self) -> bool:
        commits = self.commits()
        if not commits or len(commits) % self.commits_per_size_check:
            return False
        base_size, *delta_sizes = map(self._files.size, commits)
        return 2 * sum(delta_sizes) >= base_size

    def history(self) -> DataFrame:
        """Return all row versions in the active commits. Filter by key before :meth:`newest`."""
        return self._scan(self.commits())

    def newest(self, history: DataFrame) -> DataFrame:
        """Return the latest version of each key in ``history``."""
        if len(self.commits()) <= 1:
            return history.drop("commit")
        columns = [name for name in history.columns if name != "commit"]
        latest = aliased_columns(
            latest=f"max_by(struct({identifier_list(columns)}), commit)"
        )
        return history.groupBy(*self.key).agg(*latest).select("latest.*")

    def read(self) -> DataFrame:
        return self.newest(self.history())


class PartitionedTable(AppendTable):
    """A table partitioned by one column, with dynamic partition overwrite semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        partition_col: str,
    ) -> None:
        super().__init__(spark, path, types, partition_col)

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Rebalance before writing to avoid small files. Spark splits oversized partitions."""
        super().write(df.hint("rebalance", *self._partition_by), label)

    def read(self) -> DataFrame:
        completed_commits = set(self.commits())
        latest_paths = {}
        for partition_path in self._files.paths(f"{self._pattern}*/*=*"):
            commit, _, partition = partition_path.rpartition("/")
            if commit in completed_commits:
                latest_paths[partition] = partition_path
        return self._scan(list(latest_paths.values())).drop("commit")


class StreamTable:
    """An append-only table that downstream jobs consume as a stream.

    A file stream also picks up files from incomplete writes, so each write is staged first and
    then published file by file. A replay publishes only the files that are still staged.
    """

    def __init__(
        self, spark: SparkSession, path: str, types: Mapping[str, str]
    ) -> None:
        self._held = AppendTable(spark, f"{path}/held", types)
        self._released = f"{path}/released"
        self._files = FileSystem(spark, path)

    def write(self, df: DataFrame, label: str | None = None) -> None:
        label = label or uuid.uuid4().hex
        target_dir = f"{self._released}/{label}"
        if not self._files.exists(target_dir):
            self._held.write(df, label)
        for commit in self._held.commits_under(label):
            for part_file in self._files.entries(f"{literal_path(commit)}/part-*"):
                self._files.move(part_file.path, f"{target_dir}/{part_file.name}")

    def read(self) -> DataFrame:
        spark, types = self._held.spark, self._held.types
        if not self._files.exists(self._released):
            return create_small_dataframe(spark, [], types)
        reader = spark.read.schema(to_ddl(types)).option("recursiveFileLookup", True)
        return reader.parquet(literal_path(self._released))

    def stream(self) -> DataFrame:
        return stream_parquet(self._held.spark, self._released, self._held.types)
