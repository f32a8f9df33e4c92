"""Spark utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.sql_text import quoted
from cardsieve.llm.arrays import runs
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.session import changed_setting, use_all_cores
from cardsieve.sources.scratch import scratch_folder, scratch_scope
from cardsieve.sources.tables import write_table

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Target amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a single-file table across all cores, since it may have only one row group."""
    return use_all_cores(df) if len(df.inputFiles()) == 1 else df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the greatest text for each id.

    The check for duplicates shuffles only the ids.
    """
    valid_docs = docs.where("doc_id IS NOT NULL")
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose ``doc_id`` is in a materialized table, or drop them with ``left_anti``."""
    join_keys = broadcast_if_small(ids.select("doc_id"), ids.count())
    return docs.join(join_keys, "doc_id", how).select(*map(quoted, docs.columns))


def split_batch(
    batch: pa.RecordBatch, sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks holding about ``CHUNK_BYTES`` of the ``sized_by`` column each."""
    sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
    for start, size in zip(*runs(np.cumsum(sizes + 1) // CHUNK_BYTES)):
        yield batch.slice(start, size)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, producing any number of rows with schema ``ddl``."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, sized_by):
                yield pa.RecordBatch.from_pydict(func(chunk), schema)

    return df.mapInArrow(process_partition, ddl)


def apply_text_udf(
    func: Callable[..., Columns], ddl: str, text: str | Column, *extra_cols: str
) -> Column:
    """Apply ``func`` in chunks as an Arrow UDF, returning a struct with schema ``ddl`` per text.

    ``func`` receives the chunk's texts, followed by the matching slice of each extra column.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = split_batch(pa.record_batch(list(columns), ["text", *extra_cols]))
        results = [
            pa.RecordBatch.from_pydict(func(*chunk.columns), schema) for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return process_batch.asNondeterministic()(sanitize_text(text), *extra_cols)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with changed_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(df, path or scratch_folder(spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Delete the block's scratch tables on exit, except the one stored at the yielded path."""
    result_path = scratch_folder(spark)
    with scratch_scope():
        yield result_path
