"""Corpus-wide feature counts in a fixed number of hash buckets (feature hashing)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.corpus import split_batch, sanitize_text

BUCKETS = 2**16


def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (BUCKETS - 1)


def count_by_bucket(
    docs: DataFrame, featurize: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Count feature hashes per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in split_batch(batch):
                counts += np.bincount(
                    hash_to_bucket(featurize(chunk["text"])), minlength=BUCKETS
                )
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": non_empty, "n": counts[non_empty]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    merged_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(BUCKETS, np.int64)
    totals[merged_counts["bucket"].to_numpy()] = merged_counts["n"].to_numpy()
    return totals
