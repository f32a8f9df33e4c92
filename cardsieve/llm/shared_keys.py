"""A cheap prefilter for hashed keys that occur in more than one document.

Most windows or signatures in a corpus are unique, and shuffling one row for each would move many
times the corpus size. Instead, a key's high bits select a bucket and only its low 32 bits (its tag)
are shuffled, in packed arrays. There are no false negatives, and the false positive rate is about
1 in 4,000.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten, octet_length

from cardsieve.llm.arrays import (
    from_binary,
    from_lists,
    hash_isin,
    mix64,
    segment_ids,
    runs,
    to_binary,
    to_lists,
)
from cardsieve.llm.corpus import Columns, map_chunks, store
from cardsieve.session import core_count, task_count

_BUCKET_KEYS = 2**20
_TEXT_BYTES_PER_KEY = 6
# At this fan-out, a chunk still yields a few dozen keys per shuffle block.
_FAN_OUT = 4096
_MAX_PASSES = 2**14
_SHUFFLE_BLOCK_SCHEMA = "bucket int, tags binary, doc_ids binary"
_PACKED_TYPES = {"tags": np.uint32, "doc_ids": np.int64, "turns": np.uint16}

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Batches = Iterator[pa.RecordBatch]


def find_shared_tags(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    bucket_keys: int = _BUCKET_KEYS,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return ``doc_id`` and ``tags`` for the documents that may share a key.

    ``extract_keys`` returns the keys for an array of texts, about one per word, and each key's row
    index. A bucket holds about ``bucket_keys`` keys and gets its own task. Beyond ``fan_out`` tasks,
    or enough to saturate the cluster, each task sorts several buckets on disk and processes one
    per pass.

    The tags are materialized before grouping, so a join on ``doc_id`` reuses that shuffle. Use the
    result as the left side, so the aggregation frees its memory before the right side is sorted.
    """
    spark = texts.sparkSession
    (text_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    num_buckets = max(
        (text_bytes or 0) // (_TEXT_BYTES_PER_KEY * bucket_keys), 2 * core_count(spark)
    )
    num_tasks = min(
        num_buckets, max(fan_out, 2 * task_count(spark), num_buckets // _MAX_PASSES)
    )

    def split_by_bucket(batches: Batches) -> Batches:
        for task_id, blocks in _group_by_bucket(batches):
            for tags, doc_ids, pass_ids in _unpack_chunks(
                blocks, bucket_keys, list(_PACKED_TYPES)
            ):
                bucket_ids = pass_ids.astype(np.int64) * num_tasks + task_id
                yield pa.record_batch(
                    _pack_shuffle_blocks(bucket_ids, tags=tags, doc_ids=doc_ids)
                )

    def emit_shared_tags(batches: Batches) -> Batches:
        for bucket_id, blocks in _group_by_bucket(batches):
            chunks = _unpack_chunks(blocks, bucket_keys)
            is_passthrough = bucket_id >= num_buckets
            for tags, doc_ids in (
                chunks if is_passthrough else _find_shared_entries(chunks)
            ):
                bucket_ids = _hash_to_bucket(mix64(doc_ids), num_tasks)
                yield pa.record_batch(
                    _pack_shuffle_blocks(bucket_ids, tags=tags, doc_ids=doc_ids)
                )

    def group_tags_by_doc(batches: Batches) -> Batches:
        for tags, doc_ids in _unpack_chunks(batches, bucket_keys):
            order = np.argsort(doc_ids)
            starts, sizes = runs(doc_ids[order])
            tag_lists = to_lists(tags[order].view(np.int32), sizes)
            yield pa.record_batch({"doc_id": doc_ids[order[starts]], "tags": tag_lists})

    # Buckets are evenly sized, so partition by id: hashing would put several into one task.
    partitioned = partition_keys(
        texts, extract_keys, num_buckets, num_tasks
    ).repartitionById(num_tasks, "bucket")
    bucketed = (
        partitioned.mapInArrow(split_by_bucket, _SHUFFLE_BLOCK_SCHEMA)
        if num_tasks < num_buckets
        else partitioned
    )
    shared_blocks = bucketed.sortWithinPartitions("bucket").mapInArrow(
        emit_shared_tags, _SHUFFLE_BLOCK_SCHEMA
    )
    partitioned_by_doc = shared_blocks.repartitionById(num_tasks, "bucket")
    doc_tags = partitioned_by_doc.mapInArrow(
        group_tags_by_doc, "doc_id bigint, tags array<int>"
    )
    return (
        store(doc_tags)
        .groupBy("doc_id")
        .agg(flatten(collect_list("tags")).alias("tags"))
    )


def partition_keys(
    texts: DataFrame, extract_keys: KeyExtractor, num_buckets: int, num_tasks: int
) -> DataFrame:
    """Extract the texts' keys and pack them into shuffle blocks by bucket.

    With fewer tasks than buckets, a block is addressed to a task's first bucket, and its ``turns``
    column holds the pass in which that task processes each key.

    The routing of a shared key depends on which texts are in the same chunk. Texts are sorted by
    id, so a retried task sends each bucket exactly the same data as its first attempt.
    """

    def partition_chunk(chunk: pa.RecordBatch) -> Columns:
        keys, rows = extract_keys(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        shared_idx, distinct_idx = _find_shared_and_distinct(keys, doc_ids)
        # Keys shared within the chunk need no further check, so a hot key goes to its bucket once.
        # Their entries go to extra passthrough buckets, which only forward them.
        passthrough_ids = np.full(
            len(shared_idx), num_buckets + chunk["doc_id"][0].as_py() % num_buckets
        )
        entry_idx = np.append(distinct_idx, shared_idx)
        bucket_ids = np.append(
            _hash_to_bucket(keys[distinct_idx], num_buckets), passthrough_ids
        )
        columns = {
            "tags": keys[entry_idx].astype(np.uint32),
            "doc_ids": doc_ids[entry_idx],
        }
        if num_tasks < num_buckets:
            return _pack_shuffle_blocks(
                bucket_ids % num_tasks,
                **columns,
                turns=(bucket_ids // num_tasks).astype(np.uint16),
            )
        return _pack_shuffle_blocks(bucket_ids, **columns)

    ddl = (
        f"{_SHUFFLE_BLOCK_SCHEMA}, turns binary"
        if num_tasks < num_buckets
        else _SHUFFLE_BLOCK_SCHEMA
    )
    return map_chunks(texts.sortWithinPartitions("doc_id"), partition_chunk, ddl)


def has_tag(keys: np.ndarray, rows: np.ndarray, tag_lists: pa.Array) -> np.ndarray:
    """Return a mask of the keys that passed the prefilter, given each row's ``tags``."""
    tags, sizes = from_lists(tag_lists)

    def hash_pair(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64(high << 32 | low.astype(np.uint32))

    return hash_isin(hash_pair(keys, rows), hash_pair(tags, segment_ids(sizes)))


def _find_shared_and_distinct(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys shared across documents, and one index per distinct key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    sorted_ids = doc_ids[order]
    starts, sizes = runs(sorted_keys)
    cross_doc_matches = np.flatnonzero(
        (sorted_keys[1:] == sorted_keys[:-1]) & (sorted_ids[1:] != sorted_ids[:-1])
    )
    is_shared = np.zeros(len(starts), bool)
    is_shared[np.searchsorted(starts, cross_doc_matches, "right") - 1] = True
    return np.sort(order[np.repeat(is_shared, sizes)]), np.sort(order[starts])


def _find_shared_entries(
    chunks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a bucket's entries with shared tags, keeping only one entry per tag between chunks."""
    tags = np.empty(0, np.uint32)
    doc_ids = np.empty(0, np.int64)
    for new_tags, new_ids in chunks:
        tags = np.append(tags, new_tags)
        doc_ids = np.append(doc_ids, new_ids)
        shared_idx, distinct_idx = _find_shared_and_distinct(tags, doc_ids)
        yield tags[shared_idx], doc_ids[shared_idx]
        tags = tags[distinct_idx]
        doc_ids = doc_ids[distinct_idx]


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group shuffle blocks by bucket. Each bucket's blocks must be contiguous in the input."""
    parts = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*runs(batch["bucket"].to_numpy()))
    )
    return groupby(parts, lambda part: part["bucket"][0].as_py())


def _unpack_chunks(
    batches: Batches, size: int, column_names: Sequence[str] = ("tags", "doc_ids")
) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack the given shuffle block columns in chunks of about ``2 * size`` entries."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(
            [from_binary(batch[name], _PACKED_TYPES[name])[0] for name in column_names]
        )
        if (count := count + len(buffer[-1][0])) >= 2 * size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _pack_shuffle_blocks(bucket_ids: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack the entries into one row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = runs(bucket_ids[order])
    packed = {name: to_binary(values[order], sizes) for name, values in columns.items()}
    return {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
