"""Store a corpus as grammar-compressed token ids, sorted by ``doc_id`` with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard: its document
ids and lengths, and the arrays of its Re-Pair :class:`Grammar` as little-endian integers.
``index`` records each shard's document id range and global token offset.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsieve.llm.arrays import segment_offsets, runs, to_binary
from cardsieve.llm.corpus import (
    Columns,
    arrow_schema,
    split_batch,
    deduplicate_by_id,
    store,
    select_texts,
)
from cardsieve.llm.grammar import Grammar, compress
from cardsieve.llm.tokens import TokenEncoder
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.ordering import with_running_totals
from cardsieve.sources.files import literal_path

_SHARD_SCHEMA = """
    first_doc_id bigint, last_doc_id bigint, n_tokens bigint, doc_ids binary, doc_tokens binary,
    id_count int, symbol_bytes int, `left` binary, `right` binary, lengths binary, symbols binary,
    seek_points binary
"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

EncodedChunk = tuple[np.ndarray, np.ndarray, np.ndarray]


class TokenStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        encoder: TokenEncoder,
        shard_tokens: int = 2**20,
        max_rules: int = 15_000,
        min_count: int = 5,
    ) -> None:
        """Encode and compress all documents into a new store.

        A shard is closed after the document that brings it to ``shard_tokens`` tokens, so documents
        never span shards. Each shard has at most ``max_rules`` rules, each for a pair that occurs
        at least ``min_count`` times. A null or empty text is encoded as just the end token.
        Documents are deduplicated with :func:`deduplicate_by_id`. The index is written last, so
        a store without one is incomplete.
        """
        schema = arrow_schema(_SHARD_SCHEMA)

        def compress_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded_chunks = (
                (chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"]))
                for batch in batches
                for chunk in split_batch(batch)
            )
            for doc_ids, token_ids, doc_lengths in _group_into_shards(
                encoded_chunks, shard_tokens
            ):
                grammar = compress(token_ids, encoder.id_count, max_rules, min_count)
                yield pa.RecordBatch.from_pylist(
                    [_to_row(doc_ids, doc_lengths, grammar)], schema
                )

        sorted_docs = select_texts(deduplicate_by_id(docs)).orderBy("doc_id")
        shards = store(
            sorted_docs.mapInArrow(compress_shards, _SHARD_SCHEMA),
            f"{self.path}/shards",
        )
        shard_sizes = shards.select("first_doc_id", "last_doc_id", "n_tokens")
        index = with_running_totals(
            shard_sizes, [], ["first_doc_id"], ["n_tokens"]
        ).selectExpr(*shard_sizes.columns, "n_tokens_upto - n_tokens AS start")
        store(index, f"{self.path}/index")

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return each document's ``start`` (global token offset), ``n_tokens`` and 32-bit ``ids``.

        Pass a short list of ``doc_ids`` to skip unrelated shards and decode only those documents.
        """
        shards = self.table("shards")
        index = self.table("index")
        if doc_ids is not None:
            first_id = col("first_doc_id")
            last_id = col("last_doc_id")
            predicates = [lit(doc_id).between(first_id, last_id) for doc_id in doc_ids]
            shards = shards.filter(reduce(or_, predicates, lit(False)))
        offsets = broadcast_if_small(
            index.select("first_doc_id", "start"), index.count()
        )
        schema = arrow_schema(_DOCUMENT_SCHEMA)

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    for documents in _decode_documents(shard.as_py(), doc_ids):
                        yield pa.RecordBatch.from_pydict(documents, schema)

        return shards.join(offsets, "first_doc_id").mapInArrow(
            decode_shards, _DOCUMENT_SCHEMA
        )

    def table(self, name: str) -> DataFrame:
        """Read the raw ``shards`` or ``index`` table."""
        return self.spark.read.parquet(literal_path(f"{self.path}/{name}"))


def _group_into_shards(
    chunks: Iterator[EncodedChunk], shard_tokens: int
) -> Iterator[EncodedChunk]:
    """Regroup chunks of (doc ids, token ids, tokens per document) into shards."""
    buffer, remaining = [], shard_tokens
    for doc_ids, token_ids, doc_lengths in chunks:
        while len(token_ids) >= remaining:
            offsets = segment_offsets(doc_lengths)
            end = np.searchsorted(offsets, remaining)
            buffer.append((doc_ids[:end], token_ids[: offsets[end]], doc_lengths[:end]))
            yield tuple(map(np.concatenate, zip(*buffer)))
            doc_ids = doc_ids[end:]
            token_ids = token_ids[offsets[end] :]
            doc_lengths = doc_lengths[end:]
            buffer, remaining = [], shard_tokens
        buffer.append((doc_ids, token_ids, doc_lengths))
        remaining -= len(token_ids)
    if remaining < shard_tokens:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _to_row(doc_ids: np.ndarray, doc_lengths: np.ndarray, grammar: Grammar) -> dict:
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": doc_lengths.sum(),
        "doc_ids": doc_ids.astype("<i8").tobytes(),
        "doc_tokens": doc_lengths.astype("<i8").tobytes(),
        "id_count": grammar.id_count,
        "symbol_bytes": grammar.symbols.itemsize,
        "left": grammar.left.tobytes(),
        "right": grammar.right.tobytes(),
        "lengths": grammar.lengths.astype("<i4").tobytes(),
        "symbols": grammar.symbols.tobytes(),
        "seek_points": grammar.seek_points.astype("<i8").tobytes(),
    }


def _decode_documents(
    shard: dict, requested_ids: Sequence[int] | None
) -> Iterator[Columns]:
    """Decode each contiguous run of requested documents in a shard."""
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    grammar = Grammar(
        id_count=shard["id_count"],
        left=np.frombuffer(shard["left"], symbol_dtype),
        right=np.frombuffer(shard["right"], symbol_dtype),
        lengths=np.frombuffer(shard["lengths"], "<i4"),
        symbols=np.frombuffer(shard["symbols"], symbol_dtype),
        seek_points=np.frombuffer(shard["seek_points"], "<i8"),
    )
    doc_ids = np.frombuffer(shard["doc_ids"], "<i8")
    doc_lengths = np.frombuffer(shard["doc_tokens"], "<i8")
    offsets = segment_offsets(doc_lengths)
    is_requested = (
        np.full(len(doc_ids), True)
        if requested_ids is None
        else np.isin(doc_ids, requested_ids)
    )
    for run_start, run_length in zip(*runs(is_requested)):
        if is_requested[run_start]:
            run = slice(run_start, run_start + run_length)
            token_ids = grammar.decode(offsets[run.start], offsets[run.stop])
            yield {
                "doc_id": doc_ids[run],
                "start": shard["start"] + offsets[run],
                "n_tokens": doc_lengths[run],
                "ids": to_binary(token_ids, doc_lengths[run]),
            }
