"""Detect exact and edited copies of benchmark items in a corpus by seed-and-extend alignment.

A seed is the shortest n-gram starting at a given word that is too rare to recur by chance, based
on corpus unigram frequencies. Counting the n-gram itself would hide exactly those items that
were copied most often. Documents are joined to items on seeds, and Smith-Waterman alignment then
scores the passage around each cluster of seeds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.alignment import MATCH, align
from cardsieve.llm.arrays import segment_offsets, segment_ids
from cardsieve.llm.bucket_counts import count_by_bucket, hash_to_bucket
from cardsieve.llm.corpus import (
    Columns,
    map_chunks,
    spread,
    store,
    select_texts,
    sanitize_text,
    filter_by_ids,
    workspace,
)
from cardsieve.llm.words import Words
from cardsieve.operators.joins import lookup_join
from cardsieve.session import task_count

_MAX_FILTER_BITS = 2**28
_ITEMS_PER_BLOCK = 64
_ALIGNMENT_SCHEMA = """
    doc_id bigint, item_id bigint, item_words bigint, score bigint, start bigint, stop bigint
"""


def _tokenize(texts: pa.Array) -> Words:
    return Words.folded(texts, digits=True)


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark leaks by comparing words, ignoring case and punctuation.

    A seed has at least ``seed_words`` words and ``seed_bits`` bits of surprisal. It matches every
    item that contains it, with no frequency cap. An n-gram of ``never_words`` words, or a whole
    shorter item, with too little surprisal to contain a seed is used as a fallback seed, so every
    verbatim leak has a seed.

    An alignment is a leak if it scores at least ``min_similarity`` times a verbatim copy, or as
    much as ``always_words`` verbatim words. Items of up to ``never_words`` words must be verbatim.
    """

    min_similarity: float = 0.5
    always_words: int = 13
    never_words: int = 8
    seed_words: int = 3
    seed_bits: int = 30

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a materialized table with one row per contaminated ``(doc_id, item_id)`` pair.

        Each row has the best alignment's ``score``, its ``similarity`` from 0 to 1, and its word
        span ``[start, stop)``. Items with duplicate texts are reported under their smallest
        ``item_id``. An item that is null or has no words matches nothing.
        All rows with a duplicate ``doc_id`` are searched; rows with a null one are skipped.
        """
        spark = docs.sparkSession
        texts = spread(select_texts(docs).filter("doc_id IS NOT NULL"))
        counts = count_by_bucket(texts, lambda chunk: _tokenize(chunk).hashes) + 1
        surprisal = np.ceil(np.log2(counts.sum() / counts)).astype(np.int8)
        with workspace(spark) as result_path:
            items = store(
                benchmark.groupBy(sanitize_text().alias("text"))
                .agg(*aliased_columns(item_id="bigint(min(item_id))"))
                .withColumn("item", xxhash64("text"))
            )
            candidates = self._candidates(texts, items, surprisal)
            # A document may match many items, so partition them in blocks to avoid skew.
            item_index_sql = "row_number() OVER (PARTITION BY doc_id ORDER BY item) - 1"
            candidate_blocks = (
                candidates.selectExpr(
                    "*", f"({item_index_sql}) DIV {_ITEMS_PER_BLOCK} AS block"
                )
                .join(items, "item")
                .groupBy("doc_id", "block")
                .agg(
                    *aliased_columns(items="collect_list(struct(item_id, text, hits))")
                )
            )
            candidate_docs = filter_by_ids(texts, candidates).join(
                candidate_blocks, "doc_id"
            )
            best_alignments = (
                self._aligned(
                    candidate_docs.repartition(task_count(spark), "doc_id", "block")
                )
                .groupBy("doc_id", "item_id")
                .agg(
                    *aliased_columns(best="max(struct(score, similarity, start, stop))")
                )
            )
            return store(
                best_alignments.select("doc_id", "item_id", "best.*"), result_path
            )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows whose ``doc_id`` has a leak, preserving all columns."""
        return filter_by_ids(docs, self.leaks(docs, benchmark), "left_anti")

    def _candidates(
        self, texts: DataFrame, items: DataFrame, surprisal: np.ndarray
    ) -> DataFrame:
        """Find ``(doc_id, item)`` pairs sharing seeds, with the seeds' word offsets in ``hits``."""
        item_seeds = store(self._seeds(items, "item", surprisal).drop("at").distinct())
        # Group seeds that occur in the same items, keyed by the XOR of the item hashes. A passage
        # shared by many items then joins to each item once instead of once per seed.
        seeds = store(
            item_seeds.groupBy("seed").agg(*aliased_columns(holders="bit_xor(item)"))
        )
        representative_seeds = seeds.groupBy("holders").agg(
            *aliased_columns(seed="min(seed)")
        )
        group_items = store(
            item_seeds.join(representative_seeds, "seed").select("holders", "item")
        )

        seed_count = seeds.count()
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            _build_seed_bloom_filter(seeds, seed_count)
        )
        widths = [
            row.plain
            for row in item_seeds.select("plain")
            .filter("plain > 0")
            .distinct()
            .collect()
        ]
        doc_seeds = store(
            self._seeds(texts, "doc_id", surprisal, bloom_filter, widths).drop("plain")
        )
        hits_by_group = store(
            lookup_join(doc_seeds, seeds, "seed", "doc_id", seed_count)
            .groupBy("doc_id", "holders")
            .agg(*aliased_columns(hits="collect_set(at)"))
        )
        return store(
            lookup_join(
                hits_by_group, group_items, "holders", "doc_id", group_items.count()
            )
            .groupBy("doc_id", "item")
            .agg(*aliased_columns(hits="sort_array(flatten(collect_list(hits)))"))
        )

    def _seeds(
        self,
        texts: DataFrame,
        key: str,
        surprisal: np.ndarray,
        bloom_filter: Broadcast | None = None,
        fallback_widths: Sequence[int] | None = None,
    ) -> DataFrame:
        """Extract each ``seed`` and its word offset ``at``, applying ``bloom_filter`` if given.

        ``plain`` is the width of a fallback seed, or 0 for a regular one. Fallback seeds use each
        of ``fallback_widths``, or by default the text's word count capped at ``never_words``.
        """
        min_bits = self.seed_bits
        min_words = self.seed_words
        max_fallback_width = self.never_words

        def extract_seeds(chunk: pa.RecordBatch) -> Columns:
            words = _tokenize(chunk["text"])
            starts = np.arange(len(words.rows))
            text_ends = words.offsets[1:][words.rows]
            prefix_bits = segment_offsets(surprisal[hash_to_bucket(words.hashes)])
            stops = np.maximum(
                np.searchsorted(prefix_bits, prefix_bits[:-1] + min_bits),
                starts + min_words,
            )
            # A sum of hashes is order-independent, so a seed matches even if its words are swapped.
            prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes))
            widths = fallback_widths
            if widths is None:
                widths = [
                    np.maximum(np.minimum(words.counts, max_fallback_width), 1)[
                        words.rows
                    ]
                ]
            results = []
            for ends in [stops, *(starts + width for width in widths)]:
                positions = np.flatnonzero((ends <= text_ends) & (ends <= stops))
                seeds = (prefix_sums[ends[positions]] - prefix_sums[positions]).view(
                    np.int64
                )
                if bloom_filter is not None:
                    slots = bloom_filter.value[
                        (seeds >> 6) & (len(bloom_filter.value) - 1)
                    ]
                    in_filter = slots >> (seeds & 63) & 1 == 1
                    positions = positions[in_filter]
                    seeds = seeds[in_filter]
                fallback_width = np.where(
                    ends[positions] < stops[positions], ends[positions] - positions, 0
                )
                results.append((positions, seeds, fallback_width))
            positions, seeds, fallback_width = map(np.concatenate, zip(*results))
            rows = words.rows[positions]
            offsets = positions - words.offsets[rows]
            return {
                key: chunk[key].take(rows),
                "seed": seeds,
                "at": offsets,
                "plain": fallback_width,
            }

        ddl = f"{key} bigint, seed bigint, at int, plain int"
        return map_chunks(texts.select(key, "text"), extract_seeds, ddl)

    def _aligned(self, candidate_docs: DataFrame) -> DataFrame:
        def align_items(chunk: pa.RecordBatch) -> Columns:
            items = chunk["items"].flatten()
            rows = segment_ids(chunk["items"].value_lengths())
            documents = _to_hash_sequences(chunk["text"])
            queries = _to_hash_sequences(items.field("text"))
            best_alignments = [
                _find_best_passage(query, documents[row], hits.values.to_numpy())
                for row, query, hits in zip(rows, queries, items.field("hits"))
            ]
            return {
                "doc_id": chunk["doc_id"].take(rows),
                "item_id": items.field("item_id"),
                "item_words": [len(query) for query in queries],
                **dict(zip(["score", "start", "stop"], np.transpose(best_alignments))),
            }

        threshold_sql = (
            f"least({self.min_similarity} * item_words, {self.always_words})"
        )
        return (
            map_chunks(candidate_docs, align_items, _ALIGNMENT_SCHEMA)
            .filter(
                f"score >= {MATCH} * greatest({threshold_sql}, least(item_words, {self.never_words}))"
            )
            .selectExpr("*", f"score / ({MATCH} * item_words) AS similarity")
        )


def _to_hash_sequences(texts: pa.Array) -> list[np.ndarray]:
    words = _tokenize(texts)
    return np.split(words.hashes, words.offsets[1:-1])


def _find_best_passage(
    query: np.ndarray, document: np.ndarray, hits: np.ndarray
) -> tuple[int, ...]:
    """Return the best ``(score, start, stop)`` within two query lengths of any cluster of hits."""
    margin, best = 2 * len(query), (0, 0, 0)
    for cluster in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * margin) + 1):
        offset = max(int(cluster[0]) - margin, 0)
        score, start, stop = align(query, document[offset : cluster[-1] + margin])
        if score > best[0]:
            best = score, offset + start, offset + stop
    return best


def _build_seed_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a size-capped Bloom filter that prunes nearly all non-seed n-grams before the join."""
    size = min(1024 << seed_count.bit_length(), _MAX_FILTER_BITS) // 64
    set_bits = (
        seeds.groupBy(expr(f"shiftright(seed, 6) & {size - 1}").alias("at"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    return bitset
