"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

1. A suffix can be under a deep node only if its first words recur. A prefilter finds the candidate
   spans (identified by ``stretch``) that such suffixes cover. Identical spans enter the tree once,
   with their range of document ids. A second prefilter pass over the distinct spans drops the
   suffixes that are shared only between copies of the same span.
2. The tree is partitioned by variable-length prefixes: a prefix with too many suffixes is
   extended one word at a time until each group fits in memory.
3. Each group's subtree is built by the task that receives its suffixes. Its deep internal nodes
   give the maximal repeats and the first document containing each. Shallower nodes are not needed,
   so the words leading to a deep node form a single edge, the stem, shuffled as a 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, md5, monotonically_increasing_id, unhex

from cardsieve.functions.sql_text import identifier_list, aliased_columns
from cardsieve.llm import suffix_tree
from cardsieve.llm.arrays import (
    coverage_mask,
    from_lists,
    runs,
    segment_sums,
    to_binary,
)
from cardsieve.llm.corpus import (
    Columns,
    arrow_schema,
    split_batch,
    map_chunks,
    deduplicate_by_id,
    spread,
    store,
    apply_text_udf,
    select_texts,
    workspace,
)
from cardsieve.llm.prefix_plan import PrefixPlan, plan_prefixes
from cardsieve.llm.shared_keys import has_tag, find_shared_tags
from cardsieve.llm.words import Words
from cardsieve.operators.joins import lookup_join

_SMALLEST_GROUP = 1000
_LEAF = """prefix bigint, stretch bigint, first_doc bigint, start int, before bigint, stem bigint,
    rest string"""


@dataclass(frozen=True)
class SubstringDedup:
    """Finds spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a single
    document are ignored. Documents are deduplicated by id with :func:`deduplicate_by_id`.

    Trees are expanded to a depth of ``min_words + lookahead`` words, and each group is limited to
    about ``group_suffixes`` suffixes. Neither tuning setting changes which words are found.
    """

    min_words: int = 13
    lookahead: int = 3
    group_suffixes: int = 200_000

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return each repeated span's ``doc_id``, ``start``, ``stop`` and ``source_doc_id``.

        Offsets are in words, and ``stop`` is exclusive. Spans from different sources may overlap.
        """
        return self._repeats(spread(select_texts(deduplicate_by_id(docs))))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``n_words``, ``n_removed`` and ``text`` without repeated spans.

        Words are removed with their trailing whitespace, and the rest of the text is unchanged. A
        null text has no words and stays null.
        """
        return self._remove(deduplicate_by_id(docs), others=["doc_id"]).drop("others")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans, keeping all columns and dropping rows that lose every word."""
        others = [name for name in docs.columns if name != "text"]
        cleaned = self._remove(deduplicate_by_id(docs), others)
        return cleaned.filter("n_removed = 0 OR n_removed < n_words").select(
            *[
                (col("others")[c] if c in others else col(c)).alias(c)
                for c in docs.columns
            ]
        )

    def _remove(self, docs: DataFrame, others: list[str]) -> DataFrame:
        spans = (
            self._repeats(spread(select_texts(docs)))
            .groupBy("doc_id")
            .agg(
                *aliased_columns(
                    starts="collect_list(start)", stops="collect_list(stop)"
                )
            )
        )
        rows = docs.selectExpr(
            "doc_id", "text", f"struct({identifier_list(others)}) AS others"
        )
        ddl = "n_words bigint, n_removed bigint, text string"
        removal_result = apply_text_udf(_remove_spans, ddl, "text", "starts", "stops")
        return (
            rows.join(spans, "doc_id", "left")
            .select(
                "doc_id",
                "others",
                isnull("text").alias("is_null"),
                removal_result.alias("cut"),
            )
            .selectExpr(
                *["doc_id", "cut.n_words", "cut.n_removed"],
                *["if(is_null, NULL, cut.text) AS text", "others"],
            )
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        with workspace(texts.sparkSession) as result_path:
            occurrences = store(_find_candidate_spans(texts, self.min_words))
            spans = store(
                occurrences.groupBy("digest", "n_words")
                .agg(
                    *aliased_columns(
                        first_doc="min(doc_id)",
                        last_doc="max(doc_id)",
                        text="first(text)",
                    )
                )
                .withColumn("stretch", monotonically_increasing_id())
            )
            merged_repeats = _merge_overlapping_repeats(
                self._tree_repeats(spans).unionByName(_find_duplicate_spans(spans))
            )
            repeats = store(
                merged_repeats.join(spans.select("stretch", "digest"), "stretch")
            )
            # Both sides are materialized, so Spark can split partitions skewed by a frequent span.
            doc_repeats = occurrences.join(repeats, "digest").filter(
                "source_doc_id < doc_id"
            )
            output_columns = [
                "doc_id",
                "at + start AS start",
                "at + stop AS stop",
                "source_doc_id",
            ]
            return store(doc_repeats.selectExpr(*output_columns), result_path)

    def _tree_repeats(self, spans: DataFrame) -> DataFrame:
        depth = self.min_words + self.lookahead
        num_suffixes = (
            spans.agg(F.sum(col("n_words") - self.min_words + 1)).first()[0] or 1
        )
        num_tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group_size = min(
            self.group_suffixes, max(num_suffixes // (2 * num_tasks), _SMALLEST_GROUP)
        )
        plan = plan_prefixes(spans, self.min_words, group_size)
        shared_spans = store(_filter_shared_spans(spans, self.min_words))

        # Build subtrees in waves that fit the cluster, freeing each wave's shuffle data afterwards.
        waves = min(math.ceil(num_suffixes / (num_tasks * self.group_suffixes)), depth)
        leaves_by_wave = (
            _leaves(shared_spans, plan, depth, wave, waves) for wave in range(waves)
        )
        results = [
            store(_deep_nodes(leaves, self.min_words, depth))
            for leaves in leaves_by_wave
        ]
        if plan.any_crowded:
            results.append(_aggregate_heavy_prefixes(spans, plan))
        return reduce(DataFrame.unionByName, results)


def _filter_candidate_docs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return rows that may share windows with another ``doc_id``, with those windows' ``tags``."""

    def extract_window_hashes(text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(text_array)
        windows = words.windows(min_words)
        return windows.hashes, words.rows[windows.firsts]

    return find_shared_tags(texts.select("doc_id", "text"), extract_window_hashes).join(
        texts, "doc_id"
    )


def _find_candidate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Find the maximal word spans in which every window may occur in another document."""

    def extract_spans(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        hashes, word_idx, _ = words.windows(min_words)
        word_idx = word_idx[has_tag(hashes, words.rows[word_idx], chunk["tags"])]
        starts, sizes = runs(word_idx - np.arange(len(word_idx)), words.rows[word_idx])
        word_idx = word_idx[starts]
        lengths = sizes + min_words - 1
        rows = words.rows[word_idx]
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "at": word_idx - words.offsets[rows],
            "n_words": lengths,
            "text": words.phrases(word_idx, lengths),
        }

    candidates = _filter_candidate_docs(texts, min_words)
    ddl = "doc_id bigint, at bigint, n_words bigint, text string"
    return map_chunks(candidates, extract_spans, ddl).withColumn(
        "digest", unhex(md5("text"))
    )


def _filter_shared_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Return spans that may share windows with a different span, with those windows' ``tags``.

    A suffix that starts with any other window would be an isolated leaf, not under a deep node.
    """
    texts = spans.selectExpr("stretch AS doc_id", "first_doc", "text")
    return _filter_candidate_docs(texts, min_words).withColumnRenamed(
        "doc_id", "stretch"
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return a full-length repeat for each span that occurs in multiple documents. The tree cannot
    detect these, because each distinct span is inserted only once."""
    return spans.filter("first_doc < last_doc").selectExpr(
        "stretch", "0 AS start", "int(n_words) AS stop", "first_doc AS source_doc_id"
    )


def _leaves(
    spans: DataFrame, plan: PrefixPlan, depth: int, wave: int, waves: int
) -> DataFrame:
    """Build the leaves of one wave's subtrees from the spans' tagged windows.

    A leaf's path consists of ``stem``, a hash of its first ``min_words`` words, and ``rest``.
    Without the hash, each word of a span would be shuffled ``depth`` times.
    """

    def extract_leaves(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        word_idx, prefixes, is_heavy = plan.assign(words)
        rows = words.rows[word_idx]
        starts = word_idx - words.offsets[rows]
        # A heavy prefix's node is not expanded, so it does not cover the repeats that follow it.
        is_boundary = (starts == 0) | np.roll(is_heavy, 1)
        prev_hashes = np.where(
            is_boundary, suffix_tree.NO_WORD, words.hashes[word_idx - 1].view(np.int64)
        )
        stems = words.windows(plan.min_words).hashes
        selected = np.flatnonzero(~is_heavy & (prefixes % waves == wave))
        selected = selected[has_tag(stems[selected], rows[selected], chunk["tags"])]
        word_idx, rows, starts = word_idx[selected], rows[selected], starts[selected]
        lengths = np.minimum(words.counts[rows] - starts, depth)
        return {
            "prefix": prefixes[selected],
            "stem": stems[selected].view(np.int64),
            "rest": words.phrases(word_idx + plan.min_words, lengths - plan.min_words),
            "start": starts,
            "before": prev_hashes[selected],
            **{name: chunk[name].take(rows) for name in ("stretch", "first_doc")},
        }

    return map_chunks(spans, extract_leaves, _LEAF)


def _deep_nodes(leaves: DataFrame, min_words: int, depth: int) -> DataFrame:
    schema = arrow_schema(suffix_tree.REPEAT_SCHEMA)
    # The tree treats a stem as a single word, so its depths exclude the stem's other words.
    depth_offset = min_words - 1

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch, "path"))
        for subtree in suffix_tree.group_subtrees(chunks, 1, depth - depth_offset):
            repeats = suffix_tree.find_maximal_repeats(
                *subtree, 1, depth - depth_offset
            )
            repeats["stop"] += depth_offset
            yield pa.RecordBatch.from_pydict(repeats, schema)

    sorted_leaves = leaves.repartition("prefix").sortWithinPartitions(
        "prefix", "stem", "rest"
    )
    paths = sorted_leaves.selectExpr(
        "concat_ws(' ', hex(stem), rest) AS path", "* EXCEPT (prefix, stem, rest)"
    )
    return paths.mapInArrow(find_repeats, suffix_tree.REPEAT_SCHEMA)


def _aggregate_heavy_prefixes(spans: DataFrame, plan: PrefixPlan) -> DataFrame:
    """Return the repeats for heavy prefixes, each of which is itself a deep node. An aggregation
    finds each prefix's first document without sending all of its leaves to one task."""

    def extract_heavy_leaves(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        word_idx, prefixes, is_heavy = plan.assign(words)
        rows = words.rows[word_idx[is_heavy]]
        return {
            "prefix": prefixes[is_heavy],
            "stretch": chunk["stretch"].take(rows),
            "start": word_idx[is_heavy] - words.offsets[rows],
            "first_doc": chunk["first_doc"].take(rows),
        }

    ddl = "prefix bigint, stretch bigint, start int, first_doc bigint"
    leaves = store(map_chunks(spans, extract_heavy_leaves, ddl))
    nodes = store(
        leaves.groupBy("prefix").agg(*aliased_columns(source_doc_id="min(first_doc)"))
    )
    return lookup_join(leaves, nodes, "prefix", "stretch", nodes.count()).selectExpr(
        "stretch", "start", f"start + {plan.min_words} AS stop", "source_doc_id"
    )


def _merge_overlapping_repeats(repeats: DataFrame) -> DataFrame:
    """Merge overlapping repeats for each span and source document."""
    window = "PARTITION BY stretch, source_doc_id ORDER BY start, stop"
    prev_max_stop = (
        f"max(stop) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        repeats.selectExpr("*", f"start >= {prev_max_stop} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window}) AS chain")
        .groupBy("stretch", "source_doc_id", "chain")
        .agg(*aliased_columns(start="min(start)", stop="max(stop)"))
        .drop("chain")
    )


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_stops: pa.Array
) -> Columns:
    words = Words(texts)
    (starts, counts), (stops, _) = from_lists(span_starts), from_lists(span_stops)
    word_offsets = np.repeat(words.offsets[:-1], counts)
    starts = starts + word_offsets
    stops = stops + word_offsets
    text_ends = words.text_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    drop_mask = coverage_mask(
        words.starts[starts],
        np.minimum(next_word_starts, np.repeat(text_ends, counts)),
        len(words.data),
    )
    drop_mask[text_ends] = True
    cleaned = to_binary(
        words.data[~drop_mask], words.text_bytes - words.count_bytes(drop_mask)
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(
            coverage_mask(starts, stops, len(words.starts)), words.counts
        ),
        "text": cleaned.view(pa.string()),
    }
