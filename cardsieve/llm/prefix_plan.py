"""Partition the suffixes of a corpus into groups of bounded size by variable-length prefix.

A prefix is heavy if the number of suffixes starting with it exceeds the target group size. Each
suffix is grouped by its shortest prefix that is not heavy (Mansour et al., "ERA", 2011).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    build_index,
    look_up,
    mix64,
    concat_ranges,
)
from cardsieve.llm.corpus import Columns, map_chunks
from cardsieve.llm.words import Words

_SAMPLES_PER_GROUP = 16
# Extend at most this many of the most frequent prefixes. Spark sorts oversized groups on disk.
_MAX_HEAVY_PREFIXES = 2**21


class PrefixPlan(NamedTuple):
    """Suffix partitioning plan. A suffix is skewed if even its ``min_words``-word prefix is heavy."""

    min_words: int
    heavy: Broadcast
    any_crowded: bool

    def assign(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, prefix hash and skew flag per suffix of at least ``min_words`` words."""
        starts = _suffix_starts(words, self.min_words)
        prefixes = words.hashes[starts]
        heavy_idx = np.flatnonzero(look_up(*self.heavy.value, prefixes) >= 0)
        for length in range(1, self.min_words):
            prefixes[heavy_idx] = _extend_prefix_hashes(
                prefixes[heavy_idx], words.hashes[starts[heavy_idx] + length]
            )
            heavy_idx = heavy_idx[look_up(*self.heavy.value, prefixes[heavy_idx]) >= 0]
        is_skewed = np.zeros(len(starts), bool)
        is_skewed[heavy_idx] = True
        return starts, prefixes.view(np.int64), is_skewed


def plan_prefixes(
    texts: DataFrame, min_words: int, target_group_size: int
) -> PrefixPlan:
    """Find the heavy prefixes of all lengths in one pass over a sample of the suffixes.

    Sampling only affects load balancing: every suffix always belongs to exactly one group.
    """

    def sample_prefixes(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        starts = _suffix_starts(words, min_words)
        random_values = np.random.default_rng(words.hashes.sum()).random(len(starts))
        starts = starts[random_values < _SAMPLES_PER_GROUP / target_group_size]
        prefixes = [words.hashes[starts]]
        for length in range(1, min_words):
            prefixes.append(
                _extend_prefix_hashes(prefixes[-1], words.hashes[starts + length])
            )
        return {
            "prefix": np.concatenate(prefixes).view(np.int64),
            "length": np.repeat(np.arange(1, min_words + 1), len(starts)),
        }

    heavy_prefixes = (
        map_chunks(texts.select("text"), sample_prefixes, "prefix bigint, length int")
        .groupBy("prefix", "length")
        .count()
        .filter(col("count") > _SAMPLES_PER_GROUP)
        .orderBy(desc("count"), "length")
        .limit(_MAX_HEAVY_PREFIXES)
        .toArrow()
    )
    keys = np.unique(heavy_prefixes["prefix"].to_numpy().view(np.uint64))
    lookup_table = texts.sparkSession.sparkContext.broadcast((keys, build_index(keys)))
    return PrefixPlan(
        min_words, lookup_table, min_words in heavy_prefixes["length"].to_numpy()
    )


def _suffix_starts(words: Words, min_words: int) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )


def _extend_prefix_hashes(prefixes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return mix64(prefixes * GOLDEN_GAMMA + next_words)
