"""Build one task's partition of a word-level generalised suffix tree.

A subtree is represented by its sorted leaves and their longest common prefix (LCP) array: the depth
at which each leaf branches from the previous one. An internal node of depth ``d`` is then a run of
leaves that branch at ``d`` or deeper, at least one of them at exactly ``d`` (Abouelhoda, Kurtz and
Ohlebusch, 2004).

A leaf is the suffix of the span ``stretch`` beginning at word ``start``, and ``path`` holds its
first words. ``first_doc`` is the first document containing the span. ``before`` is the hash of the
word preceding the suffix, or ``NO_WORD``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import concat_ranges, runs
from cardsieve.llm.words import Words

REPEAT_SCHEMA = "stretch bigint, start int, stop int, source_doc_id bigint"
NO_WORD = 0


def branch_depths(paths: pa.Array, depth: int) -> np.ndarray:
    """Return the LCP array: how many leading words each sorted path shares with its predecessor."""
    words = Words(paths)
    hash_matrix = np.zeros((len(paths), depth + 1), np.uint64)
    hash_matrix[words.rows, concat_ranges(0, words.counts)] = words.hashes
    is_mismatch = (hash_matrix[1:] != hash_matrix[:-1]) | (hash_matrix[1:] == 0)
    return np.append(0, is_mismatch.argmax(axis=1))


def group_subtrees(
    chunks: Iterator[pa.RecordBatch], min_words: int, depth: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted leaves and their LCPs, rebatched so no node of depth ``min_words`` is split."""
    leaves, lcp = None, np.empty(0, np.int64)
    for chunk in chunks:
        leaves = chunk if leaves is None else pa.concat_batches([leaves, chunk])
        chunk_lcp = branch_depths(leaves["path"][max(len(lcp) - 1, 0) :], depth)
        lcp = np.append(lcp, chunk_lcp[-chunk.num_rows :])
        if split_idx := np.flatnonzero(lcp < min_words)[-1]:
            yield leaves.slice(0, split_idx), lcp[:split_idx]
            leaves = leaves.slice(split_idx)
            lcp = lcp[split_idx:]
    if leaves is not None:
        yield leaves, lcp


def find_maximal_repeats(
    leaves: pa.RecordBatch, lcp: np.ndarray, min_words: int, depth: int
) -> dict[str, np.ndarray]:
    """Find occurrences of maximal repeats that also appear before the span's first document.

    Every internal node is a repeat that cannot be extended to the right. It is maximal if the words
    preceding its leaves also differ; otherwise a longer repeat contains it. Nodes at the full
    ``depth`` are always included, so longer repeats are found as chains of overlapping ones.
    """
    span_ids, starts, prev_hashes, first_doc_ids = (
        leaves[name].to_numpy() for name in ("stretch", "start", "before", "first_doc")
    )
    results = []
    # Traverse bottom-up. An ancestor adds a repeat only if it has an even earlier source document.
    earliest_ids = first_doc_ids.copy()
    for length in range(depth, min_words - 1, -1):
        node_starts, sizes = runs(np.cumsum(lcp < length))
        is_maximal = np.logical_or.reduceat(lcp == length, node_starts)
        if length < depth:
            left_differs = (prev_hashes == NO_WORD) | (
                prev_hashes != np.repeat(prev_hashes[node_starts], sizes)
            )
            is_maximal &= np.logical_or.reduceat(left_differs, node_starts)
        min_doc_ids = np.repeat(np.minimum.reduceat(first_doc_ids, node_starts), sizes)
        match_idx = np.flatnonzero(
            np.repeat(is_maximal, sizes) & (min_doc_ids < earliest_ids)
        )
        earliest_ids[match_idx] = min_doc_ids[match_idx]
        results.append((match_idx, starts[match_idx] + length, min_doc_ids[match_idx]))
    leaf_idx, stops, source_ids = map(np.concatenate, zip(*results))
    return {
        "stretch": span_ids[leaf_idx],
        "start": starts[leaf_idx],
        "stop": stops,
        "source_doc_id": source_ids,
    }
