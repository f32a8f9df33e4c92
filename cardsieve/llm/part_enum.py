"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Band ``b`` holds sets with more than ``2 ** (b - 1)`` and up to ``2 ** b`` shingles. Two similar
sets are compared in the smaller set's band, where their Hamming distance has a known bound. Each
band hashes the shingle domain into parts, and each part into three cells. A signature hashes a set's
shingles in two of a part's cells, so one difference in a part leaves one of its signatures unchanged.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import (
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
)
from cardsieve.llm.words import Words

_CELLS = 3
SUBSETS = list(combinations(range(_CELLS), _CELLS - 1))
_ASCII_LOWER = bytes(range(256)).lower()


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    words = Words(texts, _ASCII_LOWER)
    windows = words.windows(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    lengths = words.counts[short_rows]
    salted_hashes = words.hashes[
        concat_ranges(words.offsets[short_rows], lengths)
    ] + mix64(concat_ranges(1, lengths))
    short_text_hashes = segment_sums(mix64(salted_hashes), lengths, np.uint64)
    hashes = np.insert(
        windows.hashes, segment_offsets(windows.counts)[short_rows], short_text_hashes
    )
    counts = np.maximum(windows.counts, words.counts > 0)
    for row_hashes in np.split(hashes, segment_offsets(counts)[1:-1]):
        row_hashes.sort()
    rows = segment_ids(counts)
    distinct_idx, _ = runs(hashes, rows)
    return hashes[distinct_idx], np.bincount(rows[distinct_idx], minlength=len(counts))


class Signatures(NamedTuple):
    """Signatures for a batch of sets. A set has one entry for each band where it may have matches.

    Each entry has the set's ``row``, the ``band``, the number of ``parts``, and the ``budget``,
    the maximum Hamming distance to a match in that band. ``keys`` has a row for each part of each
    entry and a column for each subset of cells, with 0 where those cells are empty.
    """

    row: np.ndarray
    band: np.ndarray
    parts: np.ndarray
    budget: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> "Signatures":
        numerator, denominator = threshold.as_integer_ratio()
        min_band = _size_to_band(-(-sizes * numerator // denominator))
        max_band = _size_to_band(sizes)
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        row = segment_ids(band_counts)
        band = concat_ranges(min_band, band_counts)
        max_match_size = np.where(
            band == max_band[row], sizes[row] * denominator // numerator, 1 << band
        )
        budget = max_hamming_distance(sizes[row] + max_match_size, threshold)
        # A part count of half the band's maximum budget would suffice. Extra parts let a set skip
        # its empty and most frequent signatures. No shingles are assigned to part 0.
        parts = 3 * ((1 << band) * (denominator - numerator) // numerator) // 4 + 9

        entry_shingles = shingles[
            concat_ranges(segment_offsets(sizes)[row], sizes[row])
        ]
        first_part = segment_offsets(parts)[:-1]
        cell = (entry_shingles >> 33).view(np.int64) * np.repeat(
            (parts - 1) * _CELLS, sizes[row]
        ) >> 31
        cell_hashes = np.zeros(parts.sum() * _CELLS, np.uint64)
        np.add.at(
            cell_hashes,
            np.repeat((first_part + 1) * _CELLS, sizes[row]) + cell,
            mix64(entry_shingles),
        )
        cells = cell_hashes.reshape(-1, _CELLS).T
        sums = np.stack(
            [sum(cells[cell] for cell in subset) for subset in SUBSETS], axis=1
        )
        salts = mix64(len(SUBSETS) * band[:, None] + np.arange(len(SUBSETS)) + 1)
        keys = mix64(sums + np.repeat(salts, parts, axis=0)) * (sums != 0)

        # A set whose shingles fall in very few cells may agree with a match only where both
        # are empty. A sentinel signature in part 0 represents all of those empty signatures.
        is_sparse = _min_differences(keys != 0, parts) <= budget
        keys[first_part[is_sparse], 0] = salts[is_sparse, 0]
        return cls(row, band, parts, budget, keys)

    def filled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty signatures and the input row of each."""
        non_empty_idx = np.flatnonzero(self.keys)
        return (
            self.keys.ravel()[non_empty_idx],
            np.repeat(self.row, self.parts * len(SUBSETS))[non_empty_idx],
        )

    def slack(self, unmatched: np.ndarray) -> np.ndarray:
        """Return each entry's remaining budget, assuming no match has the ``unmatched`` signatures."""
        penalty_mask = unmatched.copy()
        penalty_mask[segment_offsets(self.parts)[:-1]] = False
        return self.budget - _min_differences(penalty_mask, self.parts)


def max_hamming_distance(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum Hamming distance at which two sets of this total size meet the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return size_sum * (denominator - numerator) // (denominator + numerator)


def _size_to_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)


def _min_differences(unmatched: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Return a distance lower bound: a part adds 1 if any signature is unmatched, or 2 if all are."""
    unmatched_counts = sum(unmatched.T.view(np.int8))
    return segment_sums(
        (unmatched_counts > 0).view(np.int8) + (unmatched_counts == len(SUBSETS)), parts
    )
