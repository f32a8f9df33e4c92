"""Bitmask-based leaf lookup for scoring a batch of rows against many trees without traversal.

Each leaf is a bounding box in feature space. For each feature and each interval between thresholds,
a bitmask marks the leaves that cover that interval. ANDing a row's masks leaves one set bit per
tree (based on Lucchese et al., "QuickScorer", 2015).
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
# Both sizes are chosen so the active masks fit in the CPU cache.
_WORDS_PER_BLOCK = 64
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LeafBlock:
    """Bitmasks for a block of leaves. Each 64-bit word holds leaves from a single tree."""

    thresholds: list[np.ndarray]
    masks: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def build(
        cls, slots: np.ndarray, low: np.ndarray, high: np.ndarray, values: np.ndarray
    ) -> "LeafBlock":
        n_words = slots.max() // _WORD_BITS + 1
        word, bit_offset = np.divmod(slots, _WORD_BITS)
        bit = np.uint64(1) << bit_offset.astype(np.uint64)
        thresholds, masks = [], []
        for lower, upper in zip(low.T, high.T):
            edges = np.unique(np.concatenate([lower, upper]))
            edges = edges[np.isfinite(edges)]
            start = np.searchsorted(edges, lower, "right")
            stop = np.maximum(np.searchsorted(edges, upper) + 1, start)
            toggles = np.zeros((len(edges) + 2, n_words), np.uint64)
            np.bitwise_xor.at(toggles, (start, word), bit)
            np.bitwise_xor.at(toggles, (stop, word), bit)
            thresholds.append(edges)
            masks.append(np.bitwise_xor.accumulate(toggles, axis=0))
        # The extra column supplies a zero for words with no bits set.
        table = np.zeros((n_words, _WORD_BITS + 1))
        table[word, bit_offset] = values
        return cls(thresholds, masks, table)

    def totals(self, columns: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves that each row reaches in this block."""
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.thresholds, columns)
        ]
        word_offsets = np.arange(0, self.values.size, _WORD_BITS + 1)
        totals = np.empty(columns.shape[1])
        for start in range(0, len(totals), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            leaf_mask = self.masks[0].take(bins[0][batch], axis=0)
            for masks, feature_bins in zip(self.masks[1:], bins[1:]):
                leaf_mask &= masks.take(feature_bins[batch], axis=0)
            leaf_mask -= np.uint64(1)
            totals[batch] = self.values.take(
                word_offsets + np.bitwise_count(leaf_mask)
            ).sum(axis=1)
        return totals


def build_leaf_blocks(
    tree_ids: np.ndarray, low: np.ndarray, high: np.ndarray, values: np.ndarray
) -> list[LeafBlock]:
    """Pack leaves, sorted by tree, into blocks. A leaf covers values with ``low < x <= high``."""
    _, starts, tree, leaf_counts = np.unique(
        tree_ids, return_index=True, return_inverse=True, return_counts=True
    )
    words = -(-leaf_counts // _WORD_BITS)
    slots = (
        (np.cumsum(words) - words)[tree] * _WORD_BITS
        + np.arange(len(tree_ids))
        - starts[tree]
    )
    block, slots = np.divmod(slots, _WORDS_PER_BLOCK * _WORD_BITS)
    parts = np.split(np.arange(len(tree_ids)), np.flatnonzero(np.diff(block)) + 1)
    return [
        LeafBlock.build(slots[part], low[part], high[part], values[part])
        for part in parts
    ]
