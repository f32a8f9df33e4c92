"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each round replaces
many pairs at once; where two of them overlap, the more frequent one takes precedence.
"""

from typing import NamedTuple

import numpy as np

from cardsieve.llm.arrays import GOLDEN_GAMMA, segment_offsets, runs

# Number of symbols between seek points, the stored token offsets where decoding can start.
SEEK_STEP = 256


class Grammar(NamedTuple):
    """Symbols below ``id_count`` are token ids. Symbol ``id_count + r`` is rule ``r``, which
    expands to ``left[r]`` followed by ``right[r]``, and ultimately to ``lengths[r]`` token ids.
    """

    id_count: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    seek_points: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only the blocks that contain them."""
        lengths = np.concatenate([np.ones(self.id_count, np.int32), self.lengths])
        start_block = np.searchsorted(self.seek_points, start, "right") - 1
        end_block = np.searchsorted(self.seek_points, end)
        symbols = self.symbols[start_block * SEEK_STEP : end_block * SEEK_STEP]
        offsets = segment_offsets(lengths.take(symbols))
        ids = np.empty(offsets[-1], "<u4")
        offsets = offsets[:-1]
        while len(symbols):
            ids[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= self.id_count)
            rules = symbols[nonterminals].astype(np.intp) - self.id_count
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return ids[
            start - self.seek_points[start_block] : end - self.seek_points[start_block]
        ]


def symbol_dtype(id_count: int, max_rules: int) -> np.dtype:
    return np.dtype("<u2" if id_count + max_rules <= 2**16 else "<u4")


def compress(ids: np.ndarray, id_count: int, max_rules: int, min_count: int) -> Grammar:
    """Replace pairs until none occurs ``min_count`` times or there are ``max_rules`` rules."""
    symbols = ids.astype(symbol_dtype(id_count, max_rules))
    rules = np.empty((0, 2), symbols.dtype)
    lengths = np.ones(id_count, np.int32)
    while len(rules) < max_rules and len(symbols) > min_count:
        # Reserve part of the rule budget for later rounds, in which pairs of rules become frequent.
        max_new_rules = min(max_rules - len(rules), max_rules // 5 + 1)
        symbols, new_rules = _replace_pairs(
            symbols, len(lengths), max_new_rules, min_count
        )
        if not len(new_rules):
            break
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.int32)]
        )
    seek_points = segment_offsets(lengths.take(symbols))[:-1:SEEK_STEP].copy()
    return Grammar(id_count, *rules.T.copy(), lengths[id_count:], symbols, seek_points)


def _find_frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the pairs that occur at least ``min_count`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    shifted_pairs = sorted_pairs[min_count - 1 :]
    repeated_pairs = shifted_pairs[shifted_pairs == sorted_pairs[: len(shifted_pairs)]]
    starts, counts = runs(repeated_pairs)
    return repeated_pairs[starts[np.argsort(-counts, kind="stable")]]


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_new_rules: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and each new rule's pair."""
    pair_dtype = np.dtype(f"<u{2 * symbols.itemsize}")
    pairs = np.ndarray(
        len(symbols) - 1, pair_dtype, symbols, strides=symbols.strides
    ).copy()
    slot_bits = max_new_rules.bit_length() + 4

    def hash_to_slot(keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA.astype(pair_dtype)) >> (
            8 * pair_dtype.itemsize - slot_bits
        )

    # On a hash collision, the less frequent pair is deferred to the next round.
    frequent = _find_frequent_pairs(pairs, min_count)[: 2 * max_new_rules]
    selected = frequent[
        np.sort(np.unique(hash_to_slot(frequent), return_index=True)[1])
    ][:max_new_rules]
    if not len(selected):
        return symbols, selected
    rank_by_slot = np.zeros(1 << slot_bits, np.int32)
    rank_by_slot[hash_to_slot(selected)] = np.arange(len(selected))
    ranks = rank_by_slot.take(hash_to_slot(pairs))
    positions = np.flatnonzero(selected.take(ranks) == pairs)
    ranks = ranks[positions]

    # In a run of one symbol all pairs have the same rank; prefer even positions to break ties.
    priority = 2 * ranks + (positions.astype(np.int32) & 1)
    overlaps = np.diff(positions) == 1
    prefer_next = priority[1:] < priority[:-1]
    skip_mask = np.zeros(len(positions), bool)
    skip_mask[:-1] = overlaps & prefer_next
    skip_mask[1:] |= overlaps & ~prefer_next
    to_replace = np.flatnonzero(~skip_mask)
    positions = positions[to_replace]
    symbols[positions] = next_symbol + ranks[to_replace]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    return symbols.compress(keep_mask), selected.view(symbols.dtype).reshape(-1, 2)
