"""Smith-Waterman local alignment of two word sequences, with a linear gap penalty."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def _find_alignment_end(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment's score and its exclusive end offsets in the query and passage."""
    pair_scores = np.array([MISMATCH, MATCH])
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        diagonal = row[:-1] + pair_scores[(passage == word).view(np.int8)]
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # A cumulative maximum vectorizes the horizontal gap recurrence.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), query_end, passage_end
    return best


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its ``[start, stop)`` span in the passage."""
    score, query_end, stop = _find_alignment_end(query, passage)
    _, _, length = _find_alignment_end(query[:query_end][::-1], passage[:stop][::-1])
    return score, stop - length, stop
