"""Language-independent text statistics for distinguishing prose from low-quality content."""

import numpy as np

from cardsieve.llm.arrays import GOLDEN_GAMMA, coverage_mask, hash_isin, segment_sums
from cardsieve.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def count_characters(words: Words, ascii_chars: bytes) -> np.ndarray:
    """Count the occurrences of the given ASCII characters in each text."""
    mask = words.data.tobytes().translate(
        bytes(byte in ascii_chars for byte in range(256))
    )
    return words.count_bytes(np.frombuffer(mask, bool))


def count_word_characters(words: Words) -> np.ndarray:
    """Count the code points in each text's words."""
    is_continuation_byte = words.data & 0xC0 == 0x80
    return words.text_bytes - words.count_bytes(words.blank | is_continuation_byte)


def count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many duplicate an earlier line in that text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    rows = np.searchsorted(words.text_offsets, starts, "right") - 1
    keys = _salt_hashes_by_text(words.hash_bytes(starts, ends - starts), rows)
    _, distinct_idx = np.unique(keys, return_index=True)
    line_counts = np.bincount(rows, minlength=len(words.counts))
    return line_counts, line_counts - np.bincount(
        rows[distinct_idx], minlength=len(line_counts)
    )


def count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words covered by a ``REPEAT_WINDOW``-word window repeated in that text."""
    hashes, starts, _ = words.windows(REPEAT_WINDOW)
    keys = _salt_hashes_by_text(hashes, words.rows[starts])
    sorted_keys = np.sort(keys)
    starts = starts[
        hash_isin(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    return segment_sums(
        coverage_mask(starts, starts + REPEAT_WINDOW, len(words.starts)), words.counts
    )


def count_doubled_words(words: Words) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    keys = _salt_hashes_by_text(words.hashes, words.rows)
    return np.bincount(
        words.rows[1:][keys[1:] == keys[:-1]], minlength=len(words.counts)
    )


def _salt_hashes_by_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return hashes + rows.view(np.uint64) * GOLDEN_GAMMA
