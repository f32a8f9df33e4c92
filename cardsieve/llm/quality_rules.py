"""Filter for documents that resemble trusted text more than the raw corpus.

Trusted text and the raw corpus are each modelled as a multinomial over hashed unigrams and bigrams
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Documents are
scored by mean log-likelihood ratio per n-gram and selected by a fixed threshold, without resampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cardsieve.llm import text_statistics
from cardsieve.llm.arrays import Windows, runs, segment_sums
from cardsieve.llm.bucket_counts import count_by_bucket, hash_to_bucket
from cardsieve.llm.corpus import Columns, apply_text_udf
from cardsieve.llm.words import Words

# The class of each byte: 0 for whitespace, 1 for part of a letter or digit, 2 for punctuation.
_BYTE_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, log_ratio double
"""


def _hash_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the unigram and bigram hashes, each with their counts per text.

    A token is a run of letters and digits, or a run of punctuation. Hashing is case-sensitive.
    """
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    starts, sizes = runs(byte_classes)
    token_idx = np.flatnonzero(byte_classes[starts])
    starts = starts[token_idx]
    unigrams = words.hash_bytes(starts, sizes[token_idx])
    counts = np.diff(np.searchsorted(starts, words.text_offsets))
    bigrams = Windows.over(unigrams, counts, 2)
    return [(unigrams, counts), (bigrams.hashes, bigrams.counts)]


def _all_ngram_hashes(texts: pa.Array) -> np.ndarray:
    return np.concatenate([hashes for hashes, _ in _hash_ngrams(Words(texts))])


def log_ratios(
    trusted: DataFrame, raw: DataFrame, smoothing: float = 5.0
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each hash bucket.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so an n-gram
    too rare to be expected in trusted text is neutral. Without trusted text, all log ratios are 0.
    """
    target = count_by_bucket(trusted, _all_ngram_hashes)
    background = count_by_bucket(raw, _all_ngram_hashes)
    expected = background * (target.sum() / max(background.sum(), 1))
    return np.log((target + smoothing) / (expected + smoothing))


@dataclass(frozen=True)
class QualityRules:
    """Applies word count and repetition checks, then a threshold on a text's mean :func:`log_ratios`."""

    log_ratios: np.ndarray
    min_log_ratio: float = -0.25
    min_words: int = 20
    max_repeat_percent: int = 30

    def judge(self, text: str | Column = "text") -> Column:
        """Return a struct with the filter result and the underlying text statistics.

        ``n_words`` counts words split on ASCII whitespace. ``word_chars``, ``n_symbols``,
        ``n_dup_lines`` and ``n_repeat_words`` come from ``text_statistics``.
        ``base_failed`` means too few words or too many repeated ones. Any other text is ``kept``
        if its ``log_ratio`` meets the threshold. All numeric fields are 0 for null or empty text.
        """
        return apply_text_udf(self._judge, _RESULT_SCHEMA, text)

    def _judge(self, texts: pa.Array) -> Columns:
        words = Words(texts)
        log_ratio_sum, n_ngrams = 0.0, 0
        for hashes, counts in _hash_ngrams(words):
            log_ratio_sum += segment_sums(
                self.log_ratios[hash_to_bucket(hashes)], counts, np.float64
            )
            n_ngrams += counts
        log_ratio = log_ratio_sum / np.maximum(n_ngrams, 1)
        n_repeat_words = text_statistics.count_repeated_words(words)
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * words.counts
        base_failed = (words.counts < self.min_words) | is_repetitive
        return {
            "n_words": words.counts,
            "word_chars": text_statistics.count_word_characters(words),
            "n_symbols": text_statistics.count_characters(
                words, text_statistics.SYMBOLS
            ),
            "n_dup_lines": text_statistics.count_lines(words)[1],
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= self.min_log_ratio),
            "log_ratio": log_ratio,
        }
