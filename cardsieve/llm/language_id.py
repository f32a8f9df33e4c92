"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its longest in-vocabulary n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.arrays import (
    Windows,
    build_index,
    look_up,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
)
from cardsieve.llm.corpus import (
    Columns,
    map_chunks,
    store,
    apply_text_udf,
    sanitize_text,
)
from cardsieve.llm.words import Words
from cardsieve.sources.scratch import scratch_scope

UNDETERMINED = "und"
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of words and n-grams, relative to an unseen feature."""

    languages: tuple[str, ...]
    _table: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 5000,
        min_share: float = 2e-6,
        max_ngram_length: int = 4,
    ) -> "LanguageModel":
        """Train on the ``text`` of rows with a non-null ``lang``.

        Languages with more than ``docs_per_language`` rows are downsampled to about that many by
        text hash, and samples are deduplicated. To bound model size, a feature needs a relative
        frequency of at least ``min_share`` among the language's words or same-length n-grams.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
        doc_counts = dict(
            labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > _MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
        languages = tuple(sorted(doc_counts))
        language_idx = (
            array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
        )
        doc_count = lit([doc_counts[name] for name in languages]).cast("array<bigint>")[
            col("language")
        ]
        sample = labelled.select(language_idx.cast("int").alias("language"), "text")
        sample = sample.filter(
            pmod(xxhash64("text"), doc_count) < docs_per_language
        ).distinct()

        def count_batch_features(batch: pa.RecordBatch) -> Columns:
            columns = map(
                np.concatenate, zip(*_count_features(batch, max_ngram_length))
            )
            return dict(zip(["language", "kind", "feature", "n"], columns))

        with scratch_scope():
            batch_counts = map_chunks(
                sample,
                count_batch_features,
                "language int, kind int, feature bigint, n bigint",
            )
            counts = store(
                batch_counts.groupBy("language", "kind", "feature").agg(
                    *aliased_columns(n="sum(n)")
                )
            )
            totals = counts.groupBy("language", "kind").agg(
                *aliased_columns(total="sum(n)")
            )
            vocabulary = (
                counts.join(broadcast(totals), ["language", "kind"])
                .filter(col("n") >= min_share * col("total"))
                .selectExpr("feature", "language", "n / total AS share")
                .toArrow()
                .sort_by([("feature", "ascending"), ("language", "ascending")])
            )
        features = vocabulary["feature"].to_numpy().view(np.uint64)
        starts, counts = runs(features)
        table = {
            "longest_gram": max_ngram_length,
            "features": features[starts],
            "index": build_index(features[starts]),
            "starts": starts,
            "counts": counts,
            "language": vocabulary["language"].to_numpy(),
            # Assume an unseen feature has half the minimum in-vocabulary frequency.
            "gain": np.log(2 * vocabulary["share"].to_numpy() / min_share),
        }
        return cls(languages, docs.sparkSession.sparkContext.broadcast(table))

    def predict(self, text: str | Column = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its probability among the trained languages.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties are broken by language name, so a text in an unseen script gets the
        first language, with the lowest possible top score.
        """
        predict_batch = partial(_predict, self.languages, self._table)
        return apply_text_udf(predict_batch, "lang_pred string, score double", text)


def _predict(languages: tuple[str, ...], table: Broadcast, texts: pa.Array) -> Columns:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = Words.folded(texts, digits=False)
    logits = _score_languages(words, table.value, len(languages))
    # Words are not independent, so apply temperature scaling to their sum before the softmax.
    logits /= np.sqrt(np.maximum(words.counts, 1))[:, None]
    scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    labels = pa.array([UNDETERMINED, *languages])
    return {
        "lang_pred": labels.take((logits.argmax(axis=1) + 1) * has_letter),
        "score": scores * has_letter,
    }


def _score_languages(words: Words, table: dict, languages: int) -> np.ndarray:
    """Sum the word log-likelihood ratios (``gain``) for each text and language."""
    logits = np.zeros(len(words.counts) * languages)
    for rows, features, weights in _match_features(words, table):
        counts = table["counts"][features]
        entries = concat_ranges(table["starts"][features], counts)
        flat_idx = np.repeat(rows * languages, counts) + table["language"][entries]
        gains = np.repeat(weights, counts) * table["gain"][entries]
        logits += np.bincount(flat_idx, gains, len(logits))
    return logits.reshape(-1, languages)


def _match_features(words: Words, table: dict) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text rows, table indices and weights of the features matched at each backoff step."""
    feature_idx = look_up(table["features"], table["index"], words.hashes)
    known_idx = np.flatnonzero(feature_idx >= 0)
    oov_idx = np.flatnonzero(feature_idx < 0)
    yield words.rows[known_idx], feature_idx[known_idx], np.ones(len(known_idx))
    for length in range(table["longest_gram"], 0, -1):
        ngrams = _character_ngrams(words, oov_idx, length)
        feature_idx = look_up(table["features"], table["index"], ngrams.hashes)
        word_idx = segment_ids(ngrams.counts)[feature_idx >= 0]
        match_counts = np.bincount(word_idx, minlength=len(oov_idx))
        yield words.rows[oov_idx][word_idx], feature_idx[
            feature_idx >= 0
        ], 1 / match_counts[word_idx]
        oov_idx = oov_idx[match_counts == 0]


def _character_ngrams(words: Words, word_idx: np.ndarray, length: int) -> Windows:
    """Return the selected words' character n-grams, padding each word with spaces if ``length > 1``."""
    padding = " " if length > 1 else ""
    tokens = words.strings(words.starts[word_idx], words.ends[word_idx])
    encoded = (padding + (2 * padding).join(tokens) + padding).encode("utf-32-le")
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 2 * len(padding)
    return Windows.over(
        mix64(np.frombuffer(encoded, "<u4").astype(np.uint64)), sizes, length
    )


def _count_features(
    batch: pa.RecordBatch, max_ngram_length: int
) -> Iterator[list[np.ndarray]]:
    """Yield language, kind, feature and count columns. Kind is 0 for words, else the n-gram length."""
    words = Words.folded(batch["text"], digits=False)
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        word_idx = np.flatnonzero(languages[words.rows] == language)
        features, first_idx, word_counts = np.unique(
            words.hashes[word_idx], return_index=True, return_counts=True
        )
        yield np.broadcast_arrays(language, 0, features.view(np.int64), word_counts)
        for length in range(1, max_ngram_length + 1):
            ngrams = _character_ngrams(words, word_idx[first_idx], length)
            features, inverse = np.unique(ngrams.hashes, return_inverse=True)
            counts = np.bincount(inverse, np.repeat(word_counts, ngrams.counts)).astype(
                np.int64
            )
            yield np.broadcast_arrays(language, length, features.view(np.int64), counts)
