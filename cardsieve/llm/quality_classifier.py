"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few transformed text statistics. Spark aggregates the
class moments over all labelled rows, and each covariance is factored once and reused for scoring.
"""

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, covar_pop, size

from cardsieve.llm import text_statistics
from cardsieve.llm.arrays import segment_sums, to_lists
from cardsieve.llm.corpus import Columns, apply_text_udf
from cardsieve.llm.text_statistics import count_characters
from cardsieve.llm.words import Words

# Smooth with pseudocounts of typical prose so very short texts do not get extreme features.
_PRIOR_WORDS = 20
_PRIOR_WORD_LENGTH = 5
_PRIOR_SHORT_WORD_SHARE = 0.3
_MIN_VARIANCE = 1e-6


def text_features(text: str | Column = "text") -> Column:
    """Return a feature array of log-transformed sizes and arcsine-square-root-transformed ratios.

    Features are finite even for null or empty text.
    """
    return apply_text_udf(_extract_features, "features array<double>", text)["features"]


def _extract_features(texts: pa.Array) -> Columns:
    words = Words(texts)
    n_words = words.counts + _PRIOR_WORDS
    n_chars = (
        text_statistics.count_word_characters(words) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    )
    n_lines, n_repeated_lines = text_statistics.count_lines(words)
    n_short_words = segment_sums(words.ends - words.starts <= 3, words.counts)
    ratios = [
        count_characters(words, text_statistics.SYMBOLS) / n_chars,
        count_characters(words, string.punctuation.encode()) / n_chars,
        count_characters(words, string.ascii_uppercase.encode()) / n_chars,
        count_characters(words, string.digits.encode()) / n_chars,
        (n_short_words + _PRIOR_WORDS * _PRIOR_SHORT_WORD_SHARE) / n_words,
        text_statistics.count_repeated_words(words) / n_words,
        text_statistics.count_doubled_words(words) / n_words,
        n_repeated_lines / (n_lines + 1),
    ]
    sizes = [n_words, n_chars / n_words, n_words / (n_lines + 1)]
    features = np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])
    return {
        "features": to_lists(
            features.ravel(), np.full(len(features), features.shape[1])
        )
    }


class Gaussian(NamedTuple):
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant. Forward substitution gives the Mahalanobis distance."""
        whitened = (points - self.mean).T.copy()
        for axis, row in enumerate(self.cholesky):
            whitened[axis] -= (row[:axis, None] * whitened[:axis]).sum(axis=0)
            whitened[axis] /= row[axis]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(self.cholesky.diagonal()).sum()


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary QDA model: the prior log odds of label 1, and one Gaussian per label if both were seen."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
    ) -> "QuadraticDiscriminant":
        """Train on all rows with non-null ``features`` and a ``label`` of 0 or 1, including duplicates.

        Each class covariance is blended with the pooled covariance using weight ``pooling``, then
        shrunk towards the pooled diagonal by ``shrinkage``.
        """
        moments = _compute_class_moments(
            examples.filter("label IN (0, 1) AND features IS NOT NULL")
        )
        counts = [moments[label][0] if label in moments else 0 for label in (0, 1)]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not all(counts):
            return cls(prior_log_odds, ())
        pooled_cov = sum(
            count * class_cov for count, _, class_cov in moments.values()
        ) / sum(counts)
        classes = []
        for _, mean, class_cov in (moments[0], moments[1]):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            ridge = np.diag(shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE)
            classes.append(
                Gaussian(
                    mean, np.linalg.cholesky((1 - shrinkage) * blended_cov + ridge)
                )
            )
        return cls(prior_log_odds, tuple(classes))

    def score(self, features: str | Column = "features") -> Column:
        """Return the probability of label 1, or the smoothed prior if either class had no examples."""

        @arrow_udf("double")
        def probability(feature_vectors: pa.Array) -> pa.Array:
            log_odds = np.full(len(feature_vectors), self.prior_log_odds)
            if self.classes:
                negative, positive = self.classes
                points = (
                    feature_vectors.flatten()
                    .to_numpy()
                    .reshape(len(feature_vectors), len(negative.mean))
                )
                log_odds += positive.log_density(points) - negative.log_density(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return probability(features)


def _compute_class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, feature mean and covariance matrix for each label."""
    size_row = examples.select(size("features")).first()
    if size_row is None:
        return {}
    feature_cols = [col("features")[i] for i in range(size_row[0])]
    summary = examples.groupBy("label").agg(
        F.count("*"),
        array(*map(avg, feature_cols)),
        array(
            *(
                covar_pop(*pair)
                for pair in combinations_with_replacement(feature_cols, 2)
            )
        ),
    )
    moments = {}
    for label, count, mean, upper_triangle in summary.collect():
        covariance = np.zeros((len(feature_cols), len(feature_cols)))
        upper_idx = np.triu_indices(len(feature_cols))
        covariance[upper_idx] = covariance.T[upper_idx] = upper_triangle
        moments[label] = count, np.array(mean), covariance
    return moments
