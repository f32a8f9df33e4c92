"""Tests for the quality rules and the quality classifier."""

import re
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.quality_classifier import QuadraticDiscriminant, text_features
from cardsieve.llm.quality_rules import QualityRules, log_ratios
from cardsieve.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    split_words,
)

EXAMPLE_SCHEMA = "features array<double>, label int"


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def verdicts(docs_df, rules):
    return index_by_id(
        docs_df.select("doc_id", rules.judge().alias("it")).select("it.*", "doc_id")
    )


def test_base_counts_match_brute_force_and_empty_trusted_corpus_adds_no_rejections(
    spark, tiny_texts
):
    repeated_phrase = generate_words(1, 9) * 2
    samples = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n \na\r\n#*$%&|<>!",
        " ".join(generate_words(2, 200_000)),
    ]
    samples += [
        " ".join(repeated_phrase + generate_words(3, length)) for length in (41, 42)
    ]
    samples += [" ".join(generate_words(4, length)) for length in (19, 20)]
    texts = tiny_texts | dict(enumerate(samples, start=1000))
    docs_df = make_corpus(spark, texts)
    actual = verdicts(
        docs_df, QualityRules(log_ratios(make_corpus(spark, []), docs_df))
    )
    assert {n: row[:6] for n, row in actual.items()} == {
        n: reference_quality_counts(t) for n, t in texts.items()
    }
    assert all(
        row.kept != row.base_failed and row.log_ratio == 0 for row in actual.values()
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = {1: "a fine day, a fine day", 2: "BUY!! now!! BUY!!", 3: "a day"}
    trusted_counts = Counter(extract_ngrams(texts[1]))
    raw_counts = Counter(g for t in texts.values() for g in extract_ngrams(t))
    scale = trusted_counts.total() / raw_counts.total()
    docs_df = make_corpus(spark, texts)
    rules = QualityRules(
        log_ratios(docs_df.filter("doc_id = 1"), docs_df, smoothing=1), min_words=1
    )
    for doc_id, row in verdicts(docs_df, rules).items():
        ratios = [
            (trusted_counts[g] + 1) / (raw_counts[g] * scale + 1)
            for g in extract_ngrams(texts[doc_id])
        ]
        assert row.log_ratio == pytest.approx(np.log(ratios).mean())
        assert row.kept == (doc_id != 2)


def test_rules_accuracy_on_held_out_documents(spark, data):
    docs_df = read_table(spark, data, "documents")
    labels_df = read_table(spark, data, "labels")
    trusted_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND doc_id % 2 = 0"
    )
    actual = verdicts(docs_df, QualityRules(log_ratios(trusted_df, docs_df)))
    held_out = labels_df.filter("doc_id % 2 = 1").collect()
    held_out = [row for row in held_out if not actual[row.doc_id].base_failed]
    assert np.mean([actual[row.doc_id].kept == row.quality for row in held_out]) >= 0.97
    assert index_by_id(queries.quality_rules(spark, data)).keys() == actual.keys()


def test_scores_match_regularised_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    points = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 50 for n in (40, 80)
    ]
    rows = [(point.tolist(), label) for label in (0, 1) for point in points[label]]
    examples_df = spark.createDataFrame(
        [*rows, ([9.0] * 3, None), ([9.0] * 3, 2)], EXAMPLE_SCHEMA
    )
    model = QuadraticDiscriminant.fit(examples_df, pooling=0.3, shrinkage=0.2)
    covariances = [np.cov(class_points.T, bias=True) for class_points in points]
    pooled = (40 * covariances[0] + 80 * covariances[1]) / 120

    def unnormalised_posterior(point, label):
        cov = 0.8 * (0.7 * covariances[label] + 0.3 * pooled) + 0.2 * np.diag(
            pooled.diagonal()
        )
        delta = point - points[label].mean(axis=0)
        density = (
            np.exp(-delta @ np.linalg.inv(cov) @ delta / 2) / np.linalg.det(cov) ** 0.5
        )
        return density * (len(points[label]) + 1)

    for point, score in (
        examples_df.filter("label < 2").select("features", model.score()).collect()
    ):
        negative = unnormalised_posterior(point, 0)
        positive = unnormalised_posterior(point, 1)
        assert score == pytest.approx(positive / (negative + positive), 1e-3)


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 1 / 2), ([1, 1], 3 / 4), ([0, 1, 1], 3 / 5)]
)
def test_score_equals_prior_for_uninformative_training_data(spark, labels, prior):
    identical_df = make_corpus(
        spark, [(1, "the same", label) for label in labels], quality="int"
    )
    examples_df = identical_df.select(
        text_features().alias("features"), identical_df["quality"].alias("label")
    )
    score = QuadraticDiscriminant.fit(examples_df).score(text_features())
    scores = (
        make_corpus(spark, dict(enumerate(EDGE_CASE_TEXTS))).select(score).collect()
    )
    assert [row[0] for row in scores] == pytest.approx([prior] * len(EDGE_CASE_TEXTS))


def test_classifier_recall_per_class_on_held_out_documents(spark, data):
    labels_df = read_table(spark, data, "labels")
    held_out = (
        queries.quality_classifier(spark, data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    held_out = held_out.collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
