import math

import pytest
from pyspark.sql.functions import avg, col

from cardsieve.llm import queries
from cardsieve.llm.language_id import LanguageModel
from cardsieve.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus


def predictions(spark, model, texts):
    docs_df = make_corpus(spark, dict(enumerate(texts)))
    return [
        tuple(row[1])
        for row in sorted(docs_df.select("doc_id", model.predict()).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, "ja ja ja kukkula", "aa"),
        (2, "Ja, öö öö strømpe!", "bb"),
        (3, None, "bb"),
    ]
    return LanguageModel.fit(
        make_corpus(spark, [*rows, *rows, (4, "öö " * 50, None)], lang="string")
    )


def test_known_word_is_scored_by_frequency(spark, model):
    assert predictions(spark, model, ["JA!"]) == [("aa", pytest.approx(0.75))]


def test_unknown_words_back_off_to_shorter_ngrams(spark, model):
    # The first word shares one 4-gram with "aa", which takes precedence over its many
    # single-character matches with "bb".
    actual = predictions(spark, model, ["rtsøkkulømes", "xtrøx", "xukx", "xöx"])
    assert [language for language, _ in actual] == ["aa", "bb", "aa", "bb"]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, model
):
    non_letters = " 12 … \N{COMBINING ACUTE ACCENT}"
    actual = predictions(spark, model, [None, "", non_letters, "漢字", "öö " * 500_000])
    assert actual == [("und", 0), ("und", 0), ("und", 0), ("aa", 0.5), ("bb", 1)]
    assert all(
        math.isfinite(score) for _, score in predictions(spark, model, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "7", "aa")], ("aa", 1))]
)
def test_fit_handles_empty_vocabulary(spark, rows, expected):
    empty_model = LanguageModel.fit(make_corpus(spark, rows, lang="string"))
    assert predictions(spark, empty_model, ["word"]) == [expected]


def test_accuracy_on_held_out_data_and_with_small_training_sample(spark, data):
    docs_df = read_table(spark, data, "documents")
    accuracy = avg((col("lang") == col("lang_pred")).cast("int"))
    result_df = queries.language_id(spark, data).join(docs_df, "doc_id")
    assert result_df.filter("held_out").agg(accuracy).first()[0] >= 0.98
    small_sample_pred = LanguageModel.fit(docs_df, docs_per_language=10).predict()[
        "lang_pred"
    ]
    assert (
        docs_df.withColumn("lang_pred", small_sample_pred).agg(accuracy).first()[0]
        >= 0.98
    )
