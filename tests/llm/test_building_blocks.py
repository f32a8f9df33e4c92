import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.arrays import build_index, look_up, mix64
from cardsieve.llm.components import connected_components
from cardsieve.llm.corpus import (
    CHUNK_BYTES,
    split_batch,
    deduplicate_by_id,
    select_texts,
)
from cardsieve.llm.shared_keys import find_shared_tags
from cardsieve.llm.words import Words
from cardsieve.session import changed_setting
from tests.compare import get_physical_plan
from tests.llm.corpora import make_corpus, split_words

texts_strategy = st.lists(
    st.none() | st.text("ab \n\t\x00\x1c é😀", max_size=40), min_size=1
)


@settings(deadline=None)
@given(texts_strategy)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(words.starts, words.ends) == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_folded_words_ignore_unicode_case_and_punctuation():
    words = Words.folded(pa.array(["«Éa», l’eau—H2O!"]), digits=True)
    assert words.strings(words.starts, words.ends) == ["éa", "l", "eau", "h2o"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), unique=True))
def test_hash_index_lookup_handles_present_and_missing_keys(numbers):
    keys = mix64(np.array(numbers, np.int64))
    positions = look_up(keys, build_index(keys), mix64(np.arange(301)))
    assert positions.tolist() == [
        numbers.index(n) if n in numbers else -1 for n in range(301)
    ]


def test_split_batch_preserves_row_boundaries():
    batch = pa.record_batch(
        {"text": ["a", None, "b" * 3 * CHUNK_BYTES, "c" * CHUNK_BYTES, ""]}
    )
    chunks = list(split_batch(batch))
    assert len(chunks) == 3 and pa.concat_batches(chunks) == batch


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark):
    docs_df = make_corpus(
        spark, [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, None), (2, None)]
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [(1, "b"), (2, None)]


def test_invalid_utf8_bytes_are_replaced(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(malformed_df).first().text == "a\N{REPLACEMENT CHARACTER}b"


@pytest.mark.parametrize(
    "fan_out", [4096, 1], ids=["a task per bucket", "buckets in turn"]
)
def test_find_shared_tags_detects_shared_words_with_small_buckets(spark, fan_out):
    def extract_keys(texts):
        words = Words(texts)
        return words.hashes, words.rows

    docs = {
        n: f"own{n} own{n} " + "hot " * (n % 3 == 0) + f"pair{n % 50}" * (n < 60)
        for n in range(90)
    }
    texts_df = select_texts(make_corpus(spark, docs))
    tagged_rows = find_shared_tags(
        texts_df, extract_keys, bucket_keys=2, fan_out=fan_out
    ).collect()
    expected = {n: (n % 3 == 0) + (n < 10 or 50 <= n < 60) for n in docs}
    assert {row.doc_id: len(set(row.tags)) for row in tagged_rows} == {
        n: count for n, count in expected.items() if count
    }


def test_tag_aggregation_and_join_share_one_shuffle(spark):
    def extract_keys(texts):
        words = Words(texts)
        return words.hashes, words.rows

    texts_df = select_texts(
        make_corpus(spark, [(1, "a b"), (2, "b c"), (2, "b c"), (3, None), (4, "d")])
    )
    with changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        tagged_df = find_shared_tags(texts_df, extract_keys).join(texts_df, "doc_id")
        plan = get_physical_plan(tagged_df)
    assert "collect_list" in plan and plan.count("Exchange") == 2
    actual = sorted((row.doc_id, len(set(row.tags))) for row in tagged_df.collect())
    assert actual == [(1, 1), (2, 1), (2, 1)]


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 200)), (500, 500)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
    assert sorted(components_df.collect()) == sorted(expected.items())
