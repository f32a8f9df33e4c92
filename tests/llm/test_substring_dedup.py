import hashlib
import random

import pyarrow as pa
import pytest

from cardsieve.llm import queries, substring_dedup, suffix_tree
from cardsieve.llm.prefix_plan import plan_prefixes
from cardsieve.llm.substring_dedup import (
    SubstringDedup,
    _deep_nodes,
    _leaves,
    _filter_shared_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    apply_random_edits,
    generate_words,
    split_words,
)


def brute_force_dedup(texts, window_size):
    """Return each document's words after removing n-grams that occur in an earlier document."""
    first_seen, kept_words = {}, {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for i in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[i : i + window_size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window_size))
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words


def assert_matches_brute_force(spark, texts, dedup):
    actual = index_by_id(dedup.remove(make_corpus(spark, texts)))
    expected = brute_force_dedup(texts, dedup.min_words)
    assert {doc_id: split_words(row.text) for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (
            row.n_words
            == len(split_words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )


def test_deduplicates_copies_passages_and_edge_cases_with_skewed_prefixes(spark):
    passage = generate_words(0, 60)
    long_doc = generate_words(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(apply_random_edits(long_doc, 5, 0)[-900:]),
    ]
    texts += [
        " ".join(generate_words(n + 2, n % 9) + apply_random_edits(passage, n % 4, n))
        for n in range(150)
    ]
    texts += [" ".join(long_doc[100 : 100 + length]) for length in (12, 13, 14)]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    assert_matches_brute_force(
        spark, dict(zip(ids, texts)), SubstringDedup(group_suffixes=50)
    )


def test_removes_duplicate_body_after_skewed_prefix(spark):
    prefix = generate_words(0, 13)
    texts = [[*prefix, f"page{n}", *generate_words(n + 1, 20)] for n in range(150)]
    texts.append(["la"] * 300 + generate_words(200, 20))
    texts += [
        words if n % 2 else [f"head{n}", *words, f"tail{n}"]
        for n, words in enumerate(texts)
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    assert_matches_brute_force(spark, texts, SubstringDedup(group_suffixes=50))


@pytest.mark.parametrize(("min_words", "lookahead"), [(9, 4), (1, 0)])
def test_removes_nested_and_overlapping_repeats_in_two_word_vocabulary(
    spark, min_words, lookahead
):
    rng = random.Random(3)
    texts = {
        n: " ".join(rng.choices("ab", [3, 1], k=rng.randrange(30))) for n in range(80)
    }
    assert_matches_brute_force(spark, texts, SubstringDedup(min_words, lookahead, 30))


def test_suffix_tree_reports_only_maximal_repeats():
    leaves = pa.RecordBatch.from_pylist(
        [
            dict(path=path, stretch=doc_id, start=start, stop=6, before=before)
            | dict(first_doc=doc_id, last_doc=doc_id)
            for path, doc_id, start, before in [
                ("a b c x", 1, 1, 11),
                ("a b c y", 2, 1, 22),
                ("b c x", 1, 2, 33),
                ("b c y", 2, 2, 33),
            ]
        ]
    )
    single_row_batches = (leaves.slice(i, 1) for i in range(4))
    subtrees = list(suffix_tree.group_subtrees(single_row_batches, 2, 4))
    assert [branch_depths.tolist() for _, branch_depths in subtrees] == [[0, 3], [0, 2]]
    repeats = [
        pa.table(suffix_tree.find_maximal_repeats(*subtree, 2, 4)).to_pylist()
        for subtree in subtrees
    ]
    assert repeats == [[{"stretch": 2, "start": 1, "stop": 4, "source_doc_id": 1}], []]


def test_leaves_omit_prefix_words_but_yield_full_repeats(spark):
    passage = [f"word{n}" for n in range(17)]
    texts = [
        passage,
        ["head", *passage[:15], "tail"],
        ["other", *passage[1:13]],
        passage[3:],
    ]
    spans_df = spark.createDataFrame(
        [(n, n, 9, " ".join(words)) for n, words in enumerate(texts)],
        "stretch bigint, first_doc bigint, last_doc bigint, text string",
    )
    shared_spans_df = _filter_shared_spans(spans_df, 13)
    plan = plan_prefixes(spans_df, 13, 1000)
    leaves_df = _leaves(shared_spans_df, plan, depth=16, wave=0, waves=1)
    (path_column,) = [name for name, dtype in leaves_df.dtypes if dtype == "string"]
    leaves_by_start = index_by_id(leaves_df.filter("stretch = 0"), "start")
    assert [len(leaves_by_start[start][path_column].split()) for start in range(5)] == [
        3,
        3,
        2,
        1,
        0,
    ]
    assert sorted(_deep_nodes(leaves_df, 13, 16).collect()) == [
        (1, 1, 16, 0),
        (3, 0, 14, 0),
    ]


def test_suffixes_shared_only_by_exact_duplicates_skip_suffix_tree(spark, monkeypatch):
    leaf_counts = []

    def deep_nodes_spy(leaves_df, *args):
        leaf_counts.append(leaves_df.count())
        return _deep_nodes(leaves_df, *args)

    monkeypatch.setattr(substring_dedup, "_deep_nodes", deep_nodes_spy)
    words = [f"word{n}" for n in range(100)]
    texts = {
        1: " ".join(words[40:54]),
        2: " ".join(words),
        3: " ".join(words),
        4: None,
        5: "",
    }
    assert_matches_brute_force(spark, texts, SubstringDedup())
    assert leaf_counts == [4]


def test_finds_repeats_when_another_prefix_ends_in_control_character(spark):
    # Synthetic corrupt text: the control character sorts before the space that separates words.
    endings = ["x", "x y", "x y", "x\x01", "x\x01"]
    texts = {
        n: " ".join([*generate_words(0, 12), ending])
        for n, ending in enumerate(endings)
    }
    assert_matches_brute_force(spark, texts, SubstringDedup())


def test_repeats_report_source_doc_with_nulls_duplicate_ids_and_empty_texts(spark):
    passage = [f"word{n}" for n in range(40)]
    full_text = " ".join(passage)
    excerpt = " ".join(passage[10:24])
    rows = [
        (1, excerpt),
        (2, full_text),
        (2, full_text),
        (3, f"head {full_text}"),
        (3, None),
    ]
    rows += [(None, full_text), (4, None), (5, ""), (6, " ".join(passage[-13:]))]
    docs_df = make_corpus(spark, rows)
    assert sorted(SubstringDedup().repeats(docs_df).collect()) == [
        (2, 10, 24, 1),
        (3, 1, 41, 2),
        (3, 11, 25, 1),
        (6, 0, 13, 2),
    ]
    assert SubstringDedup().remove(docs_df.limit(0)).collect() == []


def test_clean_preserves_whitespace_and_schema_and_long_repeat_is_single_span(spark):
    shared_text = " ".join(generate_words(5, 40))
    rows = [
        (1, shared_text),
        (1, shared_text),
        (2, f"a\n\nb {shared_text}\tc  d"),
        (3, shared_text),
    ]
    rows += [(4, None), (None, "e")]
    docs_df = make_corpus(spark, rows)
    cleaned_df = SubstringDedup().clean(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: shared_text,
        2: "a\n\nb c  d",
        4: None,
    }
    assert SubstringDedup().repeats(docs_df.filter("doc_id < 3")).collect() == [
        (2, 2, 42, 1)
    ]


def test_query_returns_sha256_of_kept_words(spark, tiny_data, tiny_texts):
    actual = index_by_id(queries.substring_dedup(spark, tiny_data))
    assert {doc_id: row.kept_sha256 for doc_id, row in actual.items()} == {
        doc_id: hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        for doc_id, kept_words in brute_force_dedup(tiny_texts, 13).items()
    }
