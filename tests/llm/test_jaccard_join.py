import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import queries
from cardsieve.llm.arrays import mix64
from cardsieve.llm.jaccard_join import JaccardJoin
from cardsieve.llm.part_enum import Signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    apply_random_edits,
    generate_words,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def assert_components(actual_df, texts, width=5, threshold=0.75):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_similar_pairs(sets, threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    assert {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in index_by_id(actual_df).items()
    } == {doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in sets}


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate groups spanning band boundaries, sliding windows and edge cases."""
    samples = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "b a", "É", "é"]
    for length, copies in [(9, 8), (20, 12), (36, 12), (132, 120), (5000, 4)]:
        original = generate_words(length, length)
        samples += [
            " ".join(apply_random_edits(original, n % 5 * (1 + length // 100), n))
            for n in range(copies)
        ]
    source_words = generate_words(7, 160)
    samples += [
        " ".join(source_words[start : start + 60]) for start in range(0, 100, 8)
    ]
    return dict(zip(random.Random(0).sample(range(-999, 999), len(samples)), samples))


def test_components_match_brute_force_when_clusters_span_many_tiles(spark, texts):
    assert_components(
        JaccardJoin(block_sets=3).components(make_corpus(spark, texts)), texts
    )


def test_pairs_returns_all_edges_between_equivalence_classes(spark, texts):
    rng = random.Random(1)
    texts = texts | {
        1000 + n: " ".join(rng.choices("abc", k=n % 9)) for n in range(150)
    }
    edges_df, classes_df = JaccardJoin(0.5, shingle_words=2, block_sets=30).pairs(
        make_corpus(spark, texts)
    )
    sets = {doc_id: shingles(text, 2) for doc_id, text in texts.items()}
    class_ids = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    assert {
        doc_id: row.class_id for doc_id, row in index_by_id(classes_df).items()
    } == {
        doc_id: class_ids.get(shingle_set, doc_id)
        for doc_id, shingle_set in sets.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in class_ids.items()}, 0.5
    )
    assert sorted(edges_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


@settings(deadline=None, max_examples=500)
@given(st.integers(1, 200), st.integers(1, 10), st.floats(0, 1), st.integers(1, 2**40))
def test_sets_at_exact_threshold_share_a_signature(
    intersection_size, threshold_tenths, left_fraction, offset
):
    threshold = Fraction(threshold_tenths, 10)
    union = mix64(offset + np.arange(int(intersection_size / threshold)))
    num_left_only = int((len(union) - intersection_size) * left_fraction)
    left = union[: num_left_only + intersection_size]
    right = union[num_left_only:]
    sizes = np.array([len(left), len(right)])
    keys, row_indices = Signatures.of(np.append(left, right), sizes, threshold).filled()
    assert set(keys[row_indices == 0]) & set(keys[row_indices == 1])


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    rows = [
        (1, "a b c d e f g"),
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (None, "a b c d e"),
    ]
    rows += [(3, "a b c d e f")]
    actual = index_by_id(JaccardJoin().components(make_corpus(spark, rows)))
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(0)


def test_query_matches_brute_force(spark, tiny_data, tiny_texts):
    assert_components(queries.jaccard_components(spark, tiny_data), tiny_texts)
