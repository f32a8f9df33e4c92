import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import queries
from cardsieve.llm.alignment import GAP, MATCH, MISMATCH, align
from cardsieve.llm.decontamination import Decontaminator
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus, generate_words


def benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(query, passage):
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for i, a in enumerate(query):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference_smith_waterman(query, passage):
    score, start, stop = align(np.array(query), np.array(passage))
    assert (
        score
        == reference_alignment_score(query, passage)
        == reference_alignment_score(query, passage[start:stop])
    )


def test_flags_edited_copies_but_not_short_quotations(spark):
    item = generate_words(1, 40)
    other_item = generate_words(2, 20)
    filler = generate_words(3, 50)
    edited_item = [word if i % 5 else "changed" for i, word in enumerate(item)]
    contaminated = {
        1: filler + item + filler,
        2: [f"«{word.upper()}»," for word in item],
        3: filler + edited_item,
        4: item[:12] + filler[:3] + item[12:25] + item[28:],
        5: generate_words(4, 200_000) + item[5:19],
        6: other_item + filler + item[:6] + filler * 4 + item,
        **{doc_id: edited_item for doc_id in range(100, 130)},
    }
    clean = {7: filler + item[:7], 8: item[::-1], 9: filler}
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in (contaminated | clean).items()
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, start=20), rows[0], (None, " ".join(item))]
    items = {
        12: " ".join(item),
        11: " ".join(item),
        13: " ".join(other_item),
        14: None,
        15: "la la",
    }

    leaks = (
        Decontaminator()
        .leaks(make_corpus(spark, rows), benchmark(spark, items))
        .collect()
    )
    expected = [
        (6, 13),
        (20 + EDGE_CASE_TEXTS.index("la " * 3000), 15),
        *((n, 11) for n in contaminated),
    ]
    assert sorted(leak[:2] for leak in leaks) == sorted(expected)
    matches = {leak.doc_id: leak[3:] for leak in leaks if leak.item_id == 11}
    assert matches[1] == (1.0, 50, 90) and matches[6] == (1.0, 276, 316)
    assert matches[3] == ((32 * MATCH + 7 * MISMATCH) / (40 * MATCH), 51, 90)


def test_template_only_match_must_meet_score_threshold(spark):
    template = generate_words(5, 15)
    items = {
        n: " ".join(template + [f"q{n}", *generate_words(n + 10, 10)]) for n in range(6)
    }
    docs_df = make_corpus(
        spark, {1: " ".join(template), 2: items[4], 3: " ".join(template[:12])}
    )
    cleaned_df = Decontaminator().clean(docs_df, benchmark(spark, items))
    assert cleaned_df.collect() == docs_df.filter("doc_id = 3").collect()


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = generate_words(6, 30)
    items = {n: [*passage, f"q{n}", f"a{n}", f"b{n}"] for n in range(70)}
    docs = {1: passage, 2: [*passage, "x", "a7", "b7"], 3: items[9], 4: passage[:12]}
    leaks_df = Decontaminator().leaks(
        make_corpus(spark, {n: " ".join(words) for n, words in docs.items()}),
        benchmark(spark, {n: " ".join(words) for n, words in items.items()}),
    )
    assert sorted(leak[:3] for leak in leaks_df.collect()) == [
        (doc_id, item_id, reference_alignment_score(item, docs[doc_id]))
        for doc_id in (1, 2, 3)
        for item_id, item in items.items()
    ]


def test_detects_short_items_and_items_of_frequent_words(spark):
    items = {
        1: "漢字の文",
        2: "zork blip",
        3: "la li li la",
        4: "la " * 12,
        5: "...",
        6: "",
    }
    docs = {
        1: "x「漢字の文」y",
        2: "x Zork, blip!",
        3: "x la li li la",
        4: "x " + "la " * 8,
    }
    docs |= {5: "blip zork", 6: "blip", 7: "la " * 7, 8: "la li " * 200_000, 9: "..."}
    leaks_df = Decontaminator().leaks(make_corpus(spark, docs), benchmark(spark, items))
    assert sorted(leaks_df.drop("score").collect()) == [
        (1, 1, 1.0, 1, 2),
        (2, 2, 1.0, 1, 3),
        (3, 3, 1.0, 1, 5),
        (4, 4, 8 / 12, 1, 9),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = make_corpus(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    assert Decontaminator().clean(docs_df, benchmark(spark, [])).count() == len(
        EDGE_CASE_TEXTS
    )


def test_query_flags_documents_containing_benchmark_items(spark, tiny_data, tiny_texts):
    items = pq.read_table(f"{tiny_data}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(item.split()) for item in items]
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in tiny_texts.items()}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    actual = index_by_id(queries.benchmark_decontamination(spark, tiny_data))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
