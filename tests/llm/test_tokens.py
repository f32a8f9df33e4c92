"""Tests for token encoding, the compressed token store, and sequence packing."""

import os
import string
import zlib
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from cardsieve.llm import cutting_stock, queries
from cardsieve.llm.grammar import compress
from cardsieve.llm.packing import assemble_sequences, pack_documents, place_pieces
from cardsieve.llm.token_store import TokenStore
from cardsieve.llm.tokens import TokenEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus, generate_words

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXTS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, n**3)) for n in range(22))],
        start=-4,
    )
)
ROWS = [*reversed(TEXTS.items()), (3, TEXTS[3]), (None, "left out")]


@cache
def tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def encode_text(text, file, end_id):
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoders(spark):
    return {file: TokenEncoder(spark, file, end_id=2) for file in (BYTES, WORDS)}


SPACES = " \n\t\x1c\x85\xa0\N{EM SPACE}\N{OGHAM SPACE MARK}\N{IDEOGRAPHIC SPACE}"
LETTERS = "aΣİ\N{COMBINING ACUTE ACCENT}1'"
fragment_strategy = st.sampled_from(
    [*SPACES, *LETTERS, "'s", "<|", "|>", "<|endoftext|>"]
)


@pytest.mark.parametrize("file", [BYTES, WORDS])
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.lists(fragment_strategy).map("".join), min_size=1))
def test_cached_encoding_matches_reference_tokenizer(encoders, file, texts):
    ids, token_counts = encoders[file].encode(pa.array(texts))
    actual = [
        text_tokens.tolist()
        for text_tokens in np.split(ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == [encode_text(text, file, 2) for text in texts]


punctuation_strategy = st.sampled_from(
    [*string.punctuation, *LETTERS, " ", "\n", " it", "Zz", "é", "</w>"]
)


@pytest.mark.parametrize("file", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(punctuation_strategy | fragment_strategy, max_size=60).map("".join)
)
def test_punctuation_encoding_matches_reference_tokenizer(encoders, file, text):
    assert encoders[file].encode(pa.array([text]))[0].tolist() == encode_text(
        text, file, 2
    )


def test_word_is_tokenized_once_regardless_of_trailing_punctuation(spark, monkeypatch):
    encoder = TokenEncoder(spark, WORDS, end_id=2)
    tokenizer_inputs = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(self, batch, **kwargs):
        tokenizer_inputs.extend(batch)
        return original_encode(self, batch, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    text = "".join(
        f" {word}{punct}" for word in ("sieve", "ladle") for punct in ",.;:!?"
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text, WORDS, 2)
    assert [sorted(line.split()) for line in tokenizer_inputs if "sieve" in line] == [
        ["ladle", "sieve"]
    ]


@pytest.mark.parametrize("change", ["none", "added tokens", "blanks only"])
def test_words_are_split_only_at_tokenizer_boundaries(spark, folder, change):
    custom_tokenizer = Tokenizer.from_str(tokenizer(WORDS).to_str())
    if change == "added tokens":
        custom_tokenizer.add_tokens(["node.js", "zq"])
    if change == "blanks only":
        custom_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    custom_tokenizer.save(f"{folder}/changed.json")
    text = "Try node.js, not zq or İzmir azqa; well-known words."
    ids, _ = TokenEncoder(spark, f"{folder}/changed.json", end_id=2).encode(
        pa.array([text])
    )
    assert ids.tolist() == [
        *custom_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_rejects_tokenizer_that_encodes_first_word_differently(spark, folder):
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    prefix_tokenizer.save(f"{folder}/prefixing.json")
    with pytest.raises(ValueError, match="each word on its own"):
        TokenEncoder(spark, f"{folder}/prefixing.json", end_id=2)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1),
    st.integers(1, 400),
    st.sampled_from([3, 70_000]),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, vocab_size, data):
    noise = np.random.default_rng(repeats).integers(0, vocab_size, 3 * repeats)
    ids = np.concatenate([pattern * repeats, noise, pattern])
    grammar = compress(ids, vocab_size, max_rules=20, min_count=2)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()
    assert len(grammar.left) <= 20


def test_grammar_compression_builds_nested_rules():
    grammar = compress(np.tile([5, 6, 7, 8], 1024), 10, max_rules=100, min_count=2)
    assert len(grammar.symbols) < 20 and grammar.lengths.max() >= 512


def test_token_store_reads_all_or_selected_documents(spark, encoders, folder):
    store = TokenStore(spark, f"{folder}/tokens")
    store.write(make_corpus(spark, ROWS), encoders[BYTES], shard_tokens=3000)
    actual, start = index_by_id(store.read()), 0
    assert actual.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        ids = encode_text(text, BYTES, 2)
        row = actual[doc_id]
        assert (row.start, row.n_tokens, unpack_token_ids(row.ids)) == (
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    assert index_by_id(store.read([-3, -1, 20, 999])) == {
        n: actual[n] for n in (-3, -1, 20)
    }
    assert (
        sum(len(shard.symbols) for shard in store.table("shards").collect())
        < 1.5 * start
    )


def test_token_store_is_empty_for_empty_corpus(spark, encoders, folder):
    store = TokenStore(spark, f"{folder}/tokens")
    store.write(make_corpus(spark, []), encoders[BYTES])
    assert store.read().isEmpty()


@settings(deadline=None)
@given(st.lists(st.floats(-1, 1), min_size=1, max_size=6))
def test_knapsack_finds_highest_value_pattern(prices):
    prices, sizes = np.array(prices), np.arange(1, len(prices) + 1)
    patterns = np.array(
        list(product(*(range(len(prices) // size + 1) for size in sizes)))
    )
    best = cutting_stock.find_best_pattern(prices)
    assert best @ sizes <= len(prices)
    assert best @ prices == pytest.approx(
        max(patterns[patterns @ sizes <= len(prices)] @ prices)
    )


def test_lp_relaxation_matches_textbook_example():
    """Chvátal, "Linear Programming", chapter 13: LP optimum 452.25 rolls, integer optimum 453."""
    demand = np.zeros(100, np.int64)
    demand[[44, 35, 30, 13]] = 97, 610, 395, 211
    assert cutting_stock.solve_relaxation(demand).repeats.sum() == pytest.approx(452.25)
    assert cutting_stock.solve(demand).repeats.sum() <= 454


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_rounded_patterns_meet_demand_exactly(demand):
    patterns, repeats = cutting_stock.solve(np.array(demand))
    assert (repeats @ patterns).tolist() == demand
    assert (patterns @ np.arange(1, len(demand) + 1) <= len(demand)).all()


def validate_and_count_sequences(pieces, lengths, capacity):
    """Assert that pieces have no gaps or overlaps per document or sequence; return the sequence count."""
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == doc_offsets[piece.doc_id]
            and piece.doc_tokens == lengths[piece.doc_id]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id] and piece.length > 0
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == lengths and max(sequence_offsets.values()) <= capacity
    assert sorted(sequence_offsets) == list(range(len(sequence_offsets)))
    return len(sequence_offsets)


def test_packing_does_not_split_documents_that_fit_exactly(spark):
    lengths = dict(enumerate([40, 24, 56, 8, 32] * 40))
    lengths_df = spark.createDataFrame(lengths.items(), ["doc_id", "doc_tokens"])
    pieces = place_pieces(lengths_df, 64).collect()
    assert validate_and_count_sequences(pieces, lengths, 64) == 100 and len(
        pieces
    ) == len(lengths)


def test_packing_splits_documents_to_avoid_excess_padding(spark):
    lengths_df = spark.range(30_000).selectExpr("id AS doc_id", "40 AS doc_tokens")
    pieces = place_pieces(lengths_df, 64).collect()
    assert (
        validate_and_count_sequences(pieces, dict(lengths_df.collect()), 64)
        == 30_000 * 40 // 64
    )


def test_assembled_sequences_contain_document_token_ids(spark, encoders):
    packed_df = pack_documents(make_corpus(spark, ROWS), encoders[WORDS], capacity=256)
    tokens_by_doc = {
        doc_id: encode_text(text, WORDS, 2) for doc_id, text in TEXTS.items()
    }
    pieces = packed_df.collect()
    n_sequences = validate_and_count_sequences(
        pieces, {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}, 256
    )
    expected = np.full((n_sequences, 256), 77)
    for piece in pieces:
        ids = tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        expected[piece.sequence_id, piece.offset : piece.offset + piece.length] = ids
    sequences = assemble_sequences(packed_df, pad_id=77, capacity=256).collect()
    assert [unpack_token_ids(row.ids) for row in sorted(sequences)] == expected.tolist()


def test_sequence_packing_query_has_low_padding_overhead(spark, tiny_data, tiny_texts):
    tokens_by_doc = {
        doc_id: np.array(encode_text(text, WORDS, 1), "<u4")
        for doc_id, text in tiny_texts.items()
    }
    lengths = {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    pieces = queries.sequence_packing(spark, tiny_data).collect()
    assert (
        validate_and_count_sequences(pieces, lengths, 2048)
        <= 1.01 * sum(lengths.values()) / 2048 + 1
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_compressed_tokens_query_returns_every_document(spark, tiny_data, tiny_texts):
    expected, start = [], 0
    for doc_id in sorted(tiny_texts):
        ids = np.array(encode_text(tiny_texts[doc_id], BYTES, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.compressed_tokens(spark, tiny_data).collect()) == expected
