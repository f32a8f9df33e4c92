"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.arrays import segment_offsets, concat_ranges, segment_sums
from cardsieve.llm.words import Words

_CACHE_SLOTS = 2**22
_CACHE_IDS = 2**24
_PIECES_PER_CALL = 256
# Delimits pieces within a tokenizer call. No piece can contain it, as text is split at its space.
_SEPARATOR = "<| |>"
_PROBE_TEXT = "It's 12  o'clock,\n\n\tsaid  É. \r\nOne   more (word) "


def _build_boundary_table(tokenizer: Tokenizer) -> bytes:
    """Build a byte lookup table with 1 for punctuation never merged with a preceding letter."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None:
        return bytes(256)

    def split(text: str) -> list[str]:
        return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    candidates = set(string.punctuation).difference("'_", *added_tokens)
    boundaries = {
        char
        for char in candidates
        if split(f"a{char}a") == split("a") + split(f"{char}a")
    }
    boundaries = {
        char for char in boundaries if split(f"a{char}") == split("a") + split(char)
    }
    return bytes(chr(byte) in boundaries for byte in range(256))


def _word_ends(tokenizer: Tokenizer, definition: str) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if words are not guaranteed to end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or "ByteLevel" not in str(
        json.loads(definition).get("pre_tokenizer")
    ):
        return None
    if any(symbol + suffix not in vocabulary for symbol in ByteLevel.alphabet()):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    is_word_end[list(tokenizer.get_added_tokens_decoder())] = True
    return is_word_end


class _WordCache:
    """Encodes texts using a cache of pieces, where a piece is a word plus its leading whitespace.

    Byte-level and word-level BPE never merge across piece boundaries, so token ids can be cached
    by piece hash. A slot collision evicts the existing entry, which bounds memory use. If the
    tokenizer allows it, punctuation also starts a piece, so a word is encoded once regardless of
    the punctuation that follows it.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_count = max(self.tokenizer.get_vocab().values()) + 1
        self.tokenizer.add_special_tokens([_SEPARATOR])
        self._marks = _build_boundary_table(self.tokenizer)
        self._word_ends = _word_ends(self.tokenizer, definition)
        self._keys = np.zeros(_CACHE_SLOTS, np.uint64)
        self._places = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._ids = np.zeros(_CACHE_IDS, dtype)
        self._used = 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        boundaries = self._cuts(words)
        spans = self._find(words, boundaries[:-1], boundaries[1:])
        # The last piece of each text is its newline terminator, which maps to the end token.
        piece_offsets = np.searchsorted(boundaries, words.text_offsets)
        spans[piece_offsets[1:] - 1] = 0, 1
        self._ids[0] = end_id
        starts, lengths = spans.T
        return self._ids[concat_ranges(starts, lengths)], segment_sums(
            lengths, np.diff(piece_offsets)
        )

    def _cuts(self, words: Words) -> np.ndarray:
        data, ends = words.data, words.ends
        # Unicode whitespace is a control character or has UTF-8 lead byte C2 or E1 to E3. A run of
        # whitespace must stay in one piece, so never split after any such character.
        maybe_space = (
            (data[ends - 1] < 32)
            | (data[ends - 2] == 0xC2)
            | (data[ends - 3] - 0xE1 < 3)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[ends] = ~maybe_space
        punct_idx = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._marks), bool)
        )
        is_boundary[punct_idx] = (data[punct_idx - 1] | 32) - ord("a") < 26
        is_boundary[words.text_offsets] = is_boundary[words.text_offsets[1:] - 1] = True
        return np.flatnonzero(is_boundary)

    def _find(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each piece's (offset, length) in the token buffer, encoding any cache misses."""
        if self._used > _CACHE_IDS * 0.9:
            self._keys[:], self._used = 0, 1
        keys = words.hash_bytes(starts, ends - starts)
        slots = keys.view(np.int64) & (_CACHE_SLOTS - 1)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        spans[misses] = self._add(words.strings(starts[new_idx], ends[new_idx]))[
            inverse
        ]
        self._keys[slots[new_idx]] = keys[new_idx]
        inserted_idx = new_idx[self._keys[slots[new_idx]] == keys[new_idx]]
        self._places[slots[inserted_idx]] = spans[inserted_idx]
        return spans

    def _add(self, pieces: list[str]) -> np.ndarray:
        is_word = np.array(
            [piece[0] in " \n" and piece[1:].isalpha() for piece in pieces], bool
        )
        is_word &= self._word_ends is not None
        spans = np.empty((len(pieces), 2), np.int32)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_divided),
        ):
            for batch in batched(np.flatnonzero(mask).tolist(), _PIECES_PER_CALL):
                spans[list(batch)] = self._keep(*encode([pieces[i] for i in batch]))
        return spans

    def _encode_words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words without separators, which is much faster, and split at end-of-word tokens.

        Every piece has at least one such token, so if the counts match, each has exactly one.
        """
        token_ids = self._ids_of("".join(pieces))
        word_end_idx = np.flatnonzero(self._word_ends[token_ids])
        if len(word_end_idx) != len(pieces):
            return self._encode_divided(pieces)
        return token_ids, np.diff(word_end_idx, prepend=-1)

    def _encode_divided(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = self._ids_of(_SEPARATOR.join(pieces) + _SEPARATOR)
        is_separator = token_ids == self.tokenizer.token_to_id(_SEPARATOR)
        return (
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

    def _ids_of(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int64)

    def _keep(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        offsets = self._used + segment_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] * 5 // 4)
        self._ids[self._used : offsets[-1]] = token_ids
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], lengths])


class TokenEncoder:
    """A tokenizer broadcast to executors. Its file only needs to exist on the driver.

    A relative ``file`` is resolved against ``TOKENIZER_DIR``. The only special token added is
    ``end_id``, after every text. Tokenizers whose output depends on the previous word are rejected.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int) -> None:
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(
            encoding="utf-8"
        )
        cache = _WordCache(definition, np.dtype("<u4"))
        probe_ids, _ = cache.encode(pa.array([_PROBE_TEXT]), end_id)
        if (
            probe_ids[:-1].tolist()
            != cache.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{file} does not encode each word on its own")
        self.end_id = end_id
        self.id_count = max(end_id + 1, cache.id_count)
        self.dtype = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        # Python workers retain broadcast values between tasks, which keeps the cache warm.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            worker_state["cache"] = _WordCache(worker_state["definition"], self.dtype)
        return worker_state["cache"].encode(texts, self.end_id)
