"""Split a batch of texts into hashed words, operating directly on UTF-8 bytes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    Windows,
    from_binary,
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the concatenated texts, each terminated by a newline. ``starts`` and ``ends``
    are the words' byte offsets in ``data``, and ``counts`` is the number of words per text.
    """

    def __init__(self, texts: pa.Array, byte_map: bytes | None = None) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.text_bytes = from_binary(terminated, np.uint8)
        # Pad the buffer so that an 8-byte read is safe at any offset.
        self._padded = data.tobytes().translate(byte_map) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, len(data))
        self.blank = (self.data == 32) | (self.data - 9 < 5)
        boundaries = np.flatnonzero(np.diff(self.blank, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_offsets = segment_offsets(self.text_bytes)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool) -> "Words":
        """Split texts into lowercase runs of Unicode letters, including digits if ``digits``."""
        char_classes = r"\p{L}\p{M}\p{N}" if digits else r"\p{L}\p{M}"
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), rf"[^\x00-\x7f{char_classes}]", " "
        )
        return cls(normalized, _LETTERS_AND_DIGITS if digits else _LETTERS)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.ends - self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def windows(self, width: int) -> Windows:
        return Windows.over(self.hashes, self.counts, width)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each variable-length byte range in ``data``."""
        u64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        head = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_idx] - 1) >> 3
        range_idx = np.repeat(long_idx, block_counts)
        offsets = concat_ranges(1, block_counts) << 3
        tail = (
            u64_view[starts[range_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        tail = mix64(tail - offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(tail, segment_offsets(block_counts)[:-1])
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Decode the text between each pair of byte offsets."""
        return [
            self._padded[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def phrases(self, start_idx: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join ``lengths`` words (possibly zero) from each starting word with single spaces."""
        keep_mask = ~self.blank
        keep_mask[self.ends] = True
        joined = np.where(self.blank, np.uint8(32), self.data)[keep_mask].tobytes()
        offsets = segment_offsets(self.ends - self.starts + 1)
        bounds = zip(
            offsets[start_idx].tolist(),
            np.maximum(offsets[start_idx + lengths] - 1, 0).tolist(),
        )
        return pa.array([joined[start:end] for start, end in bounds], pa.binary()).view(
            pa.string()
        )

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_offsets))
