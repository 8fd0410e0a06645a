"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
# Translation tables for bytes.translate that map every separator to a space.
NON_SPACE = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in range(256))
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = numbers.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the window of ``ngram_size`` hashes starting at each position, padding past the end with zeros."""
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


class TokenizedTexts(NamedTuple):
    """A tokenised batch of texts: word ``i`` is ``data[start[i]:end[i]]``; text ``t`` starts at word ``first[t]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._eight_bytes(self.start, self.end)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        lengths = self.end - self.start
        hashes = mix64(self.heads()) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = self._eight_bytes(
            self.start[word_indices] + byte_offsets, self.end[word_indices]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as a binary array."""
        lengths = self.end[positions] - self.start[positions]
        return build_binary_array(
            self.data[concat_ranges(self.start[positions], lengths)],
            lengths_to_offsets(lengths),
        )

    def _eight_bytes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[start] & _PREFIX_BYTE_MASKS[np.minimum(end - start, 8)]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenise a binary array into words. The array must not contain nulls."""
    raw, offsets = flatten_binary_array(texts)
    padded = np.insert(raw, offsets[:-1], _SPACE).tobytes() + b" " * 8
    data = np.frombuffer(padded.translate(translation_table), np.uint8)
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    start = boundaries[::2] + 1
    end = boundaries[1::2] + 1
    return TokenizedTexts(
        data, start, end, np.searchsorted(start, offsets + np.arange(len(offsets)))
    )
