"""Split texts into word windows, train zstandard dictionaries on them, and compare compressed sizes.

Each lower-cased word is encoded as a fixed 16-byte code, so a dictionary match saves the same number of bytes
regardless of word length, and a shared stem saves nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from marquee.llm.batches import lengths_to_offsets, concat_ranges
from marquee.llm.words import (
    LOWER_ALPHANUMERIC,
    mix64,
    compute_ngram_hashes,
    split_words,
)

WINDOW_WORDS = 4
_WORD_BYTES = 16
_MIN_DICTIONARY_WORDS = 32
# The trainer drops the first segments it selected to make room for its header, so filler samples supply those segments.
_HEADER_WORDS, _LEAST_WORDS_PER_SEGMENT = 16, 10
_MIN_PADDED_BYTES = 1 << 20


class Windows(NamedTuple):
    """Word ``hashes`` (one row per window, in text order) with each text's window (``per_text``) and ``words`` counts."""

    hashes: np.ndarray
    per_text: np.ndarray
    words: np.ndarray


def split_into_windows(texts: pa.Array) -> Windows:
    """Split each text into non-overlapping windows of word hashes, zero-padding the last window."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    window_counts = -(-words.counts // WINDOW_WORDS)
    hashes = np.zeros((window_counts.sum(), WINDOW_WORDS), np.uint64)
    hashes.ravel()[
        concat_ranges(
            WINDOW_WORDS * lengths_to_offsets(window_counts)[:-1], words.counts
        )
    ] = words.hashes()
    return Windows(hashes, window_counts, words.counts)


def windows_to_bytes(windows: np.ndarray) -> np.ndarray:
    """Encode each window as a single fixed-width binary element."""
    return (
        np.stack([mix64(windows), windows], axis=-1)
        .ravel()
        .view(f"V{WINDOW_WORDS * _WORD_BYTES}")
    )


def train(windows: np.ndarray, ratio: int) -> bytes:
    """Train a zstandard dictionary of the most frequent content, ``ratio`` times smaller than the distinct windows."""
    _, unique_indices = np.unique(
        compute_ngram_hashes(windows.ravel(), WINDOW_WORDS)[::WINDOW_WORDS],
        return_index=True,
    )
    if not len(unique_indices):
        return b""
    dict_size = _WORD_BYTES * (
        max(len(unique_indices) * WINDOW_WORDS // ratio, _MIN_DICTIONARY_WORDS)
        + _HEADER_WORDS
    )
    rng = np.random.default_rng(0)
    filler = [
        rng.bytes(_WORD_BYTES * max(ratio + 1, _LEAST_WORDS_PER_SEGMENT))
        for _ in range(_HEADER_WORDS)
    ]
    samples = [*filler, windows_to_bytes(windows[unique_indices]).tobytes()]
    return zstandard.train_dictionary(
        dict_size, samples, k=_WORD_BYTES, d=8, f=22, split_point=1.0, level=1
    ).as_bytes()


def build_compressors(
    baseline_dict: bytes, toxic_dict: bytes
) -> list[Callable[[bytes], bytes]]:
    """Build two compressors: one with the baseline (non-toxic) dictionary, and one with both dictionaries.

    Compressed sizes must depend only on matches, so literals are not entropy-coded and the dictionaries' entropy tables
    are unused. zstandard sizes its hash table from the dictionary, so small dictionaries are padded to avoid collisions.
    """
    padded_size = max(len(toxic_dict + baseline_dict), _MIN_PADDED_BYTES)
    size_params = {
        "window_log": padded_size.bit_length(),
        "hash_log": padded_size.bit_length() - 1,
    }
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=7, **size_params
    )

    def build_compressor(content: bytes) -> Callable[[bytes], bytes]:
        dictionary = zstandard.ZstdCompressionDict(
            content.rjust(padded_size), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    return [
        build_compressor(baseline_dict),
        build_compressor(toxic_dict + baseline_dict),
    ]


def compute_compression_savings(
    windows: np.ndarray, compressors: list[Callable[[bytes], bytes]]
) -> np.ndarray:
    """Return the bytes saved per window by the second compressor from ``build_compressors`` relative to the first."""
    encoded_windows = windows_to_bytes(windows).tolist()
    baseline_sizes, combined_sizes = (
        np.fromiter(
            map(len, map(compress, encoded_windows)), np.int64, len(encoded_windows)
        )
        for compress in compressors
    )
    return baseline_sizes - combined_sizes
