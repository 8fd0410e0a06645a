"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005), pooled per document.

Every word has a fixed, sparse, random index vector. Its learned vector is the sum of the index vectors of adjacent
words across the corpus, so words that appear in similar contexts get similar vectors. Training takes one scan, and
the sums are integers, so the result does not depend on partitioning.

A word is a run of bytes other than ASCII whitespace. It has two features, each with its own vector: its surface form
and its shape, which encodes its character classes, its length, and whether it repeats earlier words. Forms are hashed
into a fixed-size table, so every word has a vector regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_parent_indices,
    iter_chunks,
    find_run_boundaries,
    values,
)
from marquee.llm.documents import text_bytes
from marquee.llm.words import (
    GOLDEN_GAMMA,
    NON_SPACE,
    TokenizedTexts,
    mix64,
    split_words,
)

# Character classes: lowercase, uppercase, digit, non-ASCII, period, other sentence terminators, clause separators, other.
_CHAR_CLASS_MEMBERS = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b".",
    b"!?",
    b",;:",
)
_CHAR_CLASSES = np.array(
    [
        next(
            (idx for idx, members in enumerate(_CHAR_CLASS_MEMBERS) if byte in members),
            7,
        )
        for byte in range(256)
    ]
)
_LENGTH_CLASSES = np.array([0, 0, 1, 1, *[2] * 12, 3])
# Character classes of the first, middle and last byte, times four length classes, times four repetition states.
_NUM_WORD_SHAPES = 8**3 * 4 * 4
_ROWS_PER_BLOCK = 128
_TABLES_PER_REDUCE = 256
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class RandomIndex:
    """Random indexing model with ``forms`` hash buckets, ``dimensions`` per vector and ``nonzeros`` per index vector."""

    forms: int = 1 << 15
    dimensions: int = 64
    nonzeros: int = 2

    def __post_init__(self) -> None:
        if (
            self.forms < 1
            or not 1 <= self.dimensions <= 2048
            or not 1 <= self.nonzeros <= 4
        ):
            raise ValueError(
                "Expected forms >= 1, 1 <= dimensions <= 2048 and 1 <= nonzeros <= 4."
            )

    def learn(self, docs: DataFrame) -> np.ndarray:
        """Learn a unit vector for each word shape and form from the ``text`` column. Unused rows are zero."""
        num_blocks = -(-(_NUM_WORD_SHAPES + self.forms) // _ROWS_PER_BLOCK)
        block_size = _ROWS_PER_BLOCK * self.dimensions

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_blocks, block_size), np.int64)
            for batch in iter_chunks(batches, "bytes"):
                self._add_neighbours(
                    sums.ravel(), split_words(batch["bytes"], NON_SPACE)
                )
            for block in np.flatnonzero(sums.any(axis=1)):
                yield _pack_sums(block, sums[block])

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block_size, np.int64)
            for batch in batches:
                total += sum(_unpack_sums(batch, block_size))
            yield _pack_sums(batch["block"][0].as_py(), total)

        schema = "block long, sums binary"
        reduce_group = F.floor(F.spark_partition_id() / _TABLES_PER_REDUCE)
        partial_sums = docs.select(text_bytes().alias("bytes")).mapInArrow(
            compute_partial_sums, schema
        )
        merged_sums = (
            partial_sums.withColumn("part", reduce_group)
            .groupBy("block", "part")
            .applyInArrow(merge_sums, schema)
        )
        total = merged_sums.groupBy("block").applyInArrow(merge_sums, schema).toArrow()
        sums = np.zeros((num_blocks, block_size))
        for batch in total.to_batches():
            sums[values(batch, "block")] = _unpack_sums(batch, block_size)
        # Square-root damping keeps the most frequent context words from dominating the vector.
        damped = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(-1, self.dimensions)
        return (
            damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
        ).astype(np.float32)

    def pooled(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return each text's mean shape vector, mean form vector and log word count, concatenated."""
        words = split_words(texts, NON_SPACE)
        text_idx = lengths_to_parent_indices(words.counts)
        feature_rows = self._rows(words)
        sums = np.zeros((len(texts), len(feature_rows), self.dimensions))
        for start in range(0, len(text_idx), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            run_starts = find_run_boundaries(text_idx[batch_slice])[:-1]
            for feature, row_idx in enumerate(feature_rows):
                sums[text_idx[batch_slice][run_starts], feature] += _sum_runs(
                    vectors.take(row_idx[batch_slice], axis=0), run_starts
                )
        means = sums.reshape(len(texts), -1) / np.maximum(words.counts, 1)[:, None]
        return np.column_stack([means, np.log1p(words.counts)])

    def _rows(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector table row indices of each word's shape and form."""
        hashes = words.hashes()
        text_idx = lengths_to_parent_indices(words.counts)
        lengths = words.end - words.start
        salted_hashes = hashes + mix64(text_idx)
        bigrams = salted_hashes + GOLDEN_GAMMA * np.where(
            np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
        )
        is_new_bigram = np.zeros(len(bigrams), bool)
        is_new_bigram[np.unique(bigrams, return_index=True)[1]] = True
        shape = 2 * ~is_new_bigram + (np.diff(salted_hashes, prepend=np.uint64(0)) == 0)
        shape = shape * 4 + _LENGTH_CLASSES.take(lengths, mode="clip")
        for position in (words.start, words.start + lengths // 2, words.end - 1):
            shape = shape * 8 + _CHAR_CLASSES[words.data[position]]
        return shape, _NUM_WORD_SHAPES + (hashes % np.uint64(self.forms)).astype(
            np.int64
        )

    def _add_neighbours(self, sums: np.ndarray, words: TokenizedTexts) -> None:
        """Add adjacent words' index vectors to ``sums`` in place, using separate vectors for left and right context."""
        bigram_starts = np.flatnonzero(
            np.diff(lengths_to_parent_indices(words.counts)) == 0
        )
        for row_idx in self._rows(words):
            for side, (target, context) in enumerate(
                [(bigram_starts, bigram_starts + 1), (bigram_starts + 1, bigram_starts)]
            ):
                random_bits = (
                    mix64(2 * row_idx[context] + side)
                    .view(np.uint16)
                    .reshape(-1, 4)[:, : self.nonzeros]
                )
                flat_idx = (row_idx[target] * self.dimensions)[:, None] + (
                    random_bits >> 1
                ) % self.dimensions
                np.add.at(
                    sums,
                    flat_idx.ravel(),
                    (random_bits & 1).astype(np.int64).ravel() * 2 - 1,
                )


def _sum_runs(vectors: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    return np.array(
        [run.sum(axis=0, dtype=np.float64) for run in np.split(vectors, run_starts[1:])]
    )


def _pack_sums(block: int, sums: np.ndarray) -> pa.RecordBatch:
    """Serialise a block of sums using the smallest integer type that fits; most blocks need one byte per value."""
    downcast = sums.astype(np.min_scalar_type(-np.abs(sums).max() - 1))
    return pa.record_batch(
        {
            "block": [int(block)],
            "sums": build_binary_array(downcast, np.array([0, len(sums)])),
        }
    )


def _unpack_sums(batch: pa.RecordBatch, block_size: int) -> list[np.ndarray]:
    data, offsets = flatten_binary_array(batch["sums"])
    return [
        packed.view(f"<i{len(packed) // block_size}").astype(np.int64)
        for packed in np.split(data, offsets[1:-1])
    ]
