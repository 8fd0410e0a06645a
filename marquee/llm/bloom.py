"""Bounded-size Bloom filter, applied with broadcast joins to filter rows before a shuffle.

Each value sets three bits of one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
Words are grouped into pages to keep the broadcast table's row count low.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.staging import keep

MAX_BITS = 1 << 28
# The false positive rate is about 16% at the minimum bits per value and under 1% at the maximum.
_LEAST_BITS_PER_VALUE = 4
_MOST_BITS_PER_VALUE = 16
_WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``page_count`` pages. ``pages`` stores only those with at least one bit set."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, rows: DataFrame, column: str, count: int) -> BloomFilter | None:
        """Build a filter from the ``count`` values of a bigint column, or return ``None`` if they would saturate it."""
        if count * _LEAST_BITS_PER_VALUE > MAX_BITS:
            return None
        page_count = max(
            math.ceil(
                min(count * _MOST_BITS_PER_VALUE, MAX_BITS) / (64 * _WORDS_PER_PAGE)
            ),
            1,
        )
        positions = rows.select(*_place(F.col(column), page_count)).toDF(
            "page", "word", "mask"
        )
        word_masks = positions.groupBy("page", "word").agg(
            F.bit_or("mask").alias("mask")
        )
        sparse_pages = word_masks.groupBy("page").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("masks")
        )
        word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
        dense_words = F.transform(
            word_indices, lambda i: F.coalesce(F.col("masks")[i], F.lit(0))
        )
        return cls(
            keep(sparse_pages.select("page", dense_words.alias("words"))), page_count
        )

    def split(self, rows: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches, without a shuffle."""
        page, word, mask = _place(value, self.page_count)
        pages = F.broadcast(self.pages)
        might_contain = (page == pages["page"]) & (
            F.bitwise_not(pages["words"][word]).bitwiseAND(mask) == 0
        )
        return rows.join(pages, might_contain, "left_semi"), rows.join(
            pages, might_contain, "left_anti"
        )


def _place(value: Column, page_count: int) -> tuple[Column, Column, Column]:
    """Return a value's page index, word index and bit mask, each derived from separate bits of a single hash."""
    hashed = F.xxhash64(value)
    word, *bits = (
        F.pmod(F.shiftright(hashed, 6 * i), F.lit(64)).cast("int") for i in range(4)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits
    )
    return (
        F.pmod(F.shiftright(hashed, 24), F.lit(page_count)),
        word,
        first.bitwiseOR(second).bitwiseOR(third),
    )
