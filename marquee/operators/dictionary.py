"""Map each word of an array column through a lookup table."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from marquee.functions.arrays import make_nested_literal, coalesce_to_empty
from marquee.functions.numbers import hash_bucket
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import keep

MAX_INLINE_ENTRIES = 50_000
MAX_INLINE_BYTES = 8 << 20
# Map lookups in Spark are linear scans, so the inlined table is an array of small maps indexed by hash bucket.
_NUM_BUCKETS = 1024


class Dictionary:
    """A lookup table with one row per ``word`` and any number of value columns.

    Tables of up to ``max_inline`` entries are inlined into the query plan as a literal, so lookups need no shuffle.
    Larger tables are joined to the exploded words instead.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._entries = entries
        self._max_inline = max_inline

    @cached_property
    def _inline(self) -> pa.Table | None:
        head = self._entries.limit(self._max_inline + 1).withColumn(
            "_bucket", hash_bucket(_NUM_BUCKETS, "word")
        )
        entries = head.toArrow()
        return (
            entries
            if entries.num_rows <= self._max_inline
            and entries.nbytes <= MAX_INLINE_BYTES
            else None
        )

    @cached_property
    def size(self) -> int:
        """The number of words."""
        return self.entries.count() if self._inline is None else self._inline.num_rows

    @cached_property
    def entries(self) -> DataFrame:
        """The lookup table, materialised so that it is not recomputed on each use."""
        if self._inline is None:
            return keep(self._entries)
        spark = self._entries.sparkSession
        return spark.createDataFrame(
            self._inline.drop_columns("_bucket"), self._entries.schema
        ).coalesce(1)

    def translate(
        self,
        rows: DataFrame,
        key: str,
        words: Column,
        value: str,
        into: str,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add an array column ``into`` holding the ``value`` of each of the ``words``, preserving their order.

        Words without a value map to null, or to themselves with ``keep_unknown``. ``key`` must uniquely identify a row.
        """

        def apply_fallback(lookup_value: Column, word: Column) -> Column:
            return F.coalesce(lookup_value, word) if keep_unknown else lookup_value

        if self._inline is not None:
            maps = self._short_maps(value)
            return rows.withColumn(
                into,
                F.transform(
                    words,
                    lambda word: apply_fallback(
                        maps[hash_bucket(_NUM_BUCKETS, word)][word], word
                    ),
                ),
            )
        exploded = rows.select(key, F.posexplode(words).alias("place", "word"))
        joined = skew_safe_join(
            exploded, self.entries.select("word", value), ["word"], "left"
        )
        entry = F.struct(
            "place", apply_fallback(F.col(value), F.col("word")).alias("value")
        )
        regrouped = joined.groupBy(key).agg(
            F.sort_array(F.collect_list(entry))["value"].alias(into)
        )
        return rows.join(regrouped, key, "left").withColumn(
            into, coalesce_to_empty(F.col(into))
        )

    def _short_maps(self, value: str) -> Column:
        maps = [{} for _ in range(_NUM_BUCKETS)]
        non_null_entries = self._inline.select(["_bucket", "word", value]).drop_null()
        for bucket, word, lookup_value in zip(*non_null_entries.to_pydict().values()):
            maps[bucket][word] = lookup_value
        return make_nested_literal(
            maps, ArrayType(MapType(StringType(), self._entries.schema[value].dataType))
        )
