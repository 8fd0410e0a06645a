"""Join attributes of a subset of documents back to the corpus while shuffling as little text as possible.

Attributes are broadcast if their measured size allows it. Otherwise a Bloom filter of their ids is broadcast instead,
and only the documents that pass it are shuffled. The filter's size is bounded; if the attributes would saturate it,
all documents are shuffled. All three join strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.bloom import BloomFilter
from marquee.llm.documents import (
    DOC_KEY,
    is_broadcastable,
    materialise_with_size,
    key_columns,
    select_keyed_text,
)


@dataclass(frozen=True)
class DocumentAttributes:
    """Materialised attribute ``rows`` that join to documents on ``DOC_KEY``."""

    rows: DataFrame
    id_filter: BloomFilter | None = None

    @classmethod
    def store(
        cls, df: DataFrame, row_bytes: Column | None = None
    ) -> DocumentAttributes:
        """Materialise ``df`` and choose a join strategy. ``row_bytes`` is the size of a row's strings and arrays."""
        materialised, row_count, size_bytes = materialise_with_size(df, row_bytes)
        if is_broadcastable(size_bytes):
            return cls(materialised.hint("broadcast"))
        return cls(
            materialised.hint("merge"), BloomFilter.of(materialised, "doc", row_count)
        )

    def where(self, condition: Column | str) -> DocumentAttributes:
        """Filter the attribute rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """Join each attribute row to the ``doc_id`` and text ``bytes`` of its matching documents."""
        return select_keyed_text(self._suspects(docs)).join(self.rows, DOC_KEY)

    def listed(self, docs: DataFrame) -> DataFrame:
        """Return the documents that have an attribute row (semi join), preserving all columns."""
        return self._suspects(docs).join(
            self.rows, _matches_doc_key(self.rows), "left_semi"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the documents that have no attribute row (anti join), preserving all columns."""
        return self._around_join(
            docs,
            lambda candidates: candidates.join(
                self.rows, _matches_doc_key(self.rows), "left_anti"
            ),
        )

    def attach(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Left join the attributes to ``docs`` as the struct column ``output_col``, which is null if unmatched."""
        attribute_structs = self.rows.select(F.struct("*").alias(output_col))
        return self._around_join(
            docs,
            lambda candidates: candidates.join(
                attribute_structs, _matches_doc_key(F.col(output_col)), "left"
            ),
        )

    def _suspects(self, docs: DataFrame) -> DataFrame:
        return (
            self.id_filter.split(docs, key_columns()[0])[0] if self.id_filter else docs
        )

    def _around_join(
        self, docs: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``join_fn``. Documents rejected by the Bloom filter are read in a second scan and bypass the join."""
        if not self.id_filter:
            return join_fn(docs)
        candidates, unmatched = self.id_filter.split(docs, key_columns()[0])
        return join_fn(candidates).unionByName(unmatched, allowMissingColumns=True)


def _matches_doc_key(attributes: DataFrame | Column) -> Column:
    doc, version = key_columns()
    return (doc == attributes["doc"]) & (version == attributes["version"])
