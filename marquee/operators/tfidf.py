"""TF-IDF over unigrams and bigrams.

Terms are counted within each row, so fitting shuffles one pre-aggregated row per term and weighting needs no
shuffle. ``pyspark.ml`` does not offer this IDF formula, sublinear term frequencies, or deterministic tie-breaking at
the vocabulary size limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import l2_norm, let, array_value_counts
from marquee.functions.text import append_bigrams
from marquee.operators.dictionary import MAX_INLINE_ENTRIES, Dictionary
from marquee.operators.ranking import top_n_rows
from marquee.operators.staging import with_column_no_inline


@dataclass(frozen=True)
class TfidfSettings:
    """Vocabulary limits, and whether to apply sublinear (logarithmic) term frequency scaling."""

    max_terms: int = 10_000
    min_documents: int = 2
    max_document_share: float = 0.8
    sublinear: bool = True


@cache
def _count_ngrams() -> Column:
    return array_value_counts(append_bigrams(F.col("tokens")))


def count_terms(documents: DataFrame) -> DataFrame:
    """Replace the ``tokens`` array with the distinct ``terms`` in ascending order and their ``term_counts``."""
    with_counts = with_column_no_inline(documents, "_tally", _count_ngrams())
    return with_counts.withColumns(
        {"terms": F.col("_tally.items"), "term_counts": F.col("_tally.counts")}
    ).drop("tokens", "_tally")


def fit_vocabulary(
    term_counts_df: DataFrame, document_count: int, settings: TfidfSettings
) -> DataFrame:
    """Select the most frequent terms whose document frequency is within the configured limits.

    Columns: term_id (1-based), term, doc_count, total_count and the smoothed idf.
    """
    max_documents = math.floor(
        Fraction(str(settings.max_document_share)) * document_count
    )
    candidates = (
        term_counts_df.select(F.inline(F.arrays_zip("terms", "term_counts")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.count("*").alias("doc_count"), F.sum("term_counts").alias("total_count"))
        .where(F.col("doc_count").between(settings.min_documents, max_documents))
    )
    top_terms = top_n_rows(
        candidates, [F.desc("total_count"), "term"], settings.max_terms, rank="term_id"
    )
    return top_terms.withColumn(
        "idf", F.log((1 + document_count) / (1 + F.col("doc_count"))) + 1
    )


@cache
def _in_vocabulary_terms() -> Column:
    return F.filter(
        F.arrays_zip("terms", "term_counts", "_entries"),
        lambda term: term["_entries"].isNotNull(),
    )


@cache
def _normalised_weights(sublinear: bool) -> Column:
    def tfidf_weight(term: Column) -> Column:
        count = term["term_counts"]
        return (1 + F.log(count) if sublinear else count) * term["_entries"]["idf"]

    def l2_normalise(weights: Column) -> Column:
        return let(
            l2_norm(weights),
            lambda norm: F.transform(weights, lambda weight: weight / norm),
        )

    return let(F.transform("_known", tfidf_weight), l2_normalise)


class Vocabulary:
    """Computes TF-IDF vectors for documents from the output of ``fit_vocabulary``."""

    def __init__(
        self,
        terms: DataFrame,
        sublinear: bool = True,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        entry = F.struct("term_id", "idf").alias("entry")
        entries = terms.select(
            F.col("term").alias("word"), entry, "doc_count", "total_count"
        )
        self._dictionary = Dictionary(entries, max_inline)
        self._sublinear = sublinear

    @property
    def size(self) -> int:
        return self._dictionary.size

    @property
    def terms(self) -> DataFrame:
        return self._dictionary.entries.select(
            "entry.term_id",
            F.col("word").alias("term"),
            "doc_count",
            "total_count",
            "entry.idf",
        )

    def weigh(self, term_counts_df: DataFrame, key_col: str) -> DataFrame:
        """Filter ``terms`` and ``term_counts`` to the vocabulary and add ``term_ids`` and L2-normalised ``weights``."""
        with_entries = self._dictionary.translate(
            term_counts_df, key_col, F.col("terms"), "entry", "_entries"
        )
        vector_columns = {
            "terms": F.col("_known.terms"),
            "term_counts": F.col("_known.term_counts"),
            "term_ids": F.col("_known._entries.term_id"),
            "weights": _normalised_weights(self._sublinear),
        }
        return (
            with_column_no_inline(with_entries, "_known", _in_vocabulary_terms())
            .withColumns(vector_columns)
            .drop("_entries", "_known")
        )
