"""Sparse vectors and helpers for their similarity search results.

Identical query vectors are deduplicated, and only as many identical items are indexed as fit in one match list. A
group of duplicates therefore costs only a few rows, regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import take_first, coalesce_to_empty
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import top_n_per_group
from marquee.operators.staging import materialise_with_metrics


@dataclass(frozen=True)
class Vectors:
    """Materialised rows with an ``id``, ``term_ids``, ``weights`` and a ``fingerprint`` shared by identical vectors.

    The statistics ``count``, ``entries`` and ``squared_sizes`` (a sum) are used to size the search and choose its plan.
    ``traits`` lists the additional columns that the search needs and the fingerprint includes.
    """

    rows: DataFrame
    count: int
    entries: int
    squared_sizes: int
    traits: tuple[str, ...] = ()

    @classmethod
    def kept(cls, df: DataFrame) -> Vectors:
        """Fingerprint and materialise rows of ``id``, ``term_ids`` and ``weights``, preserving any other columns."""
        vector_cols = [F.col("term_ids"), F.col("weights")]
        fingerprint = F.concat_ws(
            ":",
            F.hex(F.xxhash64(*vector_cols)),
            F.hex(F.xxhash64(*reversed(vector_cols))),
        )
        return cls._measured(df.withColumn("fingerprint", fingerprint), ())

    @classmethod
    def _measured(cls, df: DataFrame, traits: tuple[str, ...]) -> Vectors:
        size = F.size("term_ids").cast("bigint")
        materialised, metrics = materialise_with_metrics(
            df, count=F.count("*"), entries=F.sum(size), squares=F.sum(size * size)
        )
        return cls(
            materialised,
            metrics["count"],
            metrics["entries"] or 0,
            metrics["squares"] or 0,
            traits,
        )

    @property
    def size(self) -> int:
        return self.count + self.entries

    def only(self, ids: DataFrame) -> Vectors:
        """Return the vectors whose ``id`` is in ``ids``, with recomputed statistics."""
        return self._measured(self.rows.join(ids, "id", "left_semi"), self.traits)

    def without(self, ids: DataFrame) -> Vectors:
        """Return the vectors whose ``id`` is not in ``ids``, with recomputed statistics."""
        return self._measured(self.rows.join(ids, "id", "left_anti"), self.traits)

    def numbered_copies(self, max_copies: int) -> DataFrame:
        """Return the first ``max_copies`` non-empty vectors per fingerprint by id, with a 1-based ``copy`` number."""
        vectors = self.rows.select(
            "id", "fingerprint", "term_ids", "weights", *self.traits
        )
        return top_n_per_group(
            vectors.where(F.size("term_ids") > 0),
            ["fingerprint"],
            ["id"],
            max_copies,
            "copy",
        )

    def first_copies(self, max_copies: int) -> DataFrame:
        """Return ``numbered_copies`` without the ``copy`` column."""
        return self.numbered_copies(max_copies).drop("copy")

    def distinct_queries(self) -> DataFrame:
        """Deduplicate the non-empty vectors, using the fingerprint as the ``query`` key."""
        return self.first_copies(1).withColumnRenamed("fingerprint", "query").drop("id")

    def split_by(self, trait_col: str) -> Vectors:
        """Add ``trait_col`` to the fingerprint, so rows are duplicates only if they also match on that column."""
        df = self.rows.withColumn(
            "fingerprint", F.concat_ws(f"/{trait_col}=", "fingerprint", trait_col)
        )
        return replace(self, rows=df, traits=(*self.traits, trait_col))

    def with_cohort(self, cohort: Column) -> Vectors:
        """Assign each row a cohort number, or null for no cohort. Rows in the same cohort are peers."""
        return replace(self, rows=self.rows.withColumn("cohort", cohort)).split_by(
            "cohort"
        )

    def with_matches(self, search_results: DataFrame) -> DataFrame:
        """Join ``matches`` back to every row by fingerprint, dropping the vector columns."""
        query_rows = self.rows.drop("term_ids", "weights").withColumnRenamed(
            "fingerprint", "query"
        )
        joined = skew_safe_join(query_rows, search_results, ["query"], "left")
        return joined.withColumn("matches", coalesce_to_empty(F.col("matches"))).drop(
            "query"
        )


def drop_self_matches(matches_df: DataFrame, k: int | None = None) -> DataFrame:
    """Remove each row from its own matches and keep the first k that remain, or all of them if k is None."""
    other_matches = F.filter("matches", lambda match: match["id"] != F.col("id"))
    return matches_df.withColumn("matches", take_first(other_matches, k))


def explode_matches(
    matches_df: DataFrame, query_col: str, item_col: str, score_col: str
) -> DataFrame:
    """Return one row per match with its query id, 1-based ``rank``, item id and score, using the given column names."""
    return matches_df.select("id", F.posexplode("matches")).select(
        F.col("id").alias(query_col),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias(item_col),
        F.col("col.score").alias(score_col),
    )
