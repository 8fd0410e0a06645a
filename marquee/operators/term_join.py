"""A similarity self-join that only compares vectors that share a term.

This is a prefix filter (Bayardo, Ma and Srikant, Scaling Up All Pairs Similarity Search, 2007) with L2 norm bounds
(Anastasiu and Karypis, L2AP, 2014). Terms are ordered by term id, from frequent to rare. The prefixes of two vectors
up to their last shared term determine their full cosine similarity, which is at most the product of the prefix
norms. So only prefixes whose norm reaches the threshold (``floor``) are shuffled, and two are compared only if the
product of their norms reaches it too. A hot term's posting list is split into shards of bounded size, and tasks only
emit pairs above the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import make_nested_literal
from marquee.functions.numbers import hash_bucket, integer_divide
from marquee.operators import kernels
from marquee.operators.staging import keep, choose_task_count
from marquee.operators.tiles import run_combined_tiles
from marquee.operators.vectors import Vectors

# Shuffling one vector entry to a term costs as much as the filter saves on this many pairs of entries.
ROUTING_COST = 200_000


def should_use_term_join(vectors: Vectors) -> bool:
    """Return whether the savings from pruned pairs outweigh the cost of shuffling one prefix per vector and term."""
    return vectors.entries**2 > ROUTING_COST * vectors.squared_sizes


def cosines_by_term(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Return ``query`` < ``id`` and ``score`` once per pair of unit vectors scoring above their common ``floor``."""
    prefixes = _explode_term_prefixes(vectors).where("length >= floor")
    size_by_term = dict(prefixes.groupBy("term").agg(F.sum("head")).collect())
    sizes = np.array(
        [size_by_term.get(term, 0) for term in range(max(size_by_term, default=0) + 1)]
    )
    shard_counts = -(-sizes // tile_size)
    num_shards, tile_offset = (
        make_nested_literal(lookup.tolist(), "array<bigint>")[F.col("term")]
        for lookup in (
            shard_counts,
            np.append(0, np.cumsum(shard_counts * (shard_counts + 1) // 2)),
        )
    )
    sliced = prefixes.withColumns(
        {name: F.slice(name, 1, "head") for name in ("term_ids", "weights")}
    )
    replicated = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    shard = hash_bucket(num_shards, "id")
    # Each pair of shards maps to one tile. On diagonal tiles, a single copy of a prefix is both query and item.
    row = F.greatest(shard, "other")
    column = F.least(shard, "other")
    tile_columns = {
        "tile": tile_offset + integer_divide(row * (row + 1), 2) + column,
        "query": F.when(shard == row, F.col("id")),
        "id": F.when(shard == column, F.col("id")),
    }
    tile_results = run_combined_tiles(
        replicated.withColumns(tile_columns).drop("term", "head", "other"),
        choose_task_count(
            vectors.sparkSession,
            int(sizes @ shard_counts),
            tile_size // 16 + 1,
            tile_size,
        ),
        kernels.length_filtered_cosines,
    )
    matches = tile_results.select("query", F.inline("matches")).where("query != id")
    # A pair may also appear under an earlier shared term with a partial score, so deduplicate by maximum score.
    pairs = matches.groupBy(
        F.least("query", "id").alias("query"), F.greatest("query", "id").alias("id")
    )
    return pairs.agg(F.max("score").alias("score"))


def _explode_term_prefixes(vectors: DataFrame) -> DataFrame:
    """Sort each vector by term and emit one row per ``term``, with its prefix size (``head``) and norm (``length``)."""

    def append_prefix_norm(norms: Column, weight: Column) -> Column:
        return F.array_append(
            norms,
            F.hypot(F.coalesce(F.try_element_at(norms, F.lit(-1)), F.lit(0.0)), weight),
        )

    zipped = vectors.withColumn(
        "entries", F.sort_array(F.arrays_zip("term_ids", "weights"))
    )
    ordered = zipped.withColumns(
        {name: F.col("entries")[name] for name in ("term_ids", "weights")}
    ).drop("entries")
    with_norms = keep(
        ordered.withColumn(
            "lengths",
            F.aggregate("weights", F.array().cast("array<double>"), append_prefix_norm),
        )
    )
    exploded = with_norms.select("*", F.posexplode("term_ids").alias("place", "term"))
    return exploded.selectExpr(
        *vectors.columns, "term", "place + 1 AS head", "lengths[place] AS length"
    )
