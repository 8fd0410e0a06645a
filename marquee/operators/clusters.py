"""Exact top-k cosine search that prunes shards which cannot contain a match.

Items are sharded by content, using a few iterations of spherical k-means. A shard's maximum weight per term gives an
upper bound on the cosine between a query and any item in the shard. Each query first searches the shard with the
highest bound to get a score threshold, then visits only the shards whose bound reaches that threshold. Shards are
packed into tile-sized bundles. A query is shuffled once to each bundle it needs, and only matches that reach its
threshold are returned.

This works well when groups of items have distinct vocabularies, such as different languages. If every shard contains
every term, the bounds prune little and the hash sharding in ``similarity`` is cheaper.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marquee.functions.arrays import l2_norm, let, make_nested_literal
from marquee.functions.numbers import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    hash_bucket,
)
from marquee.operators import kernels
from marquee.operators.ranking import top_n_per_group, top_n_rows
from marquee.operators.similarity import merge_lists, nearest, pruning_threshold
from marquee.operators.staging import (
    keep,
    materialise_with_count,
    materialise_with_metrics,
)
from marquee.operators.tiles import TILE_SIZE, TileGrid, Kernel, PrunedSearchResult
from marquee.operators.vectors import Vectors

logger = logging.getLogger(__name__)

# Smaller shards have tighter bounds, but every shard a query visits adds another match list.
SHARD_SIZE = 250_000
MAX_CLUSTERS = 4096
_CLUSTERING_ITERATIONS = 3
_CENTROID_TERMS = 500


def nearest_by_cluster(
    queries: Vectors,
    items: Vectors,
    k: int,
    shard_size: int = SHARD_SIZE,
    tile_size: int = TILE_SIZE,
) -> PrunedSearchResult:
    """Return the same rows as ``similarity.nearest``, given non-negative weights. Clustering affects only the cost."""
    spark = items.rows.sparkSession
    sharded_items, shard_sizes = _shard_by_cluster(items, k, shard_size)
    max_weights = _entries(sharded_items, "shard").agg(F.max("weights").alias("weight"))
    bounds, (distinct_queries, query_count) = Vectors.kept(
        _collect_vectors(max_weights, "shard")
    ), materialise_with_count(queries.distinct_queries())
    bundles = _assign_shard_bundles(shard_sizes, tile_size)
    # The grid treats each bundle as one ``shard``, and each shard within a bundle as a ``part``.
    grid = TileGrid(
        TileGrid.for_sizes(spark, queries.size, sum(shard_sizes), tile_size).blocks,
        bundles[-1] + 1,
    )
    bundle_by_part, part_counts = (
        make_nested_literal(lookup, "array<int>")
        for lookup in (bundles, [*Counter(bundles).values()])
    )
    bundled_items = sharded_items.withColumn(
        "part", F.col("shard").cast("int")
    ).withColumn("shard", bundle_by_part[F.col("part")])

    def search_bounds(kernel: Kernel, query_df: DataFrame, **options) -> DataFrame:
        bounds_grid = TileGrid.for_sizes(spark, queries.size, bounds.size)
        sharded_bounds = bounds.rows.drop("fingerprint").withColumn(
            "shard", bundle_by_part[F.col("id")] % bounds_grid.shards
        )
        return bounds_grid.search(
            bounds_grid.to_all_shards(query_df), sharded_bounds, kernel, **options
        )

    def search_items(routed_queries: DataFrame) -> DataFrame:
        return grid.search(
            routed_queries,
            bundled_items,
            kernels.top_cosines_per_part,
            k=k,
            decimals=COMPARISON_DECIMALS,
        )

    top_bounds = search_bounds(
        kernels.top_cosines, distinct_queries, k=1, decimals=COMPARISON_DECIMALS
    )
    best_part = F.max_by(F.col("matches")[0]["id"], F.col("matches")[0]["score"]).cast(
        "int"
    )
    initial_routes = top_bounds.groupBy("query").agg(
        F.array(best_part).alias("parts"), bundle_by_part[best_part].alias("shard")
    )
    thresholds = keep(
        search_items(distinct_queries.join(initial_routes, "query")).select(
            "query", pruning_threshold(k).alias("floor")
        )
    )
    with_threshold = distinct_queries.join(thresholds, "query")
    candidate_bundles = _group_by_bundle(
        search_bounds(kernels.cosines_above_threshold, with_threshold),
        bundle_by_part,
        part_counts,
    )
    visit_count = F.when(
        F.col("parts").isNull(), part_counts[F.col("shard")]
    ).otherwise(F.size("parts"))
    routes, metrics = materialise_with_metrics(
        candidate_bundles, visited=F.sum(visit_count)
    )
    matches = merge_lists(search_items(with_threshold.join(routes, "query")), k)
    result = PrunedSearchResult.of(
        queries.with_matches(matches),
        metrics["visited"] or 0,
        query_count * len(shard_sizes),
    )
    logger.info(
        "The bounds of %d shards rule out %.1f%% of the visits",
        len(shard_sizes),
        100 * result.skipped_share,
    )
    return result


def _assign_shard_bundles(shard_sizes: list[int], tile_size: int) -> list[int]:
    """Return each shard's bundle id, numbered consecutively from 0.

    Bundles are roughly equal in size and exceed ``tile_size`` by at most one shard.
    """
    total = sum(shard_sizes) + 1
    buckets = [
        start * math.ceil(total / tile_size) // total
        for start in accumulate(shard_sizes[:-1], initial=0)
    ]
    return list(
        accumulate(
            (current > previous for previous, current in pairwise(buckets)), initial=0
        )
    )


def _group_by_bundle(
    bound_matches: DataFrame, bundle_by_part: Column, part_counts: Column
) -> DataFrame:
    """Return the candidate ``parts`` for each ``query`` and bundle.

    ``parts`` is null if most of the bundle's parts are candidates, since a single full scan is then cheaper.
    """
    candidates = bound_matches.select(
        "query", F.col("matches.id").cast("array<int>").alias("parts")
    )
    exploded = candidates.withColumn(
        "shard",
        F.explode(
            F.array_distinct(F.transform("parts", lambda part: bundle_by_part[part]))
        ),
    )
    per_bundle = exploded.withColumn(
        "parts", F.filter("parts", lambda part: bundle_by_part[part] == F.col("shard"))
    )
    return per_bundle.withColumn(
        "parts",
        F.when(2 * F.size("parts") <= part_counts[F.col("shard")], F.col("parts")),
    )


def _shard_by_cluster(
    items: Vectors, k: int, shard_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the items to index with their ``shard``, and the estimated size of each shard.

    Large clusters are hash-partitioned into several shards.
    """
    indexed_items = Vectors.kept(items.first_copies(k))
    num_clusters = min(items.size // shard_size + 1, MAX_CLUSTERS)
    clustered = top_n_rows(
        indexed_items.rows, [F.xxhash64("id"), "id"], num_clusters, "cluster"
    )
    for _ in range(_CLUSTERING_ITERATIONS):
        nearest_centroids = nearest(indexed_items, _compute_centroids(clustered), 1)
        # Items that share no term with any centroid are assigned to cluster 0.
        cluster = (
            F.coalesce(F.get("matches.id", 0), F.lit(0)).cast("int").alias("cluster")
        )
        clustered = keep(
            indexed_items.rows.join(nearest_centroids.select("id", cluster), "id")
        )
    cluster_sizes = dict(
        clustered.groupBy("cluster").agg(F.sum(F.size("term_ids") + 1)).collect()
    )
    shard_counts = [
        math.ceil(cluster_sizes.get(cluster, 0) / (2 * shard_size))
        for cluster in range(num_clusters + 1)
    ]

    def lookup_by_cluster(lookup: list[int]) -> Column:
        return make_nested_literal(lookup, "array<int>")[F.col("cluster")]

    shard = lookup_by_cluster([0, *accumulate(shard_counts)]) + hash_bucket(
        lookup_by_cluster(shard_counts), "id"
    )
    shard_sizes = [
        cluster_sizes[cluster] // count
        for cluster, count in enumerate(shard_counts)
        for _ in range(count)
    ]
    return clustered.withColumn("shard", shard).drop(
        "cluster", "fingerprint"
    ), shard_sizes or [0]


def _compute_centroids(clustered: DataFrame) -> Vectors:
    weight_sums = _entries(clustered, "cluster").agg(
        round_for_comparison(F.sum("weights")).alias("weight")
    )
    centroids = _collect_vectors(
        top_n_per_group(
            weight_sums, ["cluster"], [F.desc("weight"), "term_ids"], _CENTROID_TERMS
        ),
        "cluster",
    )
    normalised_weights = let(
        l2_norm(F.col("weights")),
        lambda norm: F.transform("weights", lambda weight: weight / norm),
    )
    return Vectors.kept(centroids.withColumn("weights", normalised_weights))


def _entries(vectors: DataFrame, group_col: str) -> GroupedData:
    return vectors.select(
        group_col, F.inline(F.arrays_zip("term_ids", "weights"))
    ).groupBy(group_col, "term_ids")


def _collect_vectors(entries: DataFrame, group_col: str) -> DataFrame:
    """Collect term weights into one sparse vector per group. Vector length is bounded by the vocabulary size."""
    collected = entries.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("term_ids", "weight"))).alias("all")
    )
    return collected.select(
        F.col(group_col).cast("bigint"), "all.term_ids", "all.weight"
    ).toDF("id", "term_ids", "weights")
