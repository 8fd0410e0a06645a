"""Exact top-k cosine search over sparse vectors.

Each item shard is an inverted index probed by every query block, so only pairs that share a term are scored and tasks
emit only short match lists. Duplicate vectors are searched once. Shards are searched in passes: the k-th best score so
far is the pruning threshold for the next pass, which can then skip the longest posting lists and most matches. In a
large search, similar items are co-located and each query starts at its most relevant shard; see ``layout``.
In a self-search, each pair of shards is compared only once, producing the matches for both.

The cost still grows with queries times items. Partitioning by term, as ``pairs`` does, does not help here because the
threshold is too low. See ``descent`` for a cheaper, approximate search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import COMPARISON_DECIMALS
from marquee.operators import kernels
from marquee.operators.layout import ShardLayout
from marquee.operators.staging import keep
from marquee.operators.tiles import TILE_SIZE, TileGrid
from marquee.operators.vectors import Vectors

# Each pass multiplies the total number of shards searched by this factor.
_GROWTH_PER_PASS = 6
# Growth factor for bidirectional search. Each step yields matches for two shards, so thresholds are refreshed sooner.
_BIDIRECTIONAL_GROWTH_PER_PASS = 3
# In bidirectional search each block scans the whole shard, so tolerate more idle cores before shrinking the blocks.
_SHARD_PAIRS_PER_IDLE_CORE = 2


def nearest(
    queries: Vectors, items: Vectors, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``matches`` to each query row: the ``id`` and ``score`` of its top k unit-length items with a score above 0.

    Matches are ordered by descending score at comparison precision, then by id. Peers are flagged ``is_peer`` and
    limited separately: the list holds up to k peers and k non-peers, so it is still complete if peers are removed.
    """
    spark = items.rows.sparkSession
    num_shards = TileGrid.for_sizes(spark, queries.size, items.size, tile_size).shards
    # Extra passes are not worthwhile if the match lists of all shards together fit in one tile.
    first_pass, *later_passes = (
        _plan_passes(num_shards)
        if queries.count * k * num_shards > tile_size
        else [range(num_shards)]
    )
    # Clustering the items is not worthwhile if the queries fit in one tile.
    is_clustered = bool(later_passes) and queries.size > tile_size
    if is_clustered and queries is items:
        # In a ring with an odd number of shards, comparing each to the next half of the ring covers every pair once.
        num_shards |= 1
        first_pass, *later_passes = _plan_passes(
            num_shards // 2 + 1, _BIDIRECTIONAL_GROWTH_PER_PASS
        )
    layout = (ShardLayout.by_content if is_clustered else ShardLayout.hashed)(
        queries, items, k, num_shards
    )

    def search(queries_df: DataFrame, offsets: range) -> DataFrame:
        # Renumber the shards relative to the first offset, so each query probes consecutive shards from its home.
        shard = F.col("shard")
        home = F.col("home")
        num_probed = min(len(layout.home_sizes) + len(offsets) - 1, num_shards)
        items_df = layout.items.withColumn(
            "shard", F.pmod(shard - offsets[0], F.lit(num_shards))
        ).where(shard < num_probed)
        probes = queries_df.withColumn(
            "shard", F.explode(F.sequence(home, home + len(offsets) - 1))
        ).drop("home")
        grid = TileGrid.in_full_waves(
            spark,
            sum(sorted(layout.home_sizes)[-len(offsets) :]),
            num_probed,
            tile_size,
        )
        kernel = kernels.screened_top_cosines
        return grid.stream(
            probes.withColumn("shard", shard % num_shards),
            items_df,
            kernel,
            k=k,
            decimals=COMPARISON_DECIMALS,
        )

    def search_bidirectional(members: DataFrame, offsets: range) -> DataFrame:
        # Only the first copy of a duplicated vector acts as a query.
        threshold = F.when(F.col("copy") == 1, F.col("floor")).otherwise(math.inf)
        members = members.withColumn("floor", threshold).drop("copy")
        items_df = members.withColumnRenamed("query", "own_query")
        shard = F.col("shard")
        probes = members.withColumn(
            "shard", F.explode(F.sequence(shard + offsets[0], shard + offsets[-1]))
        )
        probes = probes.withColumn("shard", shard % num_shards).withColumnRenamed(
            "id", "own_id"
        )
        probe_size = sum(sorted(layout.home_sizes)[-len(offsets) :])
        grid = TileGrid.in_full_waves(
            spark, probe_size, num_shards, tile_size, _SHARD_PAIRS_PER_IDLE_CORE
        )
        return grid.stream(
            probes,
            items_df,
            kernels.bidirectional_top_cosines,
            k=k,
            decimals=COMPARISON_DECIMALS,
        )

    base_queries, search_fn = (
        (layout.queries, search)
        if layout.members is None
        else (layout.members, search_bidirectional)
    )
    results = search(layout.queries, first_pass)
    if len(first_pass) > 1:
        results = merge_lists(results, k)
    for offsets in later_passes:
        results = keep(results)
        thresholds = results.select("query", pruning_threshold(k).alias("floor")).hint(
            "merge"
        )
        queries_df = base_queries.join(thresholds, "query", "left").fillna(
            {"floor": 0.0}
        )
        results = merge_lists(results.union(search_fn(queries_df, offsets)), k)
    return queries.with_matches(results)


def _plan_passes(
    num_shards: int, growth_factor: int = _GROWTH_PER_PASS
) -> Iterator[range]:
    """Yield each pass's shard offsets from a query's home. Passes find similar match counts, even on hashed shards."""
    start = 0
    while start < num_shards:
        stop = min(max(growth_factor * start, 1), num_shards)
        yield range(start, stop)
        start = stop


def merge_lists(
    partial: DataFrame, k: int, *totals: Column, candidates: int | None = None
) -> DataFrame:
    """Merge each ``query``'s ``matches`` across shards. Each list is shuffled as one row, not one row per match.

    If ``candidates`` is set, the top k are selected from that many matches with the highest ``leads``.
    """

    def truncate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernels.truncate_match_lists(
                batch, k, COMPARISON_DECIMALS, candidates
            )

    list_cols = ["matches", "leads"] if candidates else ["matches"]
    merged = partial.groupBy("query").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in list_cols), *totals
    )
    return merged.mapInArrow(truncate_batches, merged.drop("leads").schema.toNullable())


def pruning_threshold(k: int) -> Column:
    """Return the score a new item must exceed to affect a row's ``matches``: just below the k-th non-peer score."""
    kth_match = F.get(F.filter("matches", lambda match: ~match["is_peer"]), k - 1)
    return F.greatest(kth_match["score"] - 2 * 10.0**-COMPARISON_DECIMALS, F.lit(0.0))
