"""Scatter-gather search over a sharded index.

Items are hashed into shards and queries into blocks, both of bounded size. Each task searches one shard for one
block (a tile) and emits the top matches per query; the results from all shards are then merged. Rows are partitioned
by id, so popular terms or items cause no skew, and the full set of scored pairs is never shuffled or stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import hash_bucket
from marquee.operators import kernels
from marquee.operators.ranking import top_n_per_group
from marquee.operators.staging import parallelism

# A peer is an item in the same cohort as the query.
MATCHES_TYPE = "array<struct<id bigint, score double, is_peer boolean>>"
# Number of values on each side (queries or items) of a tile: about 50 MB of vectors.
TILE_SIZE = 4_000_000
_MIN_BLOCK_SIZE = 20_000
_MAX_TASKS = 50_000
# The last wave of tasks may leave one core idle per this many tiles.
_TILES_PER_IDLE_CORE = 10

Kernel = Callable[..., Iterator[pa.RecordBatch]]

# Serialise the kernels with the task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(kernels)


@dataclass(frozen=True)
class TileGrid:
    """The number of query blocks and item shards that a search is partitioned into."""

    blocks: int
    shards: int

    @classmethod
    def for_sizes(
        cls,
        spark: SparkSession,
        query_size: int,
        item_size: int,
        tile_size: int = TILE_SIZE,
    ) -> TileGrid:
        """Return the coarsest grid whose tiles fit in memory and that keeps all cores busy."""
        shards = max(1, math.ceil(item_size / tile_size))
        parallel_blocks = min(
            math.ceil(parallelism(spark) / shards), query_size // _MIN_BLOCK_SIZE
        )
        return cls(max(1, math.ceil(query_size / tile_size), parallel_blocks), shards)

    @classmethod
    def in_full_waves(
        cls,
        spark: SparkSession,
        query_size: int,
        shards: int,
        tile_size: int = TILE_SIZE,
        tiles_per_idle_core: int = _TILES_PER_IDLE_CORE,
    ) -> TileGrid:
        """Return a grid with the given shard count, adding blocks if the last wave of tasks would leave cores idle."""
        cores = parallelism(spark)
        min_blocks = max(1, math.ceil(query_size / tile_size))
        num_tiles = min_blocks * shards
        while -num_tiles % cores * tiles_per_idle_core > num_tiles:
            num_tiles += shards
        task_slots = math.ceil(num_tiles / cores) * cores
        return cls(
            max(min_blocks, min(task_slots // shards, query_size // _MIN_BLOCK_SIZE)),
            shards,
        )

    def to_all_shards(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn("shard", _explode_range(self.shards))

    def shard_of(self, key: Column | str) -> Column:
        return hash_bucket(self.shards, key).cast("int")

    def search(
        self, queries: DataFrame, items: DataFrame, kernel: Kernel, **options
    ) -> DataFrame:
        """Run the kernel on queries and items with the same ``shard``, returning ``query`` and ``matches``."""
        return run_tiles(
            *self._tiled(queries, items), self.blocks * self.shards, kernel, **options
        )

    def stream(
        self, queries: DataFrame, items: DataFrame, kernel: Kernel, **options
    ) -> DataFrame:
        """Like ``search``, but stream item batches, then query batches, to avoid holding a whole tile in memory."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile_inputs in kernels.iter_tile_batches(batches):
                yield from kernel(*tile_inputs, **options)

        partitioned = _repartition_by_tile(
            _union_queries_and_items(*self._tiled(queries, items)),
            self.blocks * self.shards,
        )
        sort_key = 2 * F.col("tile") + F.col("query").isNotNull().cast("int")
        sorted_df = (
            partitioned.withColumn("side", sort_key)
            .drop("task", "tile")
            .sortWithinPartitions("side")
        )
        return sorted_df.mapInArrow(search_partition, _result_schema(queries))

    def _tiled(
        self, queries: DataFrame, items: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        tile = F.col("block").cast("bigint") * self.shards + F.col("shard")
        return (
            queries.withColumn("block", hash_bucket(self.blocks, "query")).withColumn(
                "tile", tile
            ),
            items.withColumn("block", _explode_range(self.blocks)).withColumn(
                "tile", tile
            ),
        )


@dataclass(frozen=True)
class PrunedSearchResult:
    """The query rows with their ``matches``, and the fraction of (query, shard) pairs that were pruned."""

    matched: DataFrame
    skipped_share: float

    @classmethod
    def of(
        cls, matched: DataFrame, searched_pairs: int, total_pairs: int
    ) -> PrunedSearchResult:
        return cls(matched, 1 - searched_pairs / total_pairs if total_pairs else 0.0)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _union_queries_and_items(queries: DataFrame, items: DataFrame) -> DataFrame:
    return (
        queries.drop("id")
        .unionByName(items, allowMissingColumns=True)
        .drop("block", "shard")
    )


def _result_schema(queries: DataFrame) -> str:
    return f"query {dict(queries.dtypes)['query']}, matches {MATCHES_TYPE}"


def _repartition_by_tile(rows: DataFrame, num_tasks: int) -> DataFrame:
    num_tasks = min(num_tasks, _MAX_TASKS)
    return rows.withColumn(
        "task", (F.col("tile") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")


def group_by_tile(rows: DataFrame, num_tasks: int) -> GroupedData:
    """Group rows by ``tile``, assigning tiles to tasks round-robin.

    Tiles are CPU-intensive but small, so hash partitioning or coalescing them by size would leave cores idle.
    """
    return _repartition_by_tile(rows, num_tasks).groupBy("task", "tile")


def run_tiles(
    queries: DataFrame,
    items: DataFrame,
    num_tasks: int,
    kernel: Kernel,
    more_columns: str = "",
    **options,
) -> DataFrame:
    """Run the kernel once per ``tile`` that has both queries and items, with the items sorted by id."""
    return run_combined_tiles(
        _union_queries_and_items(queries, items),
        num_tasks,
        kernel,
        more_columns,
        **options,
    )


def run_combined_tiles(
    rows: DataFrame, num_tasks: int, kernel: Kernel, more_columns: str = "", **options
) -> DataFrame:
    """Like ``run_tiles``, for one DataFrame whose rows are queries (``query`` set), items (``id`` set) or both."""

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_rows, item_rows = kernels.sides(batches)
        if query_rows and item_rows:
            yield from kernel(query_rows, item_rows, **options)

    return group_by_tile(rows, num_tasks).applyInArrow(
        search_tile, _result_schema(rows) + more_columns
    )


def merge_matches(shard_results: DataFrame, k: int, ranking_score: Column) -> DataFrame:
    """Merge each ``query``'s per-shard matches into one list of its top k peers and top k non-peers."""
    return collect_top_matches(
        shard_results.select("query", F.inline("matches")), k, ranking_score
    )


def collect_top_matches(
    candidates: DataFrame, k: int, ranking_score: Column
) -> DataFrame:
    """Collect each ``query``'s top k peers and top k non-peers into a sorted list, given one row per match."""
    top_matches = top_n_per_group(
        candidates, ["query", "is_peer"], [ranking_score.desc(), "id"], k
    )
    entry = F.struct(
        (-ranking_score).alias("order"),
        F.struct("id", "score", "is_peer").alias("match"),
    )
    return top_matches.groupBy("query").agg(
        F.sort_array(F.collect_list(entry))["match"].alias("matches")
    )
