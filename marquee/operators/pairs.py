"""All-pairs similarity search and statistics for sparse unit vectors, without materialising every pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import array_sum
from marquee.functions.numbers import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    hash_bucket,
    integer_divide,
)
from marquee.operators import kernels, term_join
from marquee.operators.joins import skew_safe_join
from marquee.operators.similarity import nearest
from marquee.operators.staging import (
    broadcast_if_small,
    keep,
    materialise_with_metrics,
    choose_task_count,
)
from marquee.operators.tiles import TILE_SIZE, TileGrid, group_by_tile, run_tiles
from marquee.operators.vectors import Vectors, drop_self_matches
from marquee.session import run_concurrently

_DUPLICATES_PER_CHUNK = 256
_MIN_PART_SIZE = 30_000
# Minimum and maximum entries per task for steps that explode each vector entry into many rows.
_EXPANDED_ENTRIES_PER_TASK = (10_000, 500_000)


def find_similar_pairs(
    vectors: Vectors, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each unordered pair with cosine >= a positive ``threshold`` once, as ``id_a`` < ``id_b`` and ``score``."""
    if not threshold > 0:
        raise ValueError(
            "The similarity floor must be above 0; at 0 every pair would qualify."
        )
    distinct = keep(vectors.first_copies(1).drop("fingerprint"))
    chunks, metrics = materialise_with_metrics(
        _chunk_duplicate_ids(vectors), copies=F.sum(F.size("ids"))
    )
    num_tasks = choose_task_count(
        distinct.sparkSession, vectors.size, *_EXPANDED_ENTRIES_PER_TASK
    )
    vectors_df = distinct.withColumn(
        "floor", F.lit(max(threshold - 10.0**-COMPARISON_DECIMALS, 0.0))
    )
    if term_join.should_use_term_join(vectors):
        cross_pairs = term_join.cosines_by_term(
            vectors_df.repartition(num_tasks), tile_size
        )
    else:
        cross_pairs = _find_pairs_by_tiling(vectors_df, vectors.size, tile_size).select(
            "query", "id", "score"
        )

    def duplicate_lookup(*col_names: str) -> DataFrame:
        return broadcast_if_small(chunks.toDF(*col_names), metrics["copies"] or 0)

    self_cosine = array_sum(F.transform("weights", lambda weight: weight * weight))
    self_pairs = distinct.join(duplicate_lookup("id", "ids"), "id", "left_semi").select(
        F.col("id").alias("query"), "id", self_cosine
    )
    similar = (
        cross_pairs.union(self_pairs)
        .toDF("first_a", "first_b", "score")
        .where(round_for_comparison("score") >= threshold)
    )
    for side in "ab":
        similar = skew_safe_join(
            similar,
            duplicate_lookup(f"first_{side}", f"ids_{side}"),
            [f"first_{side}"],
            "left",
        )
    # A small row holding two chunks yields many pairs, so repartition before exploding.
    pairs = similar.repartition(num_tasks, "first_a", "first_b", "ids_a", "ids_b")
    for side in "ab":
        pairs = pairs.withColumn(
            side, F.explode(F.coalesce(f"ids_{side}", F.array(f"first_{side}")))
        )
    return pairs.where(
        (F.col("first_a") != F.col("first_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "score"
    )


def _find_pairs_by_tiling(
    vectors_df: DataFrame, size: int, tile_size: int
) -> DataFrame:
    """Find pairs using a few partitions and one tile per partition pair, for inputs too small for a term join."""
    parts_for_parallelism = math.isqrt(
        2 * choose_task_count(vectors_df.sparkSession, size, _MIN_PART_SIZE, tile_size)
    )
    num_parts = max(math.ceil(size / tile_size), parts_for_parallelism)
    part = hash_bucket(num_parts, "id")
    other_part = F.col("other")

    def assign_tiles(other_parts: Column, row: Column, column: Column) -> DataFrame:
        tile = integer_divide(row * (row + 1), 2) + column
        return (
            vectors_df.withColumn("other", F.explode(other_parts))
            .withColumn("tile", tile)
            .drop("other")
        )

    queries = assign_tiles(
        F.sequence(F.lit(0), part), part, other_part
    ).withColumnRenamed("id", "query")
    items = assign_tiles(F.sequence(part, F.lit(num_parts - 1)), other_part, part)
    matches = run_tiles(
        queries,
        items,
        num_parts * (num_parts + 1) // 2,
        kernels.cosines_above_threshold,
    )
    is_self_or_mirrored = (hash_bucket(num_parts, "query") == part) & (
        F.col("query") >= F.col("id")
    )
    return matches.select("query", F.inline("matches")).where(~is_self_or_mirrored)


def _chunk_duplicate_ids(vectors: Vectors) -> DataFrame:
    """Return the minimum id and all ``ids`` of each duplicated vector, split into arrays of bounded length."""
    non_empty = vectors.rows.where(F.size("term_ids") > 0).select("fingerprint", "id")
    groups = non_empty.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min("id").alias("first")
    )
    duplicates = skew_safe_join(
        non_empty, groups.where(F.col("count") > 1), ["fingerprint"]
    )
    chunk = hash_bucket(F.ceil(F.col("count") / _DUPLICATES_PER_CHUNK), "id").alias(
        "chunk"
    )
    return (
        duplicates.groupBy("first", chunk)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .drop("chunk")
    )


def compute_pair_moments(
    vectors: Vectors, tile_size: int = TILE_SIZE
) -> tuple[float, float]:
    """Return the sum and sum of squares of the cosines of all unordered pairs, in time linear in the vector count.

    No pairs are generated. Over all ordered pairs, the cosines sum to the squared norm of the sum of all vectors,
    and their squares sum to the squared Frobenius norm of the term-by-term Gram matrix, whose size is bounded by the
    vocabulary. Each vector's self-similarity of 1 is then subtracted.
    """
    grouped = vectors.rows.where(F.size("term_ids") > 0).groupBy("term_ids", "weights")
    distinct, metrics = materialise_with_metrics(
        grouped.agg(F.count("*").alias("copies")),
        count=F.sum("copies"),
        size=F.sum(F.size("term_ids")),
        last_term=F.max(F.array_max("term_ids")),
    )
    if not metrics["count"]:
        return 0.0, 0.0
    entries = distinct.select("copies", F.inline(F.arrays_zip("term_ids", "weights")))
    vector_sum = entries.groupBy("term_ids").agg(
        F.sum(F.col("copies") * F.col("weights")).alias("weight")
    )
    sums = run_concurrently(
        distinct.sparkSession,
        lambda: vector_sum.agg(F.sum(F.col("weight") ** 2)).first()[0],
        lambda: _gram_square_sum(
            distinct, metrics["size"], metrics["last_term"] + 1, tile_size
        ),
    )
    return tuple(max(total - metrics["count"], 0.0) / 2 for total in sums)


def _gram_square_sum(
    vectors_df: DataFrame, size: int, term_count: int, tile_size: int
) -> float:
    """Sum the squared Gram matrix entries. Each shard computes a partial matrix; these are merged by row group."""
    grid = TileGrid.for_sizes(
        vectors_df.sparkSession, min(size, tile_size), size, tile_size
    )
    num_blocks = grid.blocks
    num_tasks = grid.blocks * grid.shards
    num_groups = min(max(math.ceil(term_count**2 / tile_size), num_tasks), term_count)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return kernels.compute_gram_rows(
            pa.Table.from_batches(batches), num_blocks, term_count
        )

    def sum_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"squares": [kernels.gram_square_sum(batches, num_groups, term_count)]}
        )

    replicated = vectors_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tile = grid.shard_of(F.struct("term_ids", "weights")) * num_blocks + F.col("block")
    tiles = group_by_tile(replicated.withColumn("tile", tile), num_tasks)
    gram_rows = tiles.applyInArrow(
        compute_partial_gram, "term bigint, term_ids array<int>, weights array<double>"
    )
    row_groups = group_by_tile(
        gram_rows.withColumn("tile", F.col("term") % num_groups),
        min(num_groups, num_tasks),
    )
    return (
        row_groups.applyInArrow(sum_squares, "squares double")
        .agg(F.sum("squares"))
        .first()[0]
    )


def max_pairwise_cosine(vectors: Vectors) -> float:
    """Return the maximum cosine of two different rows, or 0 if none share a term. Duplicates short-circuit to 1."""
    non_empty = vectors.rows.where(F.size("term_ids") > 0)
    if not non_empty.groupBy("fingerprint").count().where(F.col("count") > 1).isEmpty():
        return 1.0
    (max_score,) = (
        drop_self_matches(nearest(vectors, vectors, 2), 1)
        .agg(F.max(F.array_max("matches.score")))
        .first()
    )
    return max_score or 0.0
