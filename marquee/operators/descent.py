"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

Shallow champion lists give every vector an initial neighbour list. A neighbour's neighbour is likely to be a neighbour,
so each round runs a local join: the reverse neighbours of a vector (the hub) are compared with each other and with the
hub's own top matches, and keep any match that improves their list. The reverse neighbours of a high-degree hub are
split into several neighbourhoods of bounded size, so the cost of a round per vector is independent of the dataset size.

Recall is estimated against an exact search on a sample. If the rounds converge too slowly, deeper champion lists add
the missing edges in one pass, at a depth tuned on the sample. Full-depth lists are equivalent to an exact search, so
the target recall is always reached.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import round_for_comparison, hash_bucket
from marquee.operators import kernels
from marquee.operators.champions import (
    ApproximationConfig,
    approximate_nearest,
    search_champion_depth,
)
from marquee.operators.joins import skew_safe_join
from marquee.operators.similarity import nearest, pruning_threshold
from marquee.operators.staging import keep, choose_task_count
from marquee.operators.tiles import TILE_SIZE, collect_top_matches, group_by_tile
from marquee.operators.vectors import Vectors, drop_self_matches
from marquee.session import run_concurrently

logger = logging.getLogger(__name__)

# Maximum number of top matches expanded per vector. A neighbourhood holds about twice this many reverse neighbours.
FOLLOWED_LINKS = 10
# Vectors per unit of initial champion list depth, and a cap at which that search costs about as much as one round.
_VECTORS_PER_PLACE, _MAX_FIRST_DEPTH = 800, 160
# Keep iterating while this many more rounds, at the last round's convergence rate, would reach the target recall.
_LOOKAHEAD_ROUNDS = 2
# The sample recall must exceed the target by this many standard errors.
_CONFIDENCE_Z_SCORE = 2
# Neighbourhoods are batched into tiles whose arrays roughly fit in the CPU cache.
_ENTRIES_PER_TILE = 100_000


@dataclass(frozen=True)
class NNDescentResult:
    """The rows with their ``matches``, the sample ``recall``, the number of rounds and the champion list depth used."""

    matched: DataFrame
    recall: float
    rounds: int
    depth: int


def run_nn_descent(
    vectors: Vectors,
    k: int,
    recall: float,
    sample_size: int = 1000,
    tile_size: int = TILE_SIZE,
) -> NNDescentResult:
    """Approximate a ``similarity.nearest`` self-join, finding at least the ``recall`` fraction of the true matches.

    Scores are exact cosine similarities, and the result is deterministic.
    """
    nodes = replace(vectors, rows=keep(vectors.first_copies(k)))
    depth = max(min(vectors.count // _VECTORS_PER_PLACE, _MAX_FIRST_DEPTH), k)

    def build_initial_graph() -> DataFrame:
        matched = approximate_nearest(
            nodes, nodes, k, ApproximationConfig(depth=depth), tile_size
        )
        return matched.select(F.col("id").alias("query"), "matches")

    def make_recall_check(graph: DataFrame) -> Callable[[DataFrame], bool]:
        sampled_graph = keep(
            graph.join(
                F.broadcast(sample.rows.select(F.col("id").alias("query"))), "query"
            )
        )

        def meets_target(new_matches: DataFrame) -> bool:
            merged_recall, merged_std_error = estimate_recall(
                _merge_edges(sampled_graph, _matches_to_edges(new_matches), k)
            )
            return merged_recall - _CONFIDENCE_Z_SCORE * merged_std_error >= recall

        return meets_target

    sample = nodes.only(
        nodes.rows.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_size)
    )
    estimate_recall, graph = run_concurrently(
        vectors.rows.sparkSession,
        lambda: _build_recall_estimator(nodes, k, sample, tile_size),
        lambda: keep(build_initial_graph()),
    )
    (current_recall, std_error), previous_recall, rounds = (
        estimate_recall(graph),
        -math.inf,
        0,
    )
    while (
        current_recall - _CONFIDENCE_Z_SCORE * std_error < recall
        and depth < vectors.count
    ):
        gap_ratio = (1 - current_recall) / (1 - previous_recall)
        if (1 - current_recall) * gap_ratio**_LOOKAHEAD_ROUNDS <= max(
            1 - recall - _CONFIDENCE_Z_SCORE * std_error, 0
        ):
            rounds = rounds + 1
            previous_recall = current_recall
            links = _find_improving_edges(nodes, graph, k, rounds)
        else:
            depth, deeper_matches = search_champion_depth(
                nodes, sample, k, depth, make_recall_check(graph), tile_size
            )
            links = _matches_to_edges(deeper_matches)
        graph = keep(_merge_edges(graph, links, k))
        current_recall, std_error = estimate_recall(graph)
    logger.info(
        "%d rounds from champion lists of depth %d reach a recall of %.3f",
        rounds,
        depth,
        current_recall,
    )
    canonical_ids = nodes.rows.groupBy("fingerprint").agg(F.min("id").alias("query"))
    results = graph.join(canonical_ids, "query").select(
        F.col("fingerprint").alias("query"), "matches"
    )
    return NNDescentResult(vectors.with_matches(results), current_recall, rounds, depth)


def _build_recall_estimator(
    nodes: Vectors, k: int, sample: Vectors, tile_size: int
) -> Callable[[DataFrame], tuple[float, float]]:
    """Return a function that computes a neighbour graph's recall on the sample, along with its standard error."""
    exact_matches = drop_self_matches(
        nearest(sample, nodes, k, tile_size), k - 1
    ).where(F.size("matches") > 0)
    ground_truth = keep(
        exact_matches.select("id", "matches.id").toDF("query", "true_ids")
    )
    unsampled_fraction = 1 - sample.count / max(nodes.count, 1)

    def estimate_recall(graph: DataFrame) -> tuple[float, float]:
        match_ids = F.coalesce(F.col("matches.id"), F.array())
        counts = F.size(F.array_intersect(match_ids, "true_ids")), F.size("true_ids")
        sampled_graph = graph.join(F.broadcast(ground_truth.select("query")), "query")
        hits, true_counts = (
            column.to_numpy()
            for column in ground_truth.join(sampled_graph, "query", "left")
            .select(*counts)
            .toArrow()
        )
        if not len(true_counts):
            return 1.0, 0.0
        recall = hits.sum() / true_counts.sum()
        return (
            recall,
            math.sqrt(unsampled_fraction)
            * np.linalg.norm(hits - recall * true_counts)
            / true_counts.sum(),
        )

    return estimate_recall


def _matches_to_edges(matched: DataFrame) -> DataFrame:
    return matched.select(F.col("id").alias("query"), F.inline("matches"))


def _merge_edges(graph: DataFrame, links: DataFrame, k: int) -> DataFrame:
    pairs = (
        graph.select("query", F.inline("matches"))
        .unionByName(links)
        .groupBy("query", "id", "is_peer")
    )
    return collect_top_matches(
        pairs.agg(F.max("score").alias("score")), k, round_for_comparison("score")
    )


def _build_neighbourhoods(graph: DataFrame, round_number: int) -> DataFrame:
    """Return one row per neighbourhood (``circle``) and member ``id``.

    A neighbourhood consists of a hub, its top matches and a subset of its reverse neighbours.
    """
    top_match_ids = F.slice(
        F.array_remove("matches.id", F.col("query")), 1, FOLLOWED_LINKS
    )
    links = graph.select(
        F.col("query").alias("id"), F.explode(top_match_ids).alias("hub")
    )
    hubs = links.groupBy("hub").agg(
        F.ceil(F.count("*") / (2 * FOLLOWED_LINKS)).alias("circles")
    )
    salt = hash_bucket(F.col("circles"), "id", "hub", F.lit(round_number))
    reverse_neighbours = skew_safe_join(links, hubs, ["hub"]).select(
        "hub", salt.alias("part"), "id"
    )
    hub_matches = hubs.join(
        graph.select(F.col("query").alias("hub"), top_match_ids.alias("ids")),
        "hub",
        "left",
    )
    replicated_hubs = hub_matches.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("circles") - 1))
    )
    forward_neighbours = replicated_hubs.select(
        "hub",
        "part",
        F.explode(F.array_append(F.coalesce("ids", F.array()), F.col("hub"))),
    )
    return (
        reverse_neighbours.union(forward_neighbours)
        .select(F.xxhash64("hub", "part").alias("circle"), "id")
        .distinct()
    )


def _find_improving_edges(
    nodes: Vectors, graph: DataFrame, k: int, round_number: int
) -> DataFrame:
    """Return the new edges within each neighbourhood that reach the pruning threshold of their ``query``."""
    state_columns = {
        "known": F.coalesce(F.col("matches.id"), F.array()),
        "floor": pruning_threshold(k),
    }
    nodes_with_state = nodes.rows.join(
        graph.withColumnRenamed("query", "id"), "id", "left"
    ).withColumns(state_columns)
    members = skew_safe_join(
        _build_neighbourhoods(graph, round_number),
        nodes_with_state.drop("matches", "fingerprint"),
        ["id"],
    )
    num_tiles = 2 * FOLLOWED_LINKS * nodes.size // _ENTRIES_PER_TILE + 1
    num_tasks = choose_task_count(graph.sparkSession, num_tiles, 1, 200)

    def run_local_join(tile: pa.Table) -> pa.Table:
        # Give each neighbourhood disjoint term ids, so one sparse product scores them all and never pairs across them.
        terms = tile["term_ids"].combine_chunks()
        known_ids = tile["known"].combine_chunks()
        neighbourhood_ids = pc.dictionary_encode(
            tile["circle"].combine_chunks()
        ).indices.cast(pa.int64())
        composite_keys = pc.add(
            pc.shift_left(neighbourhood_ids.take(terms.value_parent_indices()), 32),
            terms.flatten(),
        )
        local_terms = pa.ListArray.from_arrays(
            terms.offsets, pc.dictionary_encode(composite_keys).indices
        )
        local_tile = tile.drop_columns("term_ids").append_column(
            "term_ids", local_terms
        )
        local_tile = local_tile.append_column("query", pa.array(np.arange(len(tile))))
        match_lists = pa.Table.from_batches(
            kernels.cosines_above_threshold(local_tile, local_tile)
        )
        candidates = pa.Table.from_struct_array(pc.list_flatten(match_lists["matches"]))
        candidates = candidates.append_column(
            "row",
            match_lists["query"].take(pc.list_parent_indices(match_lists["matches"])),
        )
        existing_edges = pa.table(
            {"row": known_ids.value_parent_indices(), "id": known_ids.flatten()}
        )
        new_edges = candidates.join(
            existing_edges, ["row", "id"], join_type="left anti", use_threads=False
        )
        return new_edges.append_column(
            "query", tile["id"].take(new_edges["row"])
        ).drop_columns("row")

    tiled = group_by_tile(
        members.withColumn("tile", F.pmod("circle", F.lit(num_tiles))), num_tasks
    )
    return tiled.applyInArrow(
        run_local_join, "id bigint, score double, is_peer boolean, query bigint"
    )
