"""Approximate nearest neighbour search using champion lists.

A term's champion list holds the items with the highest weight for that term (Manning, Raghavan and Schütze,
Introduction to Information Retrieval, 7.1.3). A query scans only the champion lists of its terms, and the top few
candidates are rescored against their full vectors. The index size is bounded by vocabulary size times list depth, so
for a given depth the cost is linear in the number of queries.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import COMPARISON_DECIMALS
from marquee.operators import kernels
from marquee.operators.ranking import top_n_per_group
from marquee.operators.similarity import merge_lists, nearest
from marquee.operators.staging import keep
from marquee.operators.tiles import TILE_SIZE, TileGrid
from marquee.operators.vectors import Vectors, drop_self_matches
from marquee.session import run_concurrently

logger = logging.getLogger(__name__)

# Growth factor between trial depths, and the number of depths evaluated per trial.
_DEPTH_STEP, _DEPTHS_PER_TRIAL = 1.4, 9
# Number of candidates rescored exactly per requested result.
_CANDIDATES_PER_RESULT = 4


@dataclass(frozen=True)
class ApproximationConfig:
    """Champion list depth, either fixed by ``depth`` or tuned to a target ``recall``.

    With a target recall, ``sample_size`` queries are sampled by id hash and searched both exactly and at a series of
    depths. The smallest depth that reaches the target on the sample is used for all queries. The recall estimate has
    a standard error of at most 0.5 / sqrt(sample_size), regardless of the total number of queries.
    """

    recall: float | None = None
    sample_size: int = 1000
    depth: int | None = None

    def __post_init__(self) -> None:
        is_depth_mode = self.recall is None and (self.depth or 0) > 0
        is_recall_mode = (
            self.depth is None and 0 < (self.recall or 0) <= 1 and self.sample_size > 0
        )
        if not (is_depth_mode or is_recall_mode):
            raise ValueError(
                "Give either a positive depth, or a recall above 0 and at most 1 with a sample size."
            )


def approximate_nearest(
    queries: Vectors,
    items: Vectors,
    k: int,
    config: ApproximationConfig,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find approximate nearest neighbours. Like ``similarity.nearest``, but true matches may be missed.

    Scores are exact cosine similarities, and the result is deterministic and independent of the tile size.
    """
    if config.depth:
        return _search(
            queries,
            _build_champion_lists(items, k, config.depth),
            k,
            [config.depth],
            tile_size,
        ).drop("depth")
    non_empty_ids = queries.rows.where(F.size("term_ids") > 0).select("id")
    sample, depths = queries.only(
        non_empty_ids.orderBy(F.xxhash64("id"), "id").limit(config.sample_size)
    ), _generate_trial_depths(k)
    exact_matches = drop_self_matches(nearest(sample, items, k)).select(
        "id", F.col("matches.id").alias("true_ids")
    )
    ground_truth, champions = run_concurrently(
        exact_matches.sparkSession,
        lambda: keep(exact_matches),
        lambda: _build_champion_lists(items, k, depths[-1]),
    )
    while True:
        recalls = _compute_recall_by_depth(
            _search(sample, champions, k, depths, tile_size), ground_truth
        )
        # Once the depth reaches the item count, the lists are exhaustive.
        sufficient_depths = (
            d for d in depths if recalls.get(d, 1) >= config.recall or d >= items.count
        )
        if depth := min(sufficient_depths, default=0):
            logger.info(
                "Champion lists of depth %d reach a recall of %.3f",
                depth,
                recalls.get(depth, 1),
            )
            return _search(queries, champions, k, [depth], tile_size).drop("depth")
        depths = _generate_trial_depths(depths[-1] * _DEPTH_STEP)
        champions = _build_champion_lists(items, k, depths[-1])


def search_champion_depth(
    vectors: Vectors,
    sample: Vectors,
    k: int,
    previous_depth: int,
    meets_target: Callable[[DataFrame], bool],
    tile_size: int,
) -> tuple[int, DataFrame]:
    """Find the smallest trial depth above ``previous_depth`` at which the sample's matches satisfy ``meets_target``.

    Returns that depth and the matches of all vectors at it. Depths are evaluated on the sample only, so the full
    set of vectors is searched just once.
    """
    depths = _generate_trial_depths(previous_depth * _DEPTH_STEP)
    champions = _build_champion_lists(vectors, k, depths[-1])
    trial_matches = keep(_search(sample, champions, k, depths, tile_size))

    def is_sufficient(depth: int) -> bool:
        return depth >= vectors.count or meets_target(
            trial_matches.where(F.col("depth") == depth)
        )

    if (index := bisect_left(depths, True, key=is_sufficient)) == len(depths):
        return search_champion_depth(
            vectors, sample, k, depths[-1], meets_target, tile_size
        )
    return depths[index], _search(
        vectors, champions, k, [depths[index]], tile_size
    ).drop("depth")


def _generate_trial_depths(first: float) -> list[int]:
    return sorted(
        {math.ceil(first * _DEPTH_STEP**step) for step in range(_DEPTHS_PER_TRIAL)}
    )


def _build_champion_lists(items: Vectors, k: int, depth: int) -> DataFrame:
    """Return the items that appear in any champion list of the given depth.

    ``places`` holds the positions of those terms in the item's vector, and ``ranks`` the item's rank in each list.
    """
    indexed_items = items.first_copies(k).drop("fingerprint")
    postings = indexed_items.select(
        "id", F.posexplode(F.arrays_zip("term_ids", "weights"))
    ).select("id", "pos", "col.*")
    top_postings = top_n_per_group(
        postings, ["term_ids"], [F.desc("weights"), "id"], depth
    )
    item_ranks = top_postings.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "rank"))).alias("honours")
    )
    return keep(
        indexed_items.join(
            item_ranks.select("id", "honours.pos", "honours.rank").toDF(
                "id", "places", "ranks"
            ),
            "id",
        )
    )


def _search(
    queries: Vectors, champions: DataFrame, k: int, depths: list[int], tile_size: int
) -> DataFrame:
    """Return one row per query and ``depth``, with the ``matches`` found using champion lists of that depth."""
    eligible_items = champions.where(F.array_min("ranks") <= depths[-1])
    (index_size,) = eligible_items.agg(F.sum(F.size("term_ids"))).first()
    grid = TileGrid.for_sizes(
        eligible_items.sparkSession,
        queries.size * len(depths),
        index_size or 0,
        tile_size,
    )
    trials = replace(
        queries, rows=queries.rows.withColumn("depth", F.explode(F.lit(depths)))
    ).split_by("depth")
    results = grid.search(
        grid.to_all_shards(trials.distinct_queries()),
        eligible_items.withColumn("shard", grid.shard_of("id")),
        kernels.top_champion_cosines,
        more_columns=", leads array<double>",
        k=k if grid.shards == 1 else None,
        candidates=k * _CANDIDATES_PER_RESULT,
        decimals=COMPARISON_DECIMALS,
    )
    if grid.shards > 1:
        # Truncate candidates once across all shards, by champion list score (``leads``), to match a single-shard run.
        results = merge_lists(results, k, candidates=k * _CANDIDATES_PER_RESULT)
    return trials.with_matches(results.drop("leads"))


def _compute_recall_by_depth(
    results: DataFrame, ground_truth: DataFrame
) -> dict[int, float]:
    """Return the fraction of true matches found at each depth."""
    joined = results.join(ground_truth.where(F.size("true_ids") > 0), "id")
    hits = F.size(F.array_intersect("matches.id", "true_ids"))
    return dict(
        joined.groupBy("depth").agg(F.sum(hits) / F.sum(F.size("true_ids"))).collect()
    )
