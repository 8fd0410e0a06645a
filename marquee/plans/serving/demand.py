"""Demand analysis: request counts per movie and simulated result cache hit ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import coalesce_to_empty
from marquee.functions.numbers import coalesce_to_zero
from marquee.operators.joins import skew_safe_join
from marquee.operators.ordering import with_running_total
from marquee.operators.ranking import top_n_per_group
from marquee.plans.serving.requests import get_valid_requests

CACHE_CAPACITY = 1000
CACHE_KEY = ("movie_id", "top_k", "min_similarity", "exclude_same_year")


def count_movie_requests(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the distinct requests for each requested movie id and flag whether it is in the catalogue."""
    requested_ids = F.array_distinct(
        F.array_compact(
            F.array_append(coalesce_to_empty(F.col("movie_ids")), F.col("movie_id"))
        )
    )
    request_movie_pairs = requests.select(
        "request_id", F.explode(requested_ids).alias("movie_id")
    ).distinct()
    catalogue_ids = catalogue.select(
        F.col("id").alias("movie_id"), F.lit(True).alias("in_catalogue")
    )
    counts = request_movie_pairs.groupBy("movie_id").agg(F.count("*").alias("requests"))
    return counts.join(catalogue_ids, "movie_id", "left").fillna(
        {"in_catalogue": False}
    )


def compute_daily_cache_hits(
    requests: DataFrame, movies: DataFrame, capacity: int = CACHE_CAPACITY
) -> DataFrame:
    """Compute daily hits and misses for a cache that retains its first ``capacity`` keys until it is cleared.

    No sequential replay is needed: between two clears, the cache holds the keys that were looked up earliest,
    and every lookup of a cached key after the first is a hit.
    """
    is_cache_clear = F.col("endpoint") == "clear_cache"
    events = get_valid_requests(requests, "recommendations", "clear_cache").select(
        "received_at", "request_id", "endpoint", *CACHE_KEY
    )
    events_with_epoch = with_running_total(
        events, ["received_at", "request_id"], is_cache_clear.cast("int"), "filling"
    )
    daily_lookups = (
        events_with_epoch.where(~is_cache_clear)
        .groupBy("filling", *CACHE_KEY, F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("lookups"),
            F.min(F.struct("received_at", "request_id")).alias("first"),
        )
    )
    matched_lookups = skew_safe_join(
        daily_lookups, movies.select("movie_id"), ["movie_id"], "left_semi"
    )
    first_lookups = matched_lookups.groupBy("filling", *CACHE_KEY).agg(
        F.min("first").alias("stored_by")
    )
    cached_keys = top_n_per_group(first_lookups, ["filling"], ["stored_by"], capacity)
    hits = F.col("lookups") - (F.col("first") == F.col("stored_by")).cast("int")
    grouped_by_day = matched_lookups.join(
        cached_keys, ["filling", *CACHE_KEY], "left"
    ).groupBy("day")
    totals = grouped_by_day.agg(
        coalesce_to_zero(F.sum(hits)).alias("hits"), F.sum("lookups").alias("lookups")
    )
    return totals.select(
        "day",
        "hits",
        (F.col("lookups") - F.col("hits")).alias("misses"),
        (F.col("hits") / F.col("lookups")).alias("hit_ratio"),
    )
