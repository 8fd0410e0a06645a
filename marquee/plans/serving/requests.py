"""Request validation, limits and defaults for the service."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.model.content_model import MAX_NEIGHBOURS

ENDPOINTS = (
    "recommendations",
    "batch",
    "search",
    "movie",
    "popular",
    "random",
    "clear_cache",
)
DEFAULT_TOP_K, MAX_TOP_K = 10, MAX_NEIGHBOURS
DEFAULT_POPULAR, MAX_POPULAR = 20, 100
MIN_QUERY_LENGTH = 3
MAX_BATCH_SIZE = 20


@cache
def _columns_with_defaults() -> dict[str, Column]:
    return {
        "top_k": F.coalesce(
            "top_k",
            F.when(F.col("endpoint") == "popular", DEFAULT_POPULAR).otherwise(
                DEFAULT_TOP_K
            ),
        ),
        "min_similarity": F.coalesce("min_similarity", F.lit(0.0)),
        "exclude_same_year": F.coalesce("exclude_same_year", F.lit(False)),
    }


@cache
def _first_validation_error() -> Column:
    endpoint_in = F.col("endpoint").isin
    top_k = F.col("top_k")
    movie_ids = F.col("movie_ids")
    error_conditions = {
        "unknown_endpoint": ~endpoint_in(*ENDPOINTS),
        "missing_movie": (
            endpoint_in("recommendations", "movie") & F.col("movie_id").isNull()
        )
        | (
            endpoint_in("batch")
            & (
                movie_ids.isNull()
                | F.exists(movie_ids, lambda movie_id: movie_id.isNull())
            )
        ),
        "bad_top_k": (endpoint_in("popular") & ~top_k.between(1, MAX_POPULAR))
        | (
            endpoint_in("recommendations", "batch", "search", "random")
            & ~top_k.between(1, MAX_TOP_K)
        ),
        "bad_min_similarity": endpoint_in("recommendations", "batch")
        & ~F.col("min_similarity").between(0, 1),
        "short_query": endpoint_in("search")
        & (F.length(F.coalesce("query_text", F.lit(""))) < MIN_QUERY_LENGTH),
        "batch_too_large": endpoint_in("batch") & (F.size(movie_ids) > MAX_BATCH_SIZE),
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in error_conditions.items())
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults and add ``is_valid`` and ``reason``, the first validation error if there is one."""
    validated = requests.withColumns(_columns_with_defaults()).withColumn(
        "reason", _first_validation_error()
    )
    return validated.withColumn("is_valid", F.col("reason").isNull())


def deduplicate_and_validate(requests: DataFrame) -> DataFrame:
    """Validate all requests and deduplicate them by ``request_id``."""
    return validate_requests(requests).dropDuplicates(["request_id"])


def get_valid_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the valid requests for the given endpoints, deduplicated by ``request_id``."""
    predicate = F.col("endpoint").isin(*endpoints) & F.col("is_valid")
    return validate_requests(requests).where(predicate).dropDuplicates(["request_id"])


def get_invalid_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the invalid requests for the given endpoints, deduplicated by ``request_id``."""
    predicate = F.col("endpoint").isin(*endpoints) & ~F.col("is_valid")
    return validate_requests(requests).where(predicate).dropDuplicates(["request_id"])
