"""Serving queries over a directory of input tables. Models and outputs are written to a new workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.staging import spread
from marquee.plans.features.queries import load_lexicon
from marquee.plans.features.tags import filter_movies_with_content
from marquee.plans.model.content_model import ContentModel
from marquee.plans.serving import browsing, demand, search
from marquee.plans.serving.answering import run_serving
from marquee.plans.serving.requests import deduplicate_and_validate, get_valid_requests
from marquee.plans.serving.service import run_all_endpoints
from marquee.session import new_workspace
from marquee.sources.datasets import load, table_path

__all__ = [
    "cache_hit_ratio",
    "catalogue_pages_by_rating",
    "known_movie_probe",
    "popular_movies",
    "random_movies",
    "recent_releases_by_popularity",
    "serve_movie_cards",
    "serve_popular_movies",
    "title_search",
    "validate_requests",
]

CATALOGUE_AS_OF_DATE = date(2024, 9, 2)


def _load_valid_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return get_valid_requests(load(spark, data_dir, "api_requests"), endpoint)


def _load_model_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_movies_with_content(
        load(spark, data_dir, "movies"), load_lexicon(spark, data_dir)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied and the first validation rule it fails, if any."""
    return deduplicate_and_validate(load(spark, data_dir, "api_requests")).select(
        "request_id",
        "endpoint",
        "is_valid",
        "reason",
        "top_k",
        "min_similarity",
        "exclude_same_year",
    )


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that match each search request."""
    return search.search_titles(
        _load_valid_requests(spark, data_dir, "search"),
        _load_model_movies(spark, data_dir),
    )


def serve_movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display card for each movie lookup request."""
    return browsing.get_movie_cards(
        _load_valid_requests(spark, data_dir, "movie"),
        _load_model_movies(spark, data_dir),
    )


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-rated movies that the model can recommend."""
    return browsing.get_top_rated(_load_model_movies(spark, data_dir))


def serve_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated movies for each request, limited to its ``top_k``."""
    return browsing.build_popular_lists(
        _load_valid_requests(spark, data_dir, "popular"),
        _load_model_movies(spark, data_dir),
    )


def random_movies(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return an independent random sample of movies for each 'random' request."""
    return browsing.random_lists(
        _load_valid_requests(spark, data_dir, "random"),
        _load_model_movies(spark, data_dir),
        seed,
    )


def catalogue_pages_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full catalogue by descending rating."""
    return browsing.paginate_by_rating(load(spark, data_dir, "movies"))


def recent_releases_by_popularity(
    spark: SparkSession, data_dir: str, day: date = CATALOGUE_AS_OF_DATE
) -> DataFrame:
    """Return up to five pages of the most popular movies released in the week up to ``day``."""
    return browsing.get_recent_releases(load(spark, data_dir, "movies"), day)


def known_movie_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested movie exists in the catalogue."""
    return demand.count_movie_requests(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "movies")
    )


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily hit ratio of a simulated 1000-entry result cache."""
    return demand.compute_daily_cache_hits(
        load(spark, data_dir, "api_requests"), _load_model_movies(spark, data_dir)
    )
