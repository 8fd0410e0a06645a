"""Lookups that need no similarity scores: movie cards, top-rated and random movies, and catalogue pagination."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import coalesce_to_empty
from marquee.functions.numbers import coalesce_to_zero, integer_divide
from marquee.operators.joins import prefilter_by_keys, skew_safe_join
from marquee.operators.ordering import with_row_index
from marquee.operators.ranking import SortOrder, first_per_group, top_n_rows
from marquee.operators.sampling import draw_samples
from marquee.plans.ingest.harvest import NOW_PLAYING
from marquee.plans.serving.requests import DEFAULT_POPULAR, MAX_POPULAR

CATALOGUE_PAGE_SIZE = 10
RELEASE_PAGE_SIZE, RELEASE_PAGES = 20, 5


def display_columns() -> dict[str, Column]:
    """Return the card column expressions, replacing nulls with the defaults that clients expect."""
    return {
        "release_date": F.coalesce(F.col("release_date").cast("string"), F.lit("")),
        "vote_average": coalesce_to_zero(F.col("vote_average").cast("double")),
        "genres": F.array_join(
            coalesce_to_empty(F.col("genre_ids").cast("array<string>")), ", "
        ),
    }


def get_movie_cards(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the display card for each requested movie, with status 'not_found' for unknown movies."""
    display_cols = display_columns()
    requested_movies = prefilter_by_keys(movies, requests, "movie_id")
    cards = requested_movies.withColumns(display_cols).select(
        "movie_id", F.lit("ok").alias("status"), "title", *display_cols
    )
    joined_df = skew_safe_join(
        requests.select("request_id", "movie_id"), cards, ["movie_id"], "left"
    )
    return joined_df.select("request_id", *cards.columns).fillna(
        {"status": "not_found"}
    )


def with_cards(df: DataFrame, movies: DataFrame, join_key: str) -> DataFrame:
    """Add the card columns missing from ``df``, joining on the movie id in ``join_key``."""
    display_cols = display_columns()
    missing_cols = [name for name in ("title", *display_cols) if name not in df.columns]
    cards = movies.withColumns(display_cols).select(
        F.col("movie_id").alias(join_key), *missing_cols
    )
    return skew_safe_join(df, cards, [join_key], "left").select(
        *df.columns, *missing_cols
    )


def with_latest_record(movies: DataFrame, records: DataFrame) -> DataFrame:
    """Join each movie's id and title to the other fields of its latest raw record, preferring the now-playing feed."""
    precedence = [
        F.desc(F.col("feed") == NOW_PLAYING),
        F.desc("landed_at"),
        F.desc("record_id"),
    ]
    latest_records = (
        first_per_group(records, ["id"], precedence)
        .drop("title")
        .withColumnRenamed("id", "movie_id")
    )
    return movies.select("movie_id", "title").join(latest_records, "movie_id", "left")


def with_display_metadata(movies: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich each movie with the votes, release date and genres of its latest raw record, formatted for display."""
    return (
        with_latest_record(movies, records)
        .withColumns(display_columns())
        .select(
            "movie_id",
            "title",
            F.col("record_id").isNotNull().alias("has_record"),
            "release_date",
            "genres",
            "vote_average",
            coalesce_to_zero("vote_count").alias("vote_count"),
            coalesce_to_zero(F.col("popularity").cast("double")).alias("popularity"),
        )
    )


def get_top_rated(movies: DataFrame, top_k: int = DEFAULT_POPULAR) -> DataFrame:
    """Return the ``top_k`` highest-rated movies, regardless of vote count. Null ratings are treated as 0."""
    ratings = movies.select(
        "movie_id", "title", coalesce_to_zero("vote_average").alias("vote_average")
    )
    top_rated = top_n_rows(ratings, [F.desc("vote_average"), "movie_id"], top_k)
    return top_rated.withColumn("vote_average", F.col("vote_average").cast("double"))


def build_popular_lists(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``top_k`` highest-rated movies for each request."""
    request_ranks = requests.select(
        "request_id", F.explode(F.sequence(F.lit(1), "top_k")).alias("rank")
    )
    top_rated = get_top_rated(movies, MAX_POPULAR)
    return request_ranks.join(F.broadcast(top_rated), "rank").select(
        "request_id", *top_rated.columns
    )


def random_lists(requests: DataFrame, movies: DataFrame, seed: int = 0) -> DataFrame:
    """Sample movies uniformly without replacement, independently for each request. Deterministic for a given seed."""
    return draw_samples(
        requests,
        "request_id",
        "top_k",
        movies.select("movie_id", "title"),
        "movie_id",
        seed,
    )


def _rating_sort_order() -> SortOrder:
    # Null ratings come first to match the catalogue database's descending sort order.
    return [F.desc_nulls_first("vote_average"), "id"]


def paginate_by_rating(
    catalogue: DataFrame, page_size: int = CATALOGUE_PAGE_SIZE
) -> DataFrame:
    """Assign each movie its row offset and page number in the catalogue sorted by rating."""
    indexed_df, _ = with_row_index(
        catalogue.select("id", "title", "vote_average"),
        _rating_sort_order(),
        "row_offset",
    )
    page_no = integer_divide(F.col("row_offset"), page_size) + 1
    return indexed_df.select(
        F.col("id").alias("movie_id"),
        "row_offset",
        page_no.alias("page_no"),
        "title",
        "vote_average",
    )


def get_page_by_rating(
    catalogue: DataFrame, limit: int = CATALOGUE_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return the full rows of one page. Avoids ``OFFSET``, which would pull all preceding rows through a single task."""
    indexed_df, _ = with_row_index(
        catalogue.select("id", "vote_average"), _rating_sort_order(), "row_offset"
    )
    page_ids = indexed_df.where(
        F.col("row_offset").between(offset, offset + limit - 1)
    ).select("id", "row_offset")
    return catalogue.join(page_ids, "id").orderBy("row_offset")


def get_recent_releases(
    catalogue: DataFrame, as_of_date: date, days_back: int = 7
) -> DataFrame:
    """Paginate the most popular movies released from ``days_back`` days before ``as_of_date`` to that date, inclusive."""
    releases = catalogue.where(
        F.col("release_date").between(
            as_of_date - timedelta(days=days_back), as_of_date
        )
    ).select(F.col("id").alias("movie_id"), "title", "release_date", "popularity")
    ranked_df = top_n_rows(
        releases,
        [F.desc_nulls_last("popularity"), "movie_id"],
        RELEASE_PAGE_SIZE * RELEASE_PAGES,
    )
    page_no = F.ceil(F.col("rank") / RELEASE_PAGE_SIZE).cast("int")
    return ranked_df.select("rank", page_no.alias("page_no"), *releases.columns)
