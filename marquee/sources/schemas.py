"""Input table schemas and schema validation. Timestamps have no time zone and are interpreted as UTC."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


# Movie fields in a landing zone record.
MOVIE_FIELDS = {
    "id": "bigint",
    "adult": "boolean",
    "backdrop_path": "string",
    "genre_ids": "array<int>",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "decimal(20,6)",
    "poster_path": "string",
    "release_date": "date",
    "title": "string",
    "video": "boolean",
    "vote_average": "decimal(20,6)",
    "vote_count": "int",
    "movie_cast": "array<string>",
    "keywords": "array<string>",
}
CATALOGUE_COLUMNS = {
    **MOVIE_FIELDS,
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "movies": to_ddl(CATALOGUE_COLUMNS),
    "lexicon": "word string, lemma string, clean_stop boolean, vector_stop boolean, light_stop boolean",
    "movie_exports": """
        export_id bigint, movie_id bigint, title string, overview string, movie_cast string, keywords string""",
    "listing_pages": """
        page_id bigint, run_id bigint, feed string, run_date date, page_no int, fetched_at timestamp_ntz,
        http_status int,
        results array<struct<
            adult boolean, backdrop_path string, genre_ids array<int>, id bigint, original_language string,
            original_title string, overview string, popularity double, poster_path string, release_date string,
            title string, video boolean, vote_average double, vote_count int>>""",
    "movie_details": """
        response_id bigint, movie_id bigint, detail_type string, fetched_at timestamp_ntz, http_status int,
        credits array<struct<name string, role_name string>>, keywords array<struct<name string>>""",
    "landed_movies": "record_id bigint, file_name string, feed string, landed_at timestamp_ntz, body string",
    "api_requests": """
        request_id bigint, received_at timestamp_ntz, endpoint string, movie_id bigint, movie_ids array<bigint>,
        top_k int, min_similarity double, exclude_same_year boolean, query_text string""",
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "request_log": """
        call_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, client_ip string, endpoint string,
        status_code int, response_time double, result_count int, error_type string""",
    "server_log": "line_id bigint, instance_name string, line_text string",
    "monitor_cycles": """
        cycle_id bigint, instance_name string, checked_at string,
        health_check struct<
            status string, response_time_ms double, error_text string,
            api_data struct<model_loaded boolean, uptime_seconds double>>,
        rec_probes array<struct<
            movie_id bigint, status string, response_time_ms double, num_recommendations int,
            avg_similarity double, error_text string>>,
        search_probes array<struct<
            query_text string, status string, response_time_ms double, num_results int, error_text string>>""",
    "metric_samples": """
        instance_name string, metric string, handler_path string, status_label string, le string,
        scraped_at timestamp_ntz, sample_value double""",
}

# Catalogue columns that the serving layer displays or filters on.
MOVIE_CARD_COLUMNS = {
    name: CATALOGUE_COLUMNS[name]
    for name in ("release_date", "vote_average", "vote_count", "genre_ids")
}


class SchemaError(ValueError):
    """Raised when a table is missing a column or a column has the wrong type."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if any required column is missing."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")


def require_types(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> None:
    """Raise ``SchemaError`` unless ``df`` has every expected column with exactly the expected type."""
    dtypes = dict(df.dtypes)
    require_columns(dtypes, expected_types, table_name)
    mismatches = [
        f"{name} is {dtypes[name]}, not {expected}"
        for name, expected in expected_types.items()
        if dtypes[name] != expected
    ]
    if mismatches:
        raise SchemaError(f"In {table_name}, {'; '.join(mismatches)}")
