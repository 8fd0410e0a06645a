"""Queries that run each stream over all available input in a data folder. Output goes to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest.queries import ADDED_MOVIE_COLUMNS, create_catalogue_copy
from marquee.session import new_workspace
from marquee.sources.datasets import load, table_path
from marquee.streaming import catalogue, monitoring, rate_limiter, serving, traffic

__all__ = [
    "stream_append_new_movies",
    "stream_cycle_alerts",
    "stream_rate_limiter",
    "stream_request_rates",
    "stream_rolling_uptime",
    "stream_route_trends",
    "stream_service_counters",
    "stream_upsert_catalogue",
]


def _prepare_stream_paths(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str]:
    return table_path(data_dir, table), new_workspace(spark, "stream")


def stream_append_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies appended to the catalogue by streaming the now-playing feed."""
    stream = catalogue.start_append(
        spark,
        table_path(data_dir, "landed_movies"),
        create_catalogue_copy(spark, data_dir),
    )
    return (
        stream.result()
        .join(load(spark, data_dir, "movies"), "id", "left_anti")
        .select(*ADDED_MOVIE_COLUMNS)
    )


def stream_upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after upserting the top-rated feed."""
    stream = catalogue.start_upsert(
        spark,
        table_path(data_dir, "landed_movies"),
        create_catalogue_copy(spark, data_dir),
    )
    vote_columns = "popularity", "vote_average", "vote_count"
    return stream.result().select(
        "id",
        "title",
        "release_date",
        *vote_columns,
        "keywords",
        "created_at",
        "updated_at",
    )


def stream_service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final request, recommendation, search and error counters."""
    return traffic.start_service_counters(
        spark, *_prepare_stream_paths(spark, data_dir, "request_log")
    ).result()


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request rate and server error count per endpoint over five-minute sliding windows."""
    rates_df = traffic.start_request_rates(
        spark, *_prepare_stream_paths(spark, data_dir, "request_log")
    ).result()
    return rates_df.select(
        "endpoint",
        "window_start",
        "requests",
        "per_second",
        "server_errors",
        "high_error_rate",
    )


def stream_route_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly volume, success rate and average response time per route."""
    return traffic.start_route_trends(
        spark, *_prepare_stream_paths(spark, data_dir, "server_log")
    ).result()


def stream_rate_limiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming rate limiter's admitted and refused call counts per client and hour."""
    decisions_df = rate_limiter.start_rate_limiter(
        spark, *_prepare_stream_paths(spark, data_dir, "request_log")
    ).result()
    return rate_limiter.summarise_hourly_refusals(decisions_df)


def stream_cycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of streamed monitoring cycles with their alerts."""
    history_df = monitoring.start_cycle_alerts(
        spark, *_prepare_stream_paths(spark, data_dir, "monitor_cycles")
    ).result()
    alert_types = F.col("alerts.alert_type").alias("alert_types")
    return history_df.select(
        "cycle_id", "instance_name", "ts", alert_types, "worst_severity"
    )


def stream_rolling_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour uptime per server at hourly intervals."""
    uptime_df = monitoring.start_rolling_uptime(
        spark, *_prepare_stream_paths(spark, data_dir, "monitor_cycles")
    ).result()
    return uptime_df.select(
        "instance_name",
        "window_start",
        "cycles",
        "uptime",
        "health_ms",
        "rec_success_rate",
    )
