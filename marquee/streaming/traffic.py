"""Streaming counters, rates and trends computed from the request log and the raw server log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_to_zero, fraction_where
from marquee.operators.summaries import stack_rows
from marquee.plans.traffic.calls import is_success
from marquee.plans.traffic.server_log import parse_lines, normalise_route
from marquee.sources.datasets import stream_input
from marquee.sources.partitioned import Partitioning
from marquee.streaming.once import TotalsSpec, upsert_running_totals
from marquee.streaming.runner import (
    StreamOptions,
    RunningStream,
    upsert_aggregates,
    window_start,
    with_event_time,
)

RATE_WINDOW_SECONDS = 300
MAX_ERROR_PERCENT = 5


def _start_call_totals(
    spark: SparkSession,
    log: str,
    output: str,
    pace: StreamOptions,
    totals_spec: TotalsSpec,
    *extra_columns: str,
) -> RunningStream:
    calls_df = stream_input(spark, log, "request_log", pace.max_files).select(
        "call_id", "ts", "endpoint", *extra_columns
    )
    return upsert_running_totals(calls_df, "call_id", "ts", totals_spec, output, pace)


def start_service_counters(
    spark: SparkSession, log: str, output: str, pace: StreamOptions = StreamOptions()
) -> RunningStream:
    """Maintain labelled running totals of requests, recommendations, searches and errors."""
    endpoint, one = F.col("endpoint"), F.lit(1)
    outcome = F.when(is_success(), "success").otherwise("error")
    recommendation_count = F.when(
        (endpoint == "recommendations") & is_success(), coalesce_to_zero("result_count")
    )
    # A call increments every counter for which both its label and amount are non-null.
    counters = {
        "requests": {"label": F.col("status_code").cast("string"), "amount": one},
        "recommendations_generated": {"label": outcome, "amount": recommendation_count},
        "search_queries": {
            "label": outcome,
            "amount": F.when(endpoint == "search", one),
        },
        "errors": {"label": F.col("error_type"), "amount": one},
    }

    def compute_increments(calls_df: DataFrame) -> DataFrame:
        increments_df = calls_df.select(
            "endpoint", stack_rows("counter_name", counters)
        ).dropna(subset=["label", "amount"])
        return increments_df.withColumnRenamed("amount", "total")

    totals_spec = TotalsSpec(compute_increments, ["counter_name", "endpoint", "label"])
    return _start_call_totals(
        spark,
        log,
        output,
        pace,
        totals_spec,
        "status_code",
        "result_count",
        "error_type",
    )


def start_request_rates(
    spark: SparkSession, log: str, output: str, pace: StreamOptions = StreamOptions()
) -> RunningStream:
    """Maintain the request rate and server error count per endpoint over five-minute windows sliding every minute."""

    def compute_increments(calls_df: DataFrame) -> DataFrame:
        return calls_df.select(
            "endpoint",
            F.window("ts", f"{RATE_WINDOW_SECONDS} seconds", "1 minute")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("requests"),
            F.when(F.col("status_code").between(500, 599), 1)
            .otherwise(0)
            .alias("server_errors"),
        )

    rate_columns = {
        "per_second": F.col("requests") / RATE_WINDOW_SECONDS,
        "high_error_rate": F.col("server_errors") * 100
        > F.col("requests") * MAX_ERROR_PERCENT,
    }
    totals_spec = TotalsSpec(
        compute_increments,
        ["endpoint", "window_start"],
        rate_columns,
        Partitioning.by_day("window_start"),
    )
    return _start_call_totals(spark, log, output, pace, totals_spec, "status_code")


def start_route_trends(
    spark: SparkSession, log: str, output: str, pace: StreamOptions = StreamOptions()
) -> RunningStream:
    """Maintain the hourly volume, success rate and average response time per route from the raw log's response lines."""
    events_df = parse_lines(stream_input(spark, log, "server_log", pace.max_files))
    aggregations = {
        "responses": F.count("*"),
        "success_rate": fraction_where(is_success()),
        "avg_ms": 1000 * F.avg("seconds"),
    }
    hourly_df = (
        with_event_time(events_df.where(F.col("kind") == "response"), "ts", pace)
        .groupBy(
            normalise_route(F.col("url_path")).alias("route"),
            F.window("event_time", "1 hour"),
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    trends_df = hourly_df.select(
        "route", window_start().alias("hour_start"), *aggregations
    )
    return upsert_aggregates(trends_df, ["route", "hour_start"], output, pace)
