"""Traffic report queries over a directory of input tables. Outputs are written to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.rate_limit import apply_rate_limit
from marquee.plans.traffic import calls, server_log
from marquee.session import new_workspace
from marquee.sources.datasets import load, table_path

__all__ = [
    "approximate_latency_percentiles",
    "endpoint_stats",
    "load_test_report",
    "parse_server_log",
    "rate_limit_admission",
    "service_histograms",
    "status_distribution",
    "traffic_trends",
]


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the load report and return its summary: volume, success rate, throughput and response times."""
    return calls.run_load_report(
        spark, table_path(data_dir, "request_log"), new_workspace(spark, "load-report")
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per status code."""
    return calls.summarise_by_status(
        calls.aggregate_calls(load(spark, data_dir, "request_log"))
    )


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, success rate and mean response time for each endpoint."""
    return calls.summarise_by_endpoint(
        calls.aggregate_calls(load(spark, data_dir, "request_log"))
    )


def traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily call counts, success rate and mean response time."""
    return calls.compute_trends(load(spark, data_dir, "request_log"))


def approximate_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles for each endpoint."""
    return calls.compute_latency_percentiles(load(spark, data_dir, "request_log"))


def service_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative histograms of latency and requested ``top_k``."""
    return calls.compute_histograms(
        load(spark, data_dir, "request_log"), load(spark, data_dir, "api_requests")
    )


def rate_limit_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each call is admitted under a rate limit of 60 calls per client per minute."""
    return apply_rate_limit(
        load(spark, data_dir, "request_log"), calls.CALLS_PER_MINUTE
    )


def parse_server_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into request, response and error events."""
    return server_log.parse_lines(load(spark, data_dir, "server_log"))
