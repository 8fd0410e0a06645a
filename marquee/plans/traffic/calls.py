"""Reports on the request log. Rows with the same ``call_id`` are duplicates and are counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.clock import truncate_to_day, truncate_to_hour
from marquee.functions.numbers import coalesce_to_zero, percent
from marquee.operators.staging import keep
from marquee.operators.summaries import cumulative_histograms, stack_rows
from marquee.plans.serving.requests import get_valid_requests
from marquee.session import run_concurrently
from marquee.sources.datasets import read_input
from marquee.sources.tables import VersionStore, write_json

CALLS_PER_MINUTE = 60
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# The latency histogram name for each endpoint, and the upper bucket bounds for each histogram.
LATENCY_HISTOGRAMS = {
    "recommendations": "inference_seconds",
    "search": "search_seconds",
    "popular": "popular_seconds",
}
_LATENCY_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5)
HISTOGRAM_BOUNDS = {
    "inference_seconds": (*_LATENCY_BOUNDS, 10),
    "search_seconds": _LATENCY_BOUNDS,
    "popular_seconds": _LATENCY_BOUNDS,
    "request_size": (1, 5, 10, 20, 50, 100),
}


def is_success() -> Column:
    return F.col("status_code") == 200


def _deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    return log.select("call_id", *columns).distinct()


def aggregate_calls(log: DataFrame) -> DataFrame:
    """Pre-aggregate call counts, response times and time ranges by endpoint and status code for the load reports."""
    calls = log.dropDuplicates(["call_id", "endpoint", "status_code"])
    return calls.groupBy("endpoint", "status_code").agg(
        F.count("*").alias("calls"),
        F.sum("response_time").alias("seconds"),
        F.min("response_time").alias("fastest"),
        F.max("response_time").alias("slowest"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _success_count() -> Column:
    return coalesce_to_zero(F.sum(F.when(is_success(), F.col("calls"))))


def summarise_load(totals: DataFrame) -> DataFrame:
    """Return a single row with volume, success rate, throughput and response times."""
    request_count = coalesce_to_zero(F.sum("calls"))
    duration = (
        (F.max("last_ts") - F.min("first_ts")).cast("decimal(20,6)").cast("double")
    )
    return totals.agg(
        request_count.alias("requests"),
        _success_count().alias("successful"),
        (request_count - _success_count()).alias("failed"),
        percent(_success_count(), request_count).alias("success_pct"),
        duration.alias("duration_seconds"),
        F.try_divide(request_count, duration).alias("throughput"),
        F.min("fastest").alias("min_seconds"),
        F.try_divide(F.sum("seconds"), request_count).alias("avg_seconds"),
        F.max("slowest").alias("max_seconds"),
    )


def summarise_by_status(totals: DataFrame) -> DataFrame:
    """Return the call count and percentage of all calls for each status code."""
    counts = totals.groupBy("status_code").agg(F.sum("calls").alias("requests"))
    return counts.withColumn(
        "share_pct", percent(F.col("requests"), counts.agg(F.sum("requests")).scalar())
    )


def summarise_by_endpoint(totals: DataFrame) -> DataFrame:
    """Return the volume, success rate and mean response time for each endpoint."""
    return totals.groupBy("endpoint").agg(
        F.sum("calls").alias("requests"),
        _success_count().alias("successful"),
        (_success_count() / F.sum("calls")).alias("success_rate"),
        (F.sum("seconds") / F.sum("calls")).alias("avg_seconds"),
    )


def run_load_report(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Publish a JSON report with summary, status_codes and endpoints sections, and return the summary."""
    totals = keep(aggregate_calls(read_input(spark, log, "request_log")))
    sections = {
        "summary": summarise_load(totals),
        "status_codes": summarise_by_status(totals),
        "endpoints": summarise_by_endpoint(totals),
    }
    with VersionStore(spark, output).writing() as version_dir:
        run_concurrently(
            spark,
            *(
                partial(write_json, df, f"{version_dir}/{name}")
                for name, df in sections.items()
            ),
        )
    return spark.read.json(f"{version_dir}/summary", sections["summary"].schema)


def compute_trends(log: DataFrame) -> DataFrame:
    """Compute hourly call counts, success rate and mean latency in milliseconds, plus their daily rollups."""
    hourly = (
        _deduplicate_calls(log, "ts", "status_code", "response_time")
        .groupBy(truncate_to_hour(F.col("ts")).alias("hour"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_success()).alias("good"),
            F.sum("response_time").alias("seconds"),
        )
    )
    grains = {
        "hour": {"period_start": F.col("hour")},
        "day": {"period_start": truncate_to_day(F.col("hour"))},
    }
    return (
        hourly.select("*", stack_rows("grain", grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("calls").alias("requests"),
            (F.sum("good") / F.sum("calls")).alias("success_rate"),
            (1000 * F.sum("seconds") / F.sum("calls")).alias("avg_ms"),
        )
    )


def compute_latency_percentiles(
    log: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per endpoint, using mergeable sketches of bounded size."""
    grouped = _deduplicate_calls(log, "endpoint", "ts", "response_time").groupBy(
        "endpoint", F.to_date("ts").alias("day")
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx("response_time", list(quantiles.values()), accuracy)
    return grouped.agg(
        F.count("*").alias("requests"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def compute_histograms(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute cumulative histograms of successful call latency and of ``top_k`` in valid recommendation requests."""
    endpoint = F.col("endpoint")
    histogram_name = F.coalesce(
        *(
            F.when(endpoint == endpoint_name, histogram)
            for endpoint_name, histogram in LATENCY_HISTOGRAMS.items()
        )
    )
    successful_calls = log.where(is_success() & endpoint.isin(*LATENCY_HISTOGRAMS))
    observations = _deduplicate_calls(successful_calls, "endpoint", "response_time")
    latencies = observations.select(
        histogram_name.alias("histogram_name"), F.col("response_time").alias("value")
    )
    request_sizes = get_valid_requests(requests, "recommendations").select(
        F.lit("request_size"), "top_k"
    )
    return cumulative_histograms(latencies.union(request_sizes), HISTOGRAM_BOUNDS)
