"""Compute snapshots, rates, percentiles and alerts from scraped gauges, counters and histogram buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import truncate_to_hour, truncate_to_period
from marquee.functions.numbers import INFINITY, is_finite, coalesce_to_zero
from marquee.operators.ordering import with_previous_reading
from marquee.operators.rules import CRITICAL, WARNING, AlertRule, evaluate_rules
from marquee.operators.staging import keep
from marquee.operators.summaries import bucket_quantiles

SERIES_KEY = ("instance_name", "metric", "handler_path", "status_label", "le")
WINDOW_MINUTES = 5
SNAPSHOT_METRICS = (
    "model_total_movies",
    "model_vocabulary_size",
    "cache_size",
    "cache_hits_total",
    "cache_misses_total",
    "recommendations_generated_total",
)

# Alert rule thresholds.
MAX_P95_SECONDS = 2.0
MAX_ERROR_RATE = 0.05
MIN_CACHE_HIT_RATE = 0.7

_DURATION_BUCKET_METRIC = "http_request_duration_seconds_bucket"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def compute_snapshot(samples: DataFrame) -> DataFrame:
    """Return each server's current metrics, summing the latest finite value of each series per metric."""
    finite_sample_time = F.when(is_finite(F.col("sample_value")), F.col("scraped_at"))
    latest_values = samples.groupBy(*SERIES_KEY).agg(
        F.max(finite_sample_time).alias("last_seen"),
        F.max_by("sample_value", finite_sample_time).alias("value"),
    )
    hits = _sum_metric("value", "cache_hits_total")
    misses = _sum_metric("value", "cache_misses_total")
    return latest_values.groupBy("instance_name").agg(
        F.max("last_seen").alias("last_seen"),
        (_sum_metric("value", "model_loaded") != 0).alias("model_loaded"),
        *(_sum_metric("value", metric).alias(metric) for metric in SNAPSHOT_METRICS),
        coalesce_to_zero(F.try_divide(hits, hits + misses)).alias("cache_hit_rate"),
    )


def compute_increases(samples: DataFrame) -> DataFrame:
    """Compute each sample's increase over the previous one in its series. A decrease is a counter reset to zero."""
    value = F.col("sample_value")
    previous = F.col("previous")
    lagged_df = with_previous_reading(
        samples.where(is_finite(value)),
        SERIES_KEY,
        "scraped_at",
        "sample_value",
        truncate_to_hour(F.col("scraped_at")),
    )
    increase = F.when(value < previous, value).otherwise(value - previous)
    return lagged_df.select(*SERIES_KEY, "scraped_at", increase.alias("increase"))


def compute_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase and rate across all servers, in five-minute windows sliding every minute."""
    increases = compute_increases(samples.where(F.col("metric").endswith("_total")))
    totals = _sum_sliding_windows(
        increases, ["metric", "handler_path", "status_label"], "increase"
    )
    return totals.withColumn("per_second", F.col("increase") / (WINDOW_MINUTES * 60))


def compute_latency_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 from histogram buckets, in five-minute windows sliding every minute."""
    buckets = _with_bucket_bound(
        compute_increases(samples.where(F.col("metric").endswith("_bucket")))
    )
    counts = _sum_sliding_windows(buckets, ["metric", "handler_path", "bound"], "count")
    return bucket_quantiles(
        counts, ["metric", "handler_path", "window_start"], [50, 95, 99]
    )


def evaluate_alerts(samples: DataFrame) -> DataFrame:
    """Return the alert rules each server violates in each five-minute tumbling window, with the observed value."""
    metric = F.col("metric")
    group_cols = ["instance_name", "window_start"]

    def group_by_window(df: DataFrame, *extra_cols: str):
        window_start = truncate_to_period(F.col("scraped_at"), WINDOW_MINUTES)
        return df.groupBy(
            "instance_name", window_start.alias("window_start"), *extra_cols
        )

    def find_violations(df: DataFrame, *rules: AlertRule) -> DataFrame:
        alerts = df.select(*group_cols, F.inline(evaluate_rules(rules)))
        return alerts.select(
            *group_cols, F.col("alert_type").alias("rule_name"), "observed"
        )

    model_loaded_samples = samples.where(
        (metric == "model_loaded") & is_finite(F.col("sample_value"))
    )
    model_status = group_by_window(model_loaded_samples).agg(
        F.min("sample_value").alias("least")
    )
    is_monitored = metric.isin(
        _DURATION_BUCKET_METRIC,
        "http_requests_total",
        "cache_hits_total",
        "cache_misses_total",
    )
    grouped_increases = group_by_window(
        compute_increases(samples.where(is_monitored)), "metric", "status_label", "le"
    )
    totals = keep(grouped_increases.agg(F.sum("increase").alias("increase")))
    buckets = _with_bucket_bound(
        totals.where(metric == _DURATION_BUCKET_METRIC)
    ).groupBy(*group_cols, "bound")
    latency = bucket_quantiles(
        buckets.agg(F.sum("increase").alias("count")), group_cols, [95]
    )
    error_count = _sum_metric(
        F.when(F.col("status_label") == "5xx", F.col("increase")), "http_requests_total"
    )
    hits = _sum_metric("increase", "cache_hits_total")
    misses = _sum_metric("increase", "cache_misses_total")
    ratios = totals.groupBy(group_cols).agg(
        F.try_divide(error_count, _sum_metric("increase", "http_requests_total")).alias(
            "error_share"
        ),
        F.try_divide(hits, hits + misses).alias("hit_rate"),
    )
    return (
        find_violations(
            model_status,
            AlertRule.equal("MODEL_NOT_LOADED", CRITICAL, F.col("least"), 0),
        )
        .union(
            find_violations(
                latency,
                AlertRule.above("HIGH_LATENCY", WARNING, F.col("p95"), MAX_P95_SECONDS),
            )
        )
        .union(
            find_violations(
                ratios,
                AlertRule.above(
                    "HIGH_ERROR_RATE", CRITICAL, F.col("error_share"), MAX_ERROR_RATE
                ),
                AlertRule.below(
                    "LOW_CACHE_HIT_RATE", WARNING, F.col("hit_rate"), MIN_CACHE_HIT_RATE
                ),
            )
        )
    )


def _sum_metric(value: Column | str, metric: str) -> Column:
    """Return an aggregate expression that sums ``value`` over one metric's rows, or 0 if there are none."""
    return coalesce_to_zero(
        F.sum(
            F.when(
                F.col("metric") == metric,
                F.col(value) if isinstance(value, str) else value,
            )
        )
    )


def _with_bucket_bound(buckets: DataFrame) -> DataFrame:
    """Parse the ``le`` label into a numeric ``bound`` column, dropping series with a non-numeric label."""
    label = F.col("le")
    bound = F.when(label == "+Inf", INFINITY).when(
        label.rlike(_NUMBER_PATTERN), label.try_cast("double")
    )
    return buckets.where(bound.isNotNull()).withColumn("bound", bound)


def _sum_sliding_windows(
    increases: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    windows = increases.groupBy(
        *group_cols, F.window("scraped_at", f"{WINDOW_MINUTES} minutes", "1 minute")
    )
    return windows.agg(F.sum("increase").alias(output_col)).select(
        *group_cols, F.col("window.start").alias("window_start"), output_col
    )
