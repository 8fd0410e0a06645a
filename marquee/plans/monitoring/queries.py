"""Monitoring queries over a directory of input tables. Outputs are written to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.monitoring import cycles, history, metrics
from marquee.session import new_workspace
from marquee.sources.datasets import load, table_path

__all__ = [
    "bucket_latency_quantiles",
    "counter_rates",
    "monitoring_report_24h",
    "monitoring_snapshot",
    "probe_results_by_movie",
    "probe_results_by_query",
    "probe_summary",
    "recent_alerts",
    "record_monitoring_cycles",
    "threshold_alerts",
    "watch_rule_alerts",
]


def probe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle's success rates, mean latencies and recommendation quality."""
    return cycles.summarise_cycles(load(spark, data_dir, "monitor_cycles"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per threshold violation across all cycles."""
    return cycles.explode_alerts(cycles.with_alerts(probe_summary(spark, data_dir)))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's ten latest alerts from the past 24 hours."""
    recent_cycles = history.read_last_day(spark, table_path(data_dir, "monitor_cycles"))
    alerts = cycles.get_latest_alerts(cycles.with_alerts(recent_cycles))
    return alerts.select(
        "instance_name", "recency", "cycle_id", "ts", "alert_type", "severity"
    )


def record_monitoring_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all cycles and return the stored history, which retains the latest 1000 per server."""
    history_df = history.record_cycles(
        spark, table_path(data_dir, "monitor_cycles"), new_workspace(spark, "history")
    )
    return history_df.select(
        "cycle_id",
        "instance_name",
        "recency",
        "ts",
        "health_status",
        "rec_success_rate",
        "avg_similarity",
        "search_success_rate",
        F.col("alerts.alert_type").alias("alert_types"),
    )


def monitoring_report_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's uptime, latency and quality over the last 24 hours, and publish them as Markdown."""
    return history.run_report(
        spark, table_path(data_dir, "monitor_cycles"), new_workspace(spark, "report")
    )


def probe_results_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all recommendation probes by test movie."""
    raw_df = load(spark, data_dir, "monitor_cycles")
    return cycles.summarise_probes(
        raw_df, "rec_probes", "movie_id", "num_recommendations", "avg_recommendations"
    )


def probe_results_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all search probes by test query."""
    raw_df = load(spark, data_dir, "monitor_cycles")
    return cycles.summarise_probes(
        raw_df, "search_probes", "query_text", "num_results", "avg_results"
    )


def monitoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's current gauge and counter values."""
    return metrics.compute_snapshot(load(spark, data_dir, "metric_samples"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second rates of the scraped counters over sliding five-minute windows."""
    return metrics.compute_rates(load(spark, data_dir, "metric_samples"))


def bucket_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency percentiles from the scraped histograms over sliding five-minute windows."""
    return metrics.compute_latency_quantiles(load(spark, data_dir, "metric_samples"))


def watch_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag servers with an unloaded model, high latency, high error rate or low cache hit rate per five-minute window."""
    return metrics.evaluate_alerts(load(spark, data_dir, "metric_samples"))
