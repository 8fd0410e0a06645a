"""Streaming alerts and rolling uptime metrics for monitoring cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import is_finite
from marquee.operators.rules import CRITICAL, WARNING
from marquee.plans.monitoring.cycles import (
    SUMMARY_COLUMNS,
    is_healthy,
    with_alerts,
    with_summary,
)
from marquee.sources.datasets import stream_input
from marquee.sources.partitioned import PartitionedTable, Partitioning
from marquee.streaming.once import (
    TotalsSpec,
    append_exactly_once,
    upsert_running_totals,
)
from marquee.streaming.runner import StreamOptions, RunningStream


def _read_cycle_summaries(
    spark: SparkSession, probe_results: str, pace: StreamOptions, *columns: str
) -> DataFrame:
    return with_summary(
        stream_input(spark, probe_results, "monitor_cycles", pace.max_files)
    ).select(*columns)


def _with_alert_severity(cycles: DataFrame) -> DataFrame:
    severities = F.col("alerts.severity")
    worst_severity = F.when(F.array_contains(severities, CRITICAL), CRITICAL).when(
        F.size(severities) > 0, WARNING
    )
    return with_alerts(cycles).withColumn("worst_severity", worst_severity)


def start_cycle_alerts(
    spark: SparkSession,
    probe_results: str,
    history: str,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Start a stream that appends each cycle's summary, alerts and worst severity to ``history`` exactly once."""
    cycles = _read_cycle_summaries(spark, probe_results, pace, *SUMMARY_COLUMNS)
    table = PartitionedTable(
        spark, history, _with_alert_severity(cycles).schema, Partitioning.by_day("ts")
    )
    return append_exactly_once(
        cycles, "cycle_id", "ts", _with_alert_severity, table, pace
    )


def start_rolling_uptime(
    spark: SparkSession,
    probe_results: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Start a stream that maintains each server's uptime, health check latency and success rate.

    Metrics are aggregated over 24-hour windows that slide every hour.
    """
    metrics = {
        "uptime": F.when(is_healthy(), 1.0).otherwise(0.0),
        "health_ms": F.when(is_finite(F.col("health_ms")), F.col("health_ms")),
        "rec_success_rate": F.col("rec_success_rate"),
    }

    def compute_increments(cycles: DataFrame) -> DataFrame:
        return cycles.select(
            "instance_name",
            F.window("ts", "24 hours", "1 hour")["start"].alias("window_start"),
            F.lit(1).alias("cycles"),
            *(value.alias(f"{name}_sum") for name, value in metrics.items()),
            *(
                value.isNotNull().cast("int").alias(f"{name}_count")
                for name, value in metrics.items()
            ),
        )

    means = {name: F.try_divide(f"{name}_sum", f"{name}_count") for name in metrics}
    spec = TotalsSpec(
        compute_increments,
        ["instance_name", "window_start"],
        means,
        Partitioning.by_day("window_start"),
    )
    input_columns = (
        "cycle_id",
        "instance_name",
        "ts",
        "health_status",
        "health_ms",
        "rec_success_rate",
    )
    return upsert_running_totals(
        _read_cycle_summaries(spark, probe_results, pace, *input_columns),
        "cycle_id",
        "ts",
        spec,
        output,
        pace,
    )
