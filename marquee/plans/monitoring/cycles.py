"""Summaries, alerts and reports for monitoring cycles. Each cycle probes one server's health, recommendations and search."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import array_mean, coalesce_to_empty
from marquee.functions.clock import make_timestamp_literal, parse_iso_timestamp
from marquee.functions.numbers import (
    INFINITY,
    finite_mean,
    coalesce_to_zero,
    fraction_where,
)
from marquee.operators.ranking import top_n_per_group
from marquee.operators.rules import CRITICAL, WARNING, AlertRule, evaluate_rules
from marquee.operators.staging import with_column_no_inline

# Alert thresholds.
MAX_HEALTH_MS = 1000
MIN_SUCCESS_RATE = 0.95
MIN_RECOMMENDATIONS = 3
MIN_SIMILARITY = 0.05

REPORT_WINDOW = timedelta(hours=24)
MAX_REPORTED_ALERTS = 10
REPORT_MEAN_COLUMNS = (
    "health_ms",
    "rec_success_rate",
    "rec_ms",
    "avg_recommendations",
    "avg_similarity",
    "search_success_rate",
    "search_ms",
)
SUMMARY_COLUMNS = (
    "cycle_id",
    "instance_name",
    "ts",
    "health_status",
    *REPORT_MEAN_COLUMNS,
    "avg_results",
)


def is_healthy() -> Column:
    """Return whether a summarised cycle's health check passed. The result is never null."""
    return F.col("health_status").eqNullSafe("healthy")


@cache
def _successful_probes() -> dict[str, Column]:
    return {
        f"_{probe_type}": F.filter(
            coalesce_to_empty(F.col(f"{probe_type}_probes")),
            lambda probe: probe["status"] == "success",
        )
        for probe_type in ("rec", "search")
    }


@cache
def _summary_metrics() -> dict[str, Column]:
    def success_rate(probe_type: str) -> Column:
        return coalesce_to_zero(
            F.try_divide(F.size(f"_{probe_type}"), F.array_size(f"{probe_type}_probes"))
        )

    def mean_or_default(field: str, default: float) -> Column:
        return F.coalesce(array_mean(F.col(field)), F.lit(default))

    return {
        "health_status": F.col("health_check.status"),
        "health_ms": F.col("health_check.response_time_ms"),
        "rec_success_rate": success_rate("rec"),
        "rec_ms": mean_or_default("_rec.response_time_ms", INFINITY),
        "avg_recommendations": mean_or_default("_rec.num_recommendations", 0.0),
        "avg_similarity": mean_or_default("_rec.avg_similarity", 0.0),
        "search_success_rate": success_rate("search"),
        "search_ms": mean_or_default("_search.response_time_ms", INFINITY),
        "avg_results": mean_or_default("_search.num_results", 0.0),
    }


def with_summary(raw_df: DataFrame) -> DataFrame:
    """Add ``ts`` and each row's probe success rates and means. Rows without a parseable timestamp are dropped.

    Means cover successful probes only. If there are none, response times default to infinity and other means to 0.
    """
    parsed_df = with_column_no_inline(
        raw_df, "ts", parse_iso_timestamp(F.col("checked_at"))
    ).where(F.col("ts").isNotNull())
    return (
        parsed_df.withColumns(_successful_probes())
        .withColumns(_summary_metrics())
        .drop(*_successful_probes())
    )


def summarise_cycles(raw_df: DataFrame) -> DataFrame:
    """Return one deduplicated summary row per cycle."""
    # Duplicates also match on the string columns; adding those to the key lets Spark hash-aggregate instead of sorting.
    return (
        with_summary(raw_df)
        .select(*SUMMARY_COLUMNS)
        .dropDuplicates(["cycle_id", "instance_name", "health_status"])
    )


@cache
def _evaluate_alert_rules(check_search: bool) -> Column:
    rules = [
        AlertRule("API_DOWN", CRITICAL, ~is_healthy()),
        AlertRule.above(
            "SLOW_RESPONSE",
            WARNING,
            F.when(is_healthy(), F.col("health_ms")),
            MAX_HEALTH_MS,
        ),
        AlertRule.below(
            "LOW_SUCCESS_RATE", CRITICAL, F.col("rec_success_rate"), MIN_SUCCESS_RATE
        ),
        AlertRule.below(
            "LOW_RECOMMENDATION_COUNT",
            WARNING,
            F.col("avg_recommendations"),
            MIN_RECOMMENDATIONS,
        ),
        AlertRule.below(
            "LOW_SIMILARITY", WARNING, F.col("avg_similarity"), MIN_SIMILARITY
        ),
    ]
    if check_search:
        rules.append(
            AlertRule.below(
                "LOW_SEARCH_SUCCESS_RATE",
                WARNING,
                F.col("search_success_rate"),
                MIN_SUCCESS_RATE,
            )
        )
    return evaluate_rules(rules)


def with_alerts(cycles_df: DataFrame, check_search: bool = False) -> DataFrame:
    """Add the ``alerts`` array to summarised cycles. Search failures trigger an alert only if ``check_search`` is set."""
    return cycles_df.withColumn("alerts", _evaluate_alert_rules(check_search))


def explode_alerts(cycles_df: DataFrame) -> DataFrame:
    """Explode each cycle's ``alerts`` array into one row per alert."""
    alerts_df = cycles_df.select("cycle_id", "instance_name", "ts", F.inline("alerts"))
    return alerts_df.select(
        "cycle_id",
        "alert_no",
        "alert_type",
        "severity",
        "instance_name",
        "ts",
        "observed",
    )


def filter_last_day(
    cycles_df: DataFrame, report_time: datetime | None = None
) -> DataFrame:
    """Return the cycles in the 24 hours up to ``report_time``, which defaults to the latest cycle's timestamp."""
    if report_time is None:
        return cycles_df.where(
            F.col("ts") > cycles_df.agg(F.max("ts") - F.lit(REPORT_WINDOW)).scalar()
        )
    return cycles_df.where(
        (F.col("ts") > make_timestamp_literal(report_time - REPORT_WINDOW))
        & (F.col("ts") <= make_timestamp_literal(report_time))
    )


def build_server_report(cycles_df: DataFrame) -> DataFrame:
    """Return each server's cycle count, time range, uptime and the mean of each metric's finite values."""
    return cycles_df.groupBy("instance_name").agg(
        F.count("*").alias("cycles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        fraction_where(is_healthy()).alias("uptime"),
        *(finite_mean(name).alias(name) for name in REPORT_MEAN_COLUMNS),
    )


def get_latest_alerts(
    cycles_df: DataFrame, limit: int = MAX_REPORTED_ALERTS
) -> DataFrame:
    """Return each server's latest alerts, ranked by ``recency`` with 1 as the newest."""
    newest_first = [F.desc("ts"), F.desc("cycle_id"), F.desc("alert_no")]
    return top_n_per_group(
        explode_alerts(cycles_df), ["instance_name"], newest_first, limit, "recency"
    )


def summarise_probes(
    raw_df: DataFrame,
    probes_col: str,
    group_field: str,
    size_field: str,
    avg_size_col: str,
) -> DataFrame:
    """Aggregate all cycles' probes by ``group_field``: count, success rate, and mean latency and size of successes."""
    fields = group_field, "status", "response_time_ms", size_field
    exploded_df = raw_df.select(
        "cycle_id", F.posexplode(probes_col).alias("place", "probe")
    )
    probes_df = exploded_df.select(
        "cycle_id", "place", *(f"probe.{name}" for name in fields)
    )
    is_success = F.col("status") == "success"
    return (
        probes_df.where(F.col(group_field).isNotNull())
        .distinct()
        .groupBy(group_field)
        .agg(
            F.count("*").alias("probes"),
            fraction_where(is_success).alias("success_rate"),
            F.avg(F.when(is_success, F.col("response_time_ms"))).alias("avg_ms"),
            F.avg(F.when(is_success, F.col(size_field))).alias(avg_size_col),
        )
    )
