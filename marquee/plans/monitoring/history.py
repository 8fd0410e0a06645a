"""Persist the monitoring cycle history and generate the daily report from it."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.clock import parse_iso_timestamp
from marquee.operators.joins import prefilter_by_keys
from marquee.operators.ranking import top_n_per_group
from marquee.operators.staging import keep
from marquee.plans.monitoring import cycles
from marquee.sources.datasets import read_input
from marquee.sources.files import Location
from marquee.sources.partitioned import PartitionedTable, Partitioning
from marquee.sources.schemas import TABLE_SCHEMAS, SchemaError, require_columns
from marquee.sources.tables import Table, VersionStore, empty_dataframe

MAX_RETAINED_CYCLES = 1000
_SUMMARIES_DIR = "summaries"
HISTORY_SCHEMA = f"""
    {TABLE_SCHEMAS["monitor_cycles"]}, ts timestamp_ntz, health_status string,
    {", ".join(f"{name} double" for name in (*cycles.REPORT_MEAN_COLUMNS, "avg_results"))},
    alerts array<struct<alert_no int, alert_type string, severity string, observed double>>, recency int"""

# Columns of the report's server table: (heading, source column, scale factor, number format).
_REPORT_COLUMNS = (
    ("Uptime", "uptime", 100, "%.2f%%"),
    ("Health check", "health_ms", 1, "%.1f ms"),
    ("Recommendations answered", "rec_success_rate", 100, "%.2f%%"),
    ("Recommendation time", "rec_ms", 1, "%.1f ms"),
    ("List length", "avg_recommendations", 1, "%.1f"),
    ("Similarity", "avg_similarity", 1, "%.3f"),
    ("Searches answered", "search_success_rate", 100, "%.2f%%"),
    ("Search time", "search_ms", 1, "%.1f ms"),
)


def get_history_table(spark: SparkSession, path: str) -> Table:
    """Return the JSON history table at ``path``. It reads as empty until cycles are recorded."""
    return Table(spark, path, HISTORY_SCHEMA, file_format="json")


def _get_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = cycles.summarise_cycles(
        empty_dataframe(spark, TABLE_SCHEMAS["monitor_cycles"])
    ).schema
    return PartitionedTable(spark, path, schema, Partitioning.by_day("ts"))


def record_cycles(
    spark: SparkSession,
    probe_results: str,
    history: str,
    kept_cycles: int = MAX_RETAINED_CYCLES,
) -> DataFrame:
    """Merge cycles with their probes, summary and alerts into the history and return the updated history.

    Only the latest ``kept_cycles`` cycles per server are retained. Summaries of all cycles are stored in a separate
    table partitioned by day, so reports are unaffected by the retention limit.
    """
    history_table = get_history_table(spark, history)
    summary_table = _get_daily_table(spark, f"{history}/{_SUMMARIES_DIR}")
    raw_df = read_input(spark, probe_results, "monitor_cycles")
    new_summaries = cycles.summarise_cycles(raw_df)
    if summary_table.exists():
        existing_ids = summary_table.read_around(cycles.with_summary(raw_df)).select(
            "cycle_id"
        )
        new_summaries = new_summaries.join(
            prefilter_by_keys(existing_ids, raw_df, "cycle_id"), "cycle_id", "left_anti"
        )
    summary_table.append(new_summaries)
    incoming_df = cycles.with_alerts(cycles.with_summary(raw_df))
    merged_df = (
        history_table.read()
        .drop("recency")
        .unionByName(incoming_df)
        .dropDuplicates(["cycle_id"])
    )
    history_table.replace(
        top_n_per_group(
            merged_df,
            ["instance_name"],
            [F.desc("ts"), F.desc("cycle_id")],
            kept_cycles,
            "recency",
        )
    )
    return history_table.read()


def _open_cycle_source(
    spark: SparkSession, recorded: str
) -> PartitionedTable | DataFrame:
    """Open a path as a day-partitioned summary table, or as a DataFrame of summaries or raw probe results."""
    location = Location(spark, recorded)
    tables = (Table(spark, f"{recorded}/{_SUMMARIES_DIR}"), Table(spark, recorded))
    if not location.exists():
        raise FileNotFoundError(f"There are no monitoring cycles at {recorded}")
    if table := next(filter(Table.exists, tables), None):
        latest_version = Location(spark, table.versions.latest().path)
        if not latest_version.has_match("part-*"):
            return _get_daily_table(spark, table.path)
        if not latest_version.has_match("*.parquet"):
            raise SchemaError(
                f"The table at {recorded} is not Parquet, so it is no complete record of cycles"
            )
    df = table.read() if table else spark.read.parquet(recorded)
    if "health_check" not in df.columns:
        require_columns(
            df.columns, cycles.SUMMARY_COLUMNS, f"The table of cycles at {recorded}"
        )
    return df


def _to_summaries(df: DataFrame) -> DataFrame:
    return (
        cycles.summarise_cycles(df)
        if "health_check" in df.columns
        else df.select(*cycles.SUMMARY_COLUMNS)
    )


def read_cycles(spark: SparkSession, recorded: str) -> DataFrame:
    """Read all cycle summaries from a history (written in batch or by a stream) or from raw probe results."""
    source = _open_cycle_source(spark, recorded)
    return (
        source.read() if isinstance(source, PartitionedTable) else _to_summaries(source)
    )


def read_last_day(
    spark: SparkSession, recorded: str, report_time: datetime | None = None
) -> DataFrame:
    """Read cycle summaries for the 24 hours up to ``report_time``, which defaults to the latest cycle's timestamp.

    A history is pruned to two daily partitions. For raw results, the date filter is pushed down to the Parquet scan.
    """
    source = _open_cycle_source(spark, recorded)
    if isinstance(source, PartitionedTable):
        end_day = (
            (report_time.date() - date(1970, 1, 1)).days
            if report_time
            else source.last_partition() or 0
        )
        source = source.read_where(
            F.col("day").between(end_day - cycles.REPORT_WINDOW.days, end_day)
        )
    elif "health_check" in source.columns:
        report_time = (
            report_time
            or source.agg(F.max(parse_iso_timestamp(F.col("checked_at")))).first()[0]
            or datetime.max
        )
        source = source.where(
            F.col("checked_at")
            >= (report_time - cycles.REPORT_WINDOW).date().isoformat()
        )
    return cycles.filter_last_day(_to_summaries(source), report_time)


def publish_report(
    cycles_with_alerts: DataFrame, output: str, report_time: datetime | None = None
) -> DataFrame:
    """Publish a Markdown report for the 24 hours up to ``report_time`` and return the per-server metrics.

    Spark writes the lines in order, so concatenating the output part files gives the full report. There is only
    one file unless the number of servers is very large.
    """
    recent_cycles = keep(
        cycles.filter_last_day(cycles_with_alerts, report_time).select(
            *cycles.SUMMARY_COLUMNS, "alerts"
        )
    )
    server_metrics = cycles.build_server_report(recent_cycles)
    with VersionStore(cycles_with_alerts.sparkSession, output).writing() as version_dir:
        _render_report_lines(
            server_metrics, cycles.get_latest_alerts(recent_cycles)
        ).write.text(version_dir)
    return server_metrics


def run_report(
    spark: SparkSession, recorded: str, output: str, report_time: datetime | None = None
) -> DataFrame:
    """Publish the daily report from the last day's cycles in a history or in raw probe results."""
    return publish_report(
        cycles.with_alerts(read_last_day(spark, recorded, report_time)),
        output,
        report_time,
    )


def _render_report_lines(server_metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    server_cells = {
        "Server": F.col("instance_name"),
        "Cycles": F.col("cycles"),
        "From": F.col("first_ts"),
        "To": F.col("last_ts"),
        **{
            heading: _format_number(F.col(name) * factor, fmt)
            for heading, name, factor, fmt in _REPORT_COLUMNS
        },
    }
    alert_cells = {
        "Server": F.col("instance_name"),
        "Time": F.col("ts"),
        "Severity": F.col("severity"),
        "Alert": F.col("alert_type"),
        "Observed": _format_number(F.col("observed"), "%.3f"),
    }
    sections = (
        _render_section(
            1,
            "# Monitoring report",
            server_metrics,
            F.lit(0),
            server_cells,
            "No cycles in the last 24 hours.",
        ),
        _render_section(
            2,
            "\n## Latest alerts",
            alerts,
            F.col("recency"),
            alert_cells,
            "No alerts in the last 24 hours.",
        ),
    )
    return (
        reduce(DataFrame.union, sections)
        .orderBy("section", "server", "place")
        .select("line")
    )


def _render_section(
    section_number: int,
    title: str,
    df: DataFrame,
    sort_key: Column,
    cells: dict[str, Column],
    empty_message: str,
) -> DataFrame:
    """Render a title and Markdown table rows keyed by server and ``sort_key``, or ``empty_message`` if there are none."""
    escaped_cells = (
        F.regexp_replace(cell.cast("string"), r"[|\r\n]", " ")
        for cell in cells.values()
    )
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *escaped_cells), F.lit(" |"))
    table_header = f"| {' | '.join(cells)} |\n|{' --- |' * len(cells)}"
    section_header = F.when(F.count("*") > 0, f"{title}\n\n{table_header}").otherwise(
        f"{title}\n\n{empty_message}"
    )
    body_df = df.select(F.lit(section_number), "instance_name", sort_key, line)
    header_df = df.agg(F.lit(section_number), F.lit(None), F.lit(0), section_header)
    return body_df.union(header_df).toDF("section", "server", "place", "line")


def _format_number(value: Column, fmt: str) -> Column:
    return F.when(value.isNull(), "n/a").otherwise(F.format_string(fmt, value))
