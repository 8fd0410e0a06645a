"""Test the monitoring history, published reports and CLI."""

from __future__ import annotations

from datetime import datetime

import pytest
from marquee.plans.monitoring.cycles import (
    explode_alerts,
    summarise_cycles,
    with_alerts,
)
from marquee.plans.monitoring.history import (
    read_cycles,
    read_last_day,
    record_cycles,
    run_report,
)
from marquee.sources.datasets import table_path
from marquee.sources.schemas import SchemaError
from marquee.sources.tables import Table
from marquee.streaming.monitoring import start_cycle_alerts
from tests.support import count_files_read, make_df, rows, run_command, write_table


def make_monitor_cycle(hour: int, status: str = "healthy") -> dict:
    probe = {"status": "success", "num_recommendations": 5, "avg_similarity": 0.2}
    return {
        "cycle_id": hour,
        "instance_name": "api-1",
        "checked_at": f"2024-01-01T{hour:02}:00:00",
        "health_check": {
            "status": status,
            "response_time_ms": 4.0 if status == "healthy" else float("inf"),
        },
        "rec_probes": [probe],
    }


def test_history_retains_latest_cycles_but_report_covers_all(spark, tmp_path):
    history_path = str(tmp_path / "history")
    for name, cycles in {
        "new": [make_monitor_cycle(3), make_monitor_cycle(4, "error")],
        "late": [make_monitor_cycle(1), make_monitor_cycle(2), make_monitor_cycle(3)],
    }.items():
        retained_df = record_cycles(
            spark,
            write_table(tmp_path / name, "monitor_cycles", cycles),
            history_path,
            kept_cycles=3,
        )
    assert rows(retained_df, "recency", "cycle_id", "health_ms") == [
        (1, 4, float("inf")),
        (2, 3, 4.0),
        (3, 2, 4.0),
    ]

    def render_report(name: str, report_time: datetime | None) -> str:
        run_report(spark, history_path, str(tmp_path / name), report_time)
        return "".join(
            path.read_text() for path in sorted(tmp_path.glob(f"{name}/*/part-*"))
        )

    latest_report = render_report("latest", None)
    assert latest_report.startswith("# Monitoring report\n\n| Server | Cycles |")
    assert (
        "| api-1 | 4 | 2024-01-01 01:00:00 | 2024-01-01 04:00:00 | 75.00% | 4.0 ms | 100.00% | n/a |"
        in latest_report
    )
    assert latest_report.endswith(
        "| api-1 | 2024-01-01 04:00:00 | CRITICAL | API_DOWN | n/a |\n"
    )
    healthy_report = render_report("calm", datetime(2024, 1, 1, 3))
    assert "No alerts" in healthy_report and "No cycles" not in healthy_report
    assert "No cycles" in render_report("idle", datetime(2024, 1, 2, 4))


def test_read_last_day_scans_at_most_two_days_of_history(spark, tmp_path):
    timestamps = [
        f"2024-01-{day:02}T{hour:02}:00:00" for day in range(1, 11) for hour in (6, 18)
    ]
    cycles = [
        make_monitor_cycle(0) | {"cycle_id": i, "checked_at": ts}
        for i, ts in enumerate([*timestamps, "no time"])
    ]
    raw_path = write_table(tmp_path / "raw.parquet", "monitor_cycles", cycles)
    batch_path = str(tmp_path / "recorded")
    stream_path = str(tmp_path / "streamed")
    for _ in range(2):
        record_cycles(spark, raw_path, batch_path)
    start_cycle_alerts(spark, raw_path, stream_path).wait()
    for source in (raw_path, batch_path, stream_path):
        assert read_cycles(spark, source).count() == len(timestamps)
        for report_time, expected in (
            (None, [(18,), (19,)]),
            (datetime(2024, 1, 4, 6), [(5,), (6,)]),
        ):
            recent_df = read_last_day(spark, source, report_time).select("cycle_id")
            assert (
                sum(count_files_read(recent_df).values()) <= 2
                and rows(recent_df) == expected
            )


def test_report_rejects_missing_or_invalid_source(spark, tmp_path):
    Table(spark, str(tmp_path / "json"), file_format="json").replace(spark.range(1))
    Table(spark, str(tmp_path / "other")).replace(spark.range(1))
    for name, error in (
        ("missing", FileNotFoundError),
        ("json", SchemaError),
        ("other", SchemaError),
    ):
        with pytest.raises(error):
            run_report(spark, str(tmp_path / name), str(tmp_path / "report"))


def test_search_failure_alert_is_opt_in(spark):
    cycles_df = summarise_cycles(
        make_df(spark, "monitor_cycles", [make_monitor_cycle(1)])
    )
    assert rows(explode_alerts(with_alerts(cycles_df))) == []
    assert rows(
        explode_alerts(with_alerts(cycles_df, check_search=True)), "alert_type"
    ) == [("LOW_SEARCH_SUCCESS_RATE",)]


def test_cli_runs_jobs_streams_and_queries(spark, awkward_dir, tmp_path, capsys):
    run_command(
        spark, "load-report", table_path(awkward_dir, "request_log"), tmp_path / "load"
    )
    assert {path.parent.name for path in tmp_path.glob("load/*/*/*.json")} == {
        "summary",
        "status_codes",
        "endpoints",
    }
    run_command(
        spark,
        "stream-routes",
        table_path(awkward_dir, "server_log"),
        tmp_path / "routes",
        "--max-files",
        1,
    )
    assert ("/movie/{id}",) in rows(
        Table(spark, str(tmp_path / "routes")).read(), "route"
    )
    run_command(
        spark,
        "query",
        "catalogue_pages_by_rating",
        awkward_dir,
        "--output",
        tmp_path / "pages",
    )
    paginated_rows = rows(
        spark.read.parquet(str(tmp_path / "pages")), "row_offset", "movie_id"
    )
    capsys.readouterr()
    run_command(
        spark, "page", table_path(awkward_dir, "movies"), "--limit", 3, "--offset", 40
    )
    printed_ids = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert printed_ids == [
        "id",
        *(str(movie_id) for _, movie_id in paginated_rows[40:43]),
    ]
