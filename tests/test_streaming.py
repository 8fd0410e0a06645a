"""Test that streaming results match batch results across micro-batches, restarts and batch replays."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import batched

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import joins
from marquee.session import override_settings
from marquee.sources.datasets import stream_input, table_path
from marquee.sources.tables import Table
from marquee.streaming import (
    catalogue,
    keyed_limiter,
    monitoring,
    once,
    rate_limiter,
    runner,
    traffic,
)
from marquee.streaming.runner import StreamOptions, RunningStream
from tests.query_checks import reference_limiter_decisions
from tests.support import (
    assert_rows_equal,
    read_records,
    rows,
    run_reference_sql,
    write_table,
)

TRACK_STATE_ROWS_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    """Force micro-batch lookups to take the code path used for a large catalogue or model."""
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)


@pytest.fixture
def interrupted(tmp_path, monkeypatch):
    """Return a helper that streams one file per batch, fails after writing the first batch, then restarts."""

    def run(
        start_stream: Callable[[str, StreamOptions], RunningStream],
        table_name: str,
        *batches: list[dict],
    ) -> DataFrame:
        source_dir = tmp_path / "source"
        original_start = runner.start
        for i, records in enumerate(batches):
            os.utime(
                write_table(source_dir / f"{i}.parquet", table_name, records),
                (1000 + i,) * 2,
            )

        def start_with_failure(stream, folder, on_batch, *args):
            def write_then_fail(batch_df, label):
                on_batch(batch_df, label)
                raise InterruptedError("Stopped for the test")

            return original_start(stream, folder, write_then_fail, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="Stopped for the test"
        ):
            for module in (runner, catalogue, rate_limiter):
                patch.setattr(module, "start", start_with_failure)
            start_stream(str(source_dir), StreamOptions(max_files=1)).result()
        return start_stream(str(source_dir), StreamOptions(max_files=1)).result()

    return run


def split_in_half(records: list[dict]) -> tuple[list[dict], list[dict]]:
    return records[: len(records) // 2], records[len(records) // 2 :]


@pytest.mark.parametrize(
    ("start", "table", "definition"),
    [
        (traffic.start_service_counters, "request_log", "stream_service_counters"),
        (traffic.start_request_rates, "request_log", "stream_request_rates"),
        (traffic.start_route_trends, "server_log", "stream_route_trends"),
        (monitoring.start_rolling_uptime, "monitor_cycles", "stream_rolling_uptime"),
        (monitoring.start_cycle_alerts, "monitor_cycles", "probe_summary"),
    ],
)
def test_late_and_duplicate_rows_are_counted_once(
    spark, awkward_dir, tmp_path, interrupted, start, table, definition
):
    batches = split_in_half(read_records(awkward_dir, table))
    result_df = interrupted(
        lambda source, options: start(spark, source, str(tmp_path / "out"), options),
        table,
        *batches,
    )
    assert_rows_equal(result_df, run_reference_sql(awkward_dir, definition))


def test_stateful_stream_batches_run_with_aqe_enabled(spark, awkward_dir, tmp_path):
    calls_df = stream_input(
        spark, table_path(awkward_dir, "request_log"), "request_log"
    ).select("call_id", "ts")

    def select_aqe_setting(batch_df: DataFrame) -> DataFrame:
        return batch_df.limit(1).select(
            F.lit(batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")).alias(
                "value"
            )
        )

    stream = once.append_exactly_once(
        calls_df,
        "call_id",
        "ts",
        select_aqe_setting,
        Table(spark, str(tmp_path)),
        StreamOptions(),
    )
    assert rows(stream.result()) == [("true",)]


@pytest.mark.parametrize(
    ("setting", "calls_of_a_flood"),
    [("STRETCH", 200), ("STRETCH", 0), ("STRETCH", 15), ("STRETCH", 30), ("BATCH", 30)],
    ids=[
        "ordinary",
        "floods",
        "floods sooner or later",
        "one becomes a flood",
        "one is too many for its task",
    ],
)
def test_rate_limiter_state_persists_across_batches_and_restarts(
    spark, tmp_path, interrupted, monkeypatch, setting, calls_of_a_flood
):
    monkeypatch.setattr(keyed_limiter, f"FLOOD_CALLS_PER_{setting}", calls_of_a_flood)
    start = datetime(2024, 3, 10, 1, 58)
    output_path = str(tmp_path / "out")
    calls = [
        {
            "call_id": i,
            "client_ip": ["a", "a", "b", None][i % 4],
            "ts": start + timedelta(seconds=i // 2 * 5),
        }
        for i in range(120)
    ]
    late_call = {"call_id": 999, "client_ip": "a", "ts": start}
    result_df = interrupted(
        lambda source, options: rate_limiter.start_rate_limiter(
            spark, source, output_path, 3, options
        ),
        "request_log",
        calls[:45],
        calls[44:50],
        [*calls[49:], late_call],
    )
    assert_rows_equal(result_df, reference_limiter_decisions(calls, 3))
    assert rows(Table(spark, f"{output_path}/out_of_order").read(), "call_id") == [
        (999,)
    ]


@pytest.mark.parametrize(
    "order",
    [("ts", "call_id"), ("client_ip", "ts", "call_id")],
    ids=["by time", "by client"],
)
def test_ordered_log_replay_produces_decision_for_every_call(
    spark, data_dir, tmp_path, order
):
    request_log = read_records(data_dir, "request_log")
    output_path = str(tmp_path / "out")
    request_log.sort(
        key=lambda call: [
            call[name] or "" if name == "client_ip" else call[name] for name in order
        ]
    )
    for i, calls in enumerate(batched(request_log, len(request_log) // 5 + 1)):
        os.utime(
            write_table(tmp_path / f"log/{i}.parquet", "request_log", calls),
            (1000 + i,) * 2,
        )
    stream = rate_limiter.start_rate_limiter(
        spark, str(tmp_path / "log"), output_path, 60, StreamOptions(max_files=1)
    )
    assert_rows_equal(stream.result(), reference_limiter_decisions(request_log, 60))
    assert not Table(spark, f"{output_path}/out_of_order").exists()


def test_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path / "out"))
    for i in range(2):
        log_path = write_table(
            tmp_path / f"log {i}.parquet", "request_log", [{"call_id": i}]
        )
        calls_df = stream_input(spark, log_path, "request_log")
        runner.start(
            calls_df, str(tmp_path / f"run {i}"), table.append, StreamOptions()
        ).awaitTermination()
    assert rows(table.read(), "call_id") == [(0,), (1,)]


def test_watermark_evicts_old_state(spark, tmp_path):
    for i, day in enumerate([1, 10, 20, 1]):
        call = {
            "call_id": i,
            "endpoint": "search",
            "status_code": 200,
            "ts": datetime(2024, 1, day),
        }
        os.utime(
            write_table(tmp_path / f"log/{i}.parquet", "request_log", [call]),
            (1000 + i,) * 2,
        )
    stream = traffic.start_request_rates(
        spark,
        str(tmp_path / "log"),
        str(tmp_path / "out"),
        StreamOptions(None, 1, "3 days"),
    )
    assert stream.wait() == 1
    assert rows(stream.result(), "requests") == [(1,)] * 15
    assert all(
        operator.numRowsRemoved
        for operator in stream.query.recentProgress[2].stateOperators
    )


def get_state_row_counts(stream: RunningStream) -> list[int]:
    return [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in stream.query.recentProgress
    ]


def test_long_replay_keeps_state_bounded_and_counts_late_rows_once(spark, tmp_path):
    def make_call(day: int, index: int) -> dict:
        ts = datetime(2024, 1, 1) + timedelta(days=day, minutes=70 * index)
        return {
            "call_id": 100 * day + index,
            "endpoint": "search",
            "status_code": 200,
            "ts": ts,
        }

    for day in range(9):
        late_calls = [
            make_call(earlier_day, 0) for earlier_day in range(day - day % 3)
        ] * 2 + [make_call(day // 2, 3), make_call(-30_000, 0)]
        calls = [make_call(day, index) for index in range(1, 21)] + late_calls
        os.utime(
            write_table(tmp_path / f"log/{day}.parquet", "request_log", calls),
            (1000 + day,) * 2,
        )
    with override_settings(spark, TRACK_STATE_ROWS_SETTINGS):
        stream = traffic.start_request_rates(
            spark,
            str(tmp_path / "log"),
            str(tmp_path / "out"),
            StreamOptions(max_files=1),
        )
    assert stream.wait() == 0
    assert rows(stream.result(), "requests") == [(1,)] * 5 * (9 * 20 + 6 + 1)
    assert (
        len(set(get_state_row_counts(stream)[3:])) == 1
        and 0 < max(get_state_row_counts(stream)) < 35
    )


def test_idle_client_state_is_evicted_without_changing_decisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_limiter, "IDLE_CHECK_MILLISECONDS", 1)
    monkeypatch.setattr(keyed_limiter, "FLOOD_CALLS_PER_STRETCH", 10)
    request_log = []
    output_path = str(tmp_path / "out")
    for day in range(5):
        clients = (
            ["regular"] * 4
            + [f"visitor {day} {i}" for i in range(6)]
            + ["flood"] * 20 * (day == 0)
        )
        day_start = datetime(2024, 1, 1 + day)
        calls = [
            {"call_id": 100 * day + i, "client_ip": client, "ts": day_start}
            for i, client in enumerate(clients)
        ]
        os.utime(
            write_table(tmp_path / f"log/{day}.parquet", "request_log", calls),
            (1000 + day,) * 2,
        )
        request_log += calls
    with override_settings(spark, TRACK_STATE_ROWS_SETTINGS):
        stream = rate_limiter.start_rate_limiter(
            spark, str(tmp_path / "log"), output_path, 3, StreamOptions(max_files=1)
        )
    assert_rows_equal(stream.result(), reference_limiter_decisions(request_log, 3))
    assert get_state_row_counts(stream) == [8, 14, 13, 13, 13]
    assert rows(Table(spark, f"{output_path}/clients", key=["client"]).read()) == []
