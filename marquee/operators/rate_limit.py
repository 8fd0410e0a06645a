"""Sliding-window rate limiting: admit a call if its client had fewer than ``limit`` calls admitted in the last minute.

Rejected calls do not count, so each decision depends on earlier ones and cannot be expressed as a window frame. The
dependency is short-lived, though: if a client made at most ``limit`` calls in the last two minutes of an hour, all
calls in the last minute were admitted regardless of earlier history, and they are the only state the next hour needs.
A client's history is split at every such hour into sessions (the ``stretch`` column), which are processed in parallel.

A session with too many calls for one task is a flood. In a flood, a slot is reused almost as soon as it is freed, so
only the first calls after each expected expiry can be admitted. These candidates are selected in parallel, a few hours
at a time, and evaluated by one task, whose input is bounded by the limit and the time span regardless of the client's
request rate. A join on the call id then labels all calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.clock import to_epoch_microseconds
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import collect_top_n, top_n_per_group
from marquee.operators.staging import broadcast_if_small, keep, materialise_with_metrics
from marquee.session import new_workspace

WINDOW_MICROSECONDS = 60_000_000
# About 30 seconds of work for one task. Below this, the extra shuffles of flood handling cost more than they save.
MAX_SESSION_CALLS = 20_000_000
DECISION_SCHEMA = "call_id bigint, client_ip string, ts timestamp_ntz, recent_admitted int, admitted boolean"

_SESSION_KEY = ["stretch", "client_ip"]
# A call can appear in two sessions: its own and, as context, the next.
_CALL_KEY = ["stretch", "call_id"]
# Each flood pass looks ahead this many windows. Expiries drift by about one call per window, so allow for two.
_WINDOWS_PER_PASS, _DRIFT_CALLS = 360, 2

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_rate_limit(
    calls: DataFrame, limit: int, max_stretch_calls: int = MAX_SESSION_CALLS
) -> DataFrame:
    """Admit or reject each call (``call_id``, ``client_ip``, ``ts``) in time and id order. Duplicate rows count once.

    ``recent_admitted`` counts the client's earlier admitted calls that are less than a minute old. Calls
    with a null ``client_ip`` are always admitted.
    """
    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    hour = F.col("hour")
    first_hour = F.col("first_hour")
    has_client = F.col("client_ip").isNotNull()
    busy_hours, metrics = materialise_with_metrics(
        _find_busy_hours(calls.where(has_client), limit, max_stretch_calls),
        count=F.count("*"),
        floods=F.count("is_flood"),
    )
    # Copy calls in an hour's last minute into the next hour as context, if that hour starts a new session.
    context_flags = F.when(
        has_client & (F.minute("ts") == 59), F.lit([False, True])
    ).otherwise(F.lit([False]))
    with_context = calls.select(
        "call_id", "client_ip", "ts", F.explode(context_flags).alias("is_context")
    ).withColumn("hour", _epoch_hour() + F.col("is_context").cast("int"))
    sessionised = (
        skew_safe_join(
            with_context,
            broadcast_if_small(busy_hours, metrics["count"]),
            ["client_ip", "hour"],
            "left",
        )
        .where(~F.col("is_context") | (F.coalesce(first_hour, hour) == hour))
        .withColumn(
            "stretch",
            F.when(has_client, F.coalesce(first_hour, hour)).otherwise(
                F.col("call_id")
            ),
        )
    )
    columns = [*_SESSION_KEY, "ts", "call_id", "is_context"]
    in_flood = F.col("is_flood").isNotNull()
    decisions = _decided_in_order(
        sessionised.where(~in_flood).select(columns), limit
    ).drop("stretch")
    if not metrics["floods"]:
        return decisions
    return decisions.unionByName(
        _rate_limit_floods(sessionised.where(in_flood).select(columns), limit)
    )


def _epoch_hour() -> Column:
    return F.unix_date(F.to_date("ts")).cast("bigint") * 24 + F.hour("ts")


def _decided_in_order(calls: DataFrame, limit: int) -> DataFrame:
    """Run the sequential rate limiter, processing each session within a single task."""
    sorted_calls = calls.repartition(*_SESSION_KEY).sortWithinPartitions(
        *_SESSION_KEY, "ts", "call_id"
    )
    return sorted_calls.mapInArrow(
        _make_rate_limiter(limit), f"stretch bigint, {DECISION_SCHEMA}"
    )


def _find_busy_hours(calls: DataFrame, limit: int, max_stretch_calls: int) -> DataFrame:
    """Return the hours of multi-hour or oversized sessions, with ``first_hour`` and ``is_flood`` (true or null)."""
    hour = F.col("hour")
    ends_over_limit = F.col("closing") > limit
    client_window = Window.partitionBy("client_ip").orderBy("hour")
    hourly_counts = calls.groupBy("client_ip", _epoch_hour().alias("hour")).agg(
        F.count("*").alias("calls"), F.count_if(F.minute("ts") >= 58).alias("closing")
    )
    # An hour that ends over the limit extends its session into the next hour.
    hour_offsets = F.explode(
        F.when(ends_over_limit, F.lit([0, 1])).when(
            F.col("calls") > max_stretch_calls, F.lit([0])
        )
    )
    busy_hours = (
        hourly_counts.withColumn("step", hour_offsets)
        .groupBy("client_ip", (hour + F.col("step")).alias("hour"))
        .agg(
            F.sum(F.when(F.col("step") == 0, F.col("calls"))).alias("calls"),
            (F.max("step") == 0).alias("is_first"),
        )
    )
    sessionised = busy_hours.withColumn(
        "first_hour", F.max(F.when(F.col("is_first"), hour)).over(client_window)
    )
    session_call_count = F.sum("calls").over(
        Window.partitionBy("client_ip", "first_hour")
    )
    is_flood = F.when(session_call_count > max_stretch_calls, True)
    return sessionised.select(
        "client_ip", "hour", "first_hour", is_flood.alias("is_flood")
    )


def _session_position() -> Column:
    """Return a call's sort key in its session: microseconds ``elapsed`` since the first hour began, then its id."""
    elapsed = (
        to_epoch_microseconds(F.col("ts")) - F.col("stretch") * 60 * WINDOW_MICROSECONDS
    )
    return F.struct(elapsed.alias("elapsed"), "call_id")


def _rate_limit_floods(calls: DataFrame, limit: int) -> DataFrame:
    spark = calls.sparkSession
    workspace = new_workspace(calls.sparkSession, "floods")
    # Write in time order so that each pass reads only the files covering its time range.
    with_elapsed = calls.distinct().withColumn(
        "elapsed", _session_position()["elapsed"]
    )
    with_elapsed.orderBy("elapsed", "call_id").write.parquet(f"{workspace}/calls")
    staged_calls = spark.read.schema(with_elapsed.schema).parquet(f"{workspace}/calls")
    floods = staged_calls.groupBy(*_SESSION_KEY).agg(
        F.max("elapsed").alias("end"),
        F.struct(
            (F.min("elapsed") - 1).alias("elapsed"), F.min("call_id").alias("call_id")
        ).alias("settled"),
        F.array()
        .cast("array<struct<ts timestamp_ntz, call_id bigint>>")
        .alias("recent"),
    )
    watermark = F.col("settled.elapsed")
    while True:
        floods, metrics = materialise_with_metrics(
            floods, count=F.count("*"), least=F.min(watermark), most=F.max(watermark)
        )
        if not metrics["count"]:
            break
        in_range = F.col("elapsed").between(
            metrics["least"], metrics["most"] + _WINDOWS_PER_PASS * WINDOW_MICROSECONDS
        )
        admitted, floods = _run_flood_pass(
            staged_calls.where(in_range), floods, metrics["count"], limit
        )
        admitted.select(*_CALL_KEY, "recent_admitted").write.parquet(
            f"{workspace}/admitted", mode="append"
        )
    all_admitted = spark.read.parquet(f"{workspace}/admitted").hint("merge")
    labelled = staged_calls.where(~F.col("is_context")).join(
        all_admitted, _CALL_KEY, "left"
    )
    recent_count = F.coalesce("recent_admitted", F.lit(limit)).alias("recent_admitted")
    return labelled.select(
        "call_id",
        "client_ip",
        "ts",
        recent_count,
        F.col("recent_admitted").isNotNull().alias("admitted"),
    )


def _run_flood_pass(
    calls: DataFrame, floods: DataFrame, flood_count: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each flood's next admitted calls, and the floods whose ``settled`` watermark has not reached ``end``.

    The expiry times of the ``recent`` admissions, repeated every window, divide time into buckets. Each bucket
    contributes its first calls as candidates, plus its last call as a sentinel: if the sentinel is rejected, so is
    every skipped call. A pass is therefore exact up to the first admitted sentinel, and always for its first window.
    """
    since_watermark = F.col("elapsed") - F.col("settled.elapsed")
    expiries = F.transform(
        "recent",
        lambda call: to_epoch_microseconds(call["ts"]) - F.col("settled.elapsed"),
    )
    with_phases = floods.withColumn(
        "phases",
        F.transform(
            expiries, lambda expiry: F.pmod(expiry, F.lit(WINDOW_MICROSECONDS))
        ),
    )
    pending = calls.join(
        broadcast_if_small(with_phases, flood_count * limit), _SESSION_KEY
    ).where(
        (_session_position() > F.col("settled"))
        & (since_watermark <= _WINDOWS_PER_PASS * WINDOW_MICROSECONDS)
    )
    phase = F.size(
        F.filter("phases", lambda start: start <= since_watermark % WINDOW_MICROSECONDS)
    )
    bucket_capacity = limit + _DRIFT_CALLS * F.floor(
        since_watermark / WINDOW_MICROSECONDS
    )
    bucketed = pending.select(
        *_SESSION_KEY,
        "ts",
        "call_id",
        bucket_capacity.alias("places"),
        phase.alias("phase"),
    )
    bucket_key = [*_SESSION_KEY, "places", "phase"]
    sort_key = F.struct("ts", "call_id")
    first_calls = top_n_per_group(
        bucketed,
        bucket_key,
        ["ts", "call_id"],
        limit + _DRIFT_CALLS * _WINDOWS_PER_PASS,
    )
    overflowing = (
        bucketed.groupBy(bucket_key)
        .agg(F.max(sort_key).alias("last"), F.count("*").alias("calls"))
        .where("calls > places")
    )
    sentinels = keep(overflowing.select(*_SESSION_KEY, "last.*"))
    candidates = (
        first_calls.where("rank <= places")
        .select(sentinels.columns)
        .union(sentinels)
        .withColumn("is_context", F.lit(False))
    )
    context = floods.select(*_SESSION_KEY, F.inline("recent"), F.lit(True))
    provisional = keep(
        _decided_in_order(candidates.union(context), limit).where("admitted")
    )

    cutoffs = (
        provisional.join(sentinels, _CALL_KEY, "left_semi")
        .groupBy(*_SESSION_KEY)
        .agg(F.min(sort_key).alias("doubt"))
    )
    with_cutoff = floods.join(cutoffs, _SESSION_KEY, "left")
    admitted = keep(
        provisional.join(with_cutoff, _SESSION_KEY).where(
            F.col("doubt").isNull() | (sort_key < F.col("doubt"))
        )
    )
    history = admitted.select(sentinels.columns).union(
        context.select(sentinels.columns)
    )
    recent = collect_top_n(
        history, _SESSION_KEY, [sort_key.desc()], limit, sort_key, "recent"
    )
    horizon = F.col("settled.elapsed") + _WINDOWS_PER_PASS * WINDOW_MICROSECONDS
    horizon_position = F.struct(
        horizon.alias("elapsed"), F.lit(np.iinfo(np.int64).max).alias("call_id")
    )
    unfinished = with_cutoff.drop("recent").where(
        F.col("doubt").isNotNull() | (horizon < F.col("end"))
    )
    next_state = unfinished.join(recent, _SESSION_KEY).select(
        "*", F.inline(F.slice("recent", 1, 1))
    )
    watermark = F.when(F.col("doubt").isNull(), horizon_position).otherwise(
        _session_position()
    )
    return admitted, next_state.select(
        *_SESSION_KEY, "end", watermark.alias("settled"), "recent"
    )


def _make_rate_limiter(limit: int) -> BatchFunction:
    """Build the rate limiter for sorted calls. It is a closure so it can be shipped to executors without this package."""
    window = WINDOW_MICROSECONDS
    slot_indices = np.arange(limit)

    def equals_previous(column: pa.Array) -> np.ndarray:
        return (
            pc.equal(column[1:], column[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

    def compute_admitted_mask(
        call_times: np.ndarray, recent_times: np.ndarray
    ) -> np.ndarray:
        """Admit up to ``limit`` calls per iteration: each of the last ``limit`` admissions frees a slot on expiry."""
        admitted = np.zeros(len(call_times), bool)
        next_index = 0
        while next_index < len(call_times):
            earliest = np.maximum(
                np.searchsorted(call_times, recent_times + window), next_index
            )
            selected = np.maximum.accumulate(earliest - slot_indices) + slot_indices
            next_index = selected[-1] + 1
            selected = selected[selected < len(call_times)]
            admitted[selected] = True
            recent_times = call_times[selected]
        return admitted

    def rate_limit_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A task's sessions share one timeline, which skips a full window between sessions and restarts at 0 per batch.
        recent_times = np.full(limit, -window)
        last_row = None
        for batch in filter(len, batches):
            rows = pa.concat_batches(
                [batch[:1] if last_row is None else last_row, batch]
            )
            same_session_id = equals_previous(rows["stretch"])
            is_new = ~(same_session_id & equals_previous(rows["call_id"]))
            is_new[0] |= last_row is None
            elapsed = np.diff(rows["ts"].cast(pa.int64()).to_numpy())
            gaps = np.where(
                same_session_id & equals_previous(rows["client_ip"]),
                np.minimum(elapsed, window),
                window,
            )
            call_times = np.cumsum(gaps[is_new])
            calls = batch.filter(is_new)
            admitted = compute_admitted_mask(call_times, recent_times)
            admitted_times = np.concatenate([recent_times, call_times[admitted]])
            recent_counts = (
                limit
                + np.cumsum(admitted)
                - admitted
                - np.searchsorted(admitted_times, call_times - window, "right")
            )
            recent_times = admitted_times[-limit:] - gaps[is_new].sum()
            last_row = batch[-1:]
            decisions = calls.select(["stretch", "call_id", "client_ip", "ts"])
            decisions = decisions.append_column(
                "recent_admitted", pa.array(recent_counts, pa.int32())
            )
            yield decisions.append_column("admitted", pa.array(admitted)).filter(
                pc.invert(calls["is_context"])
            )

    return rate_limit_batches
