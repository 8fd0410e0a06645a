"""Streaming rate limiter for live traffic.

Low-volume clients are handled in Spark's keyed state. A high-volume client would skew a single task there, so its calls
and most recent admissions go through the batch operator instead, which splits hot keys. A small state table stores
those admissions for high-volume clients. Both kinds of state are evicted when a client is idle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.clock import truncate_to_hour
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import collect_top_n, first_per_group
from marquee.operators.rate_limit import DECISION_SCHEMA, apply_rate_limit
from marquee.operators.staging import (
    broadcast_if_small,
    keep,
    materialise_with_count,
    materialise_with_metrics,
)
from marquee.plans.traffic.calls import CALLS_PER_MINUTE
from marquee.sources.datasets import stream_input
from marquee.sources.tables import Table
from marquee.streaming import keyed_limiter as keyed
from marquee.streaming.runner import (
    StreamOptions,
    RunningStream,
    with_adaptive_execution,
    start,
)

_CALL_COLUMNS = ("call_id", "client_ip", "ts")
_POSITION_TYPE = "struct<ts timestamp_ntz, call_id bigint>"
# Wrapping the join key in a struct makes it null-safe, so calls without an IP address also match.
_STATE_SCHEMA = f"client struct<client_ip string>, reached {_POSITION_TYPE}, recent array<{_POSITION_TYPE}>"


def start_rate_limiter(
    spark: SparkSession,
    log: str,
    output: str,
    limit: int = CALLS_PER_MINUTE,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Start a stream that appends a rate limit decision for each call to the table at ``output``.

    Each client's calls must arrive ordered by timestamp and call id, as they would at a live limiter; order does not
    matter within a micro-batch or across clients. A call that precedes its client's last decided call cannot change
    decisions already written, so it is quarantined in the ``out_of_order`` table under ``output``. A client's state
    expires if it stays idle while other clients' calls advance event time by ``pace.horizon``.
    """
    decisions_table = Table(spark, output, DECISION_SCHEMA)
    state_table = Table(spark, f"{output}/clients", _STATE_SCHEMA, key=["client"])
    client_key = F.struct("client_ip").alias("client")
    kind = F.col("kind")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        materialised_df, metrics = materialise_with_metrics(
            batch_df, kinds=F.collect_set("kind")
        )
        rows = with_adaptive_execution(spark, materialised_df).select("*", client_key)
        kinds = metrics["kinds"]
        if keyed.IDLE in kinds:
            state_table.replace(
                state_table.read().join(
                    rows.where(kind == keyed.IDLE), "client", "left_anti"
                )
            )
        if keyed.UNDECIDED in kinds and state_table.versions.has_label(batch_label):
            return
        is_admitted = (F.col("recent_admitted") < limit).alias("admitted")
        decisions_df = rows.where(kind == keyed.DECIDED).select(
            *_CALL_COLUMNS, "recent_admitted", is_admitted
        )
        late_df = rows.where(kind == keyed.OVERDUE).select(*_CALL_COLUMNS)
        state_updates_df = None
        if keyed.UNDECIDED in kinds:
            high_volume_decisions_df, high_volume_late_df, state_updates_df = (
                _decide_high_volume_calls(rows, state_table.read(), limit)
            )
            decisions_df = decisions_df.unionByName(high_volume_decisions_df)
            late_df = late_df.union(high_volume_late_df)
        if not late_df.isEmpty():
            Table(spark, f"{output}/out_of_order").append(late_df, batch_label)
        decisions_table.append(decisions_df, batch_label)
        if state_updates_df is not None:
            state_table.upsert(state_updates_df, batch_label)

    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    keyed_output_df = keyed.decide_low_volume_calls(
        stream_input(spark, log, "request_log", pace.max_files), limit, pace.horizon
    )
    return RunningStream(
        start(keyed_output_df, output, process_batch, pace), decisions_table
    )


def _decide_high_volume_calls(
    rows: DataFrame, state_df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rate-limit a micro-batch's undecided calls and return the decisions, late calls and updated client state."""
    client_key = F.struct("client_ip").alias("client")
    position = F.struct("ts", "call_id")
    kind = F.col("kind")
    is_new = F.col("reached").isNull() | (position > F.col("reached"))
    history_by_client = rows.where(
        kind.isin(keyed.ADMITTED_BEFORE, keyed.REACHED_BEFORE)
    ).groupBy("client")
    admitted_positions = F.collect_list(F.when(kind == keyed.ADMITTED_BEFORE, position))
    migrated_state_df = history_by_client.agg(
        F.max(position).alias("reached"), admitted_positions.alias("recent")
    )
    undecided_df = rows.where(kind == keyed.UNDECIDED).select("client", *_CALL_COLUMNS)
    active_state_df = state_df.unionByName(migrated_state_df).join(
        undecided_df.select("client").distinct(), "client", "left_semi"
    )
    latest_state_df, client_count = materialise_with_count(
        first_per_group(active_state_df, ["client"], [F.desc("reached")])
    )
    cutoffs_df = broadcast_if_small(latest_state_df.drop("recent"), client_count)
    calls_df = skew_safe_join(undecided_df, cutoffs_df, ["client"], "left")
    prior_admitted_df = latest_state_df.select("client.client_ip", F.inline("recent"))
    decisions_df = keep(
        apply_rate_limit(
            calls_df.where(is_new)
            .select(*_CALL_COLUMNS)
            .unionByName(prior_admitted_df),
            limit,
        )
    ).select("*", client_key)
    new_decisions_df = skew_safe_join(
        decisions_df, cutoffs_df, ["client"], "left"
    ).where(is_new)
    recent_admitted_df = collect_top_n(
        decisions_df.where("admitted"),
        ["client"],
        [position.desc()],
        limit,
        position,
        "recent",
    )
    positions_df = new_decisions_df.select("client", position.alias("reached")).union(
        latest_state_df.drop("recent")
    )
    state_updates_df = (
        positions_df.groupBy("client")
        .agg(F.max("reached").alias("reached"))
        .join(recent_admitted_df, "client")
    )
    return (
        new_decisions_df.drop("client", "reached"),
        calls_df.where(position < F.col("reached")).select(*_CALL_COLUMNS),
        state_updates_df,
    )


def summarise_hourly_refusals(decisions_df: DataFrame) -> DataFrame:
    """Return the admitted and refused call counts and the first refusal time per client and clock hour."""
    is_refused = ~F.col("admitted")
    known_client_df = decisions_df.where(F.col("client_ip").isNotNull())
    return known_client_df.groupBy(
        "client_ip", truncate_to_hour(F.col("ts")).alias("hour_start")
    ).agg(
        F.count_if("admitted").alias("admitted"),
        F.count_if(is_refused).alias("refused"),
        F.min(F.when(is_refused, F.col("ts"))).alias("first_refused_ts"),
    )
