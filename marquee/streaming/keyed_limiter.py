"""Rate limiting for low-volume clients using Spark's keyed state, with idle clients evicted from the state.

A stateful function receives all calls for a key in one task, so a high-volume client would cause data skew. A client
that exceeds a small share of any Arrow batch is therefore flagged as a hot key, and its calls are salted across other
keys and emitted undecided. The client's unsalted key also sees the flag, emits its stored state for handoff, and from
then on only passes calls through.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.functions.clock import to_utc_ntz, to_epoch_microseconds
from marquee.operators.rate_limit import WINDOW_MICROSECONDS

# A client is a hot key if it exceeds these call counts per Arrow batch (10,000 rows) or per micro-batch, respectively.
FLOOD_CALLS_PER_STRETCH = 200
FLOOD_CALLS_PER_BATCH = 1_000_000
# How often an inactive client is checked for eviction. Idleness itself is based on event time, not processing time.
IDLE_CHECK_MILLISECONDS = 3_600_000
# Output row kinds, in order: a decided call, a late call that precedes the client's last decided call, a hot key's
# undecided call, an admitted call in a state handoff, the last decided call in a state handoff, and a marker that a
# hot key has gone idle.
DECIDED, OVERDUE, UNDECIDED, ADMITTED_BEFORE, REACHED_BEFORE, IDLE = range(6)

_OUTPUT_SCHEMA = (
    "client_ip string, kind int, micros bigint, call_id bigint, recent_admitted int"
)
_STATE_SCHEMA = "is_flood boolean, reached array<bigint>, admitted array<array<bigint>>"


def decide_low_volume_calls(calls_df: DataFrame, limit: int, horizon: str) -> DataFrame:
    """Rate-limit a stream of calls, returning ``call_id``, ``client_ip``, ``ts``, ``recent_admitted`` and ``kind``.

    A client's state is evicted once the stream's maximum event time is more than ``horizon`` past its last window.
    """
    micros = to_epoch_microseconds(F.col("ts")).alias("micros")
    input_df = calls_df.select("client_ip", micros, "call_id")
    salted_df = input_df.mapInArrow(
        _make_lane_assigner(),
        f"{input_df.schema.toNullable().toDDL()}, lane bigint, is_flood boolean",
    )
    watermarked_df = salted_df.withColumn(
        "event_time", F.timestamp_micros("micros")
    ).withWatermark("event_time", horizon)
    decisions_df = watermarked_df.groupBy("client_ip", "lane").applyInPandasWithState(
        _make_state_handler(limit),
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    ts = to_utc_ntz(F.timestamp_micros("micros")).alias("ts")
    return decisions_df.select("call_id", "client_ip", ts, "recent_admitted", "kind")


def _make_lane_assigner() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function that flags hot keys and adds the ``lane`` salt column.

    Salt 0 routes to the client's state. For a hot key, only one call per Arrow batch gets salt 0.
    """

    def assign_salts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            client_codes = pc.dictionary_encode(
                batch["client_ip"], null_encoding="encode"
            ).indices.to_numpy()
            _, first_indices, counts = np.unique(
                client_codes, return_index=True, return_counts=True
            )
            is_hot_key = counts[client_codes] > FLOOD_CALLS_PER_STRETCH
            salts = is_hot_key * (batch["call_id"][0].as_py() | 1)
            salts[first_indices] = 0
            yield batch.append_column("lane", pa.array(salts)).append_column(
                "is_flood", pa.array(is_hot_key)
            )

    return assign_salts


def _make_state_handler(
    limit: int,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build the state update function. As a closure it is pickled by value, so executors do not need this package."""
    columns = ["client_ip", "kind", "micros", "call_id", "recent_admitted"]

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        client_ip, salt = key
        was_hot_key, last_call, admitted = (
            state.get if state.exists else (salt != 0, [], [])
        )
        last_call, admitted, output_rows = (
            tuple(last_call),
            deque(map(tuple, admitted)),
            [],
        )
        if (
            state.hasTimedOut
            and last_call[0] + WINDOW_MICROSECONDS
            < 1000 * state.getCurrentWatermarkMs()
        ):
            state.remove()
            if was_hot_key:
                yield pd.DataFrame([(client_ip, IDLE, *last_call, 0)], columns=columns)
            return

        buffered, is_hot_key = [], was_hot_key
        while (
            not is_hot_key
            and not state.hasTimedOut
            and (chunk := next(chunks, None)) is not None
        ):
            buffered.append(chunk)
            is_hot_key = (
                bool(chunk["is_flood"].any())
                or sum(map(len, buffered)) > FLOOD_CALLS_PER_BATCH
            )
        if is_hot_key and not was_hot_key and last_call:
            output_rows = [
                (client_ip, ADMITTED_BEFORE, *call, 0) for call in admitted
            ] + [(client_ip, REACHED_BEFORE, *last_call, 0)]
        if is_hot_key and not state.hasTimedOut:
            admitted.clear()
            for chunk in chain(buffered, chunks):
                last_call = max(last_call, (int(chunk["micros"].max()), 0))
                yield chunk.assign(kind=UNDECIDED, recent_admitted=0)[columns]
        else:
            for call in sorted(
                {
                    *chain.from_iterable(
                        zip(pdf["micros"], pdf["call_id"]) for pdf in buffered
                    )
                }
            ):
                if call < last_call:
                    output_rows.append((client_ip, OVERDUE, *call, 0))
                elif call > last_call:
                    while admitted and admitted[0][0] <= call[0] - WINDOW_MICROSECONDS:
                        admitted.popleft()
                    output_rows.append(
                        (client_ip, DECIDED, *(last_call := call), len(admitted))
                    )
                    if client_ip is not None and len(admitted) < limit:
                        admitted.append(call)
        if not salt:
            state.update((is_hot_key, list(last_call), [*map(list, admitted)]))
            state.setTimeoutDuration(IDLE_CHECK_MILLISECONDS)
        if output_rows:
            yield pd.DataFrame(output_rows, columns=columns)

    return update_state
