"""Shared streaming utilities: trigger options, state store settings and aggregate table upserts."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.clock import to_instant, to_utc_ntz
from marquee.operators.staging import parallelism
from marquee.session import is_local, override_settings
from marquee.sources.files import Location
from marquee.sources.tables import Table, empty_dataframe

logger = logging.getLogger(__name__)

_PROGRESS_POLL_SECONDS = 5
_SETTINGS_LOCK = threading.Lock()
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and late data options for a stream.

    With a trigger ``interval``, such as '1 minute', the stream keeps running; without one it processes the available
    input and stops. ``max_files`` limits the files per micro-batch. ``horizon`` is the state retention period; rows
    later than that are still processed, but require a lookup. If ``max_lateness`` is set, such as '3 days', rows later
    than that are dropped instead and reported by ``RunningStream.wait``.
    """

    interval: str | None = None
    max_files: int | None = None
    max_lateness: str | None = None
    horizon: str = "6 hours"


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its output table. If ``corrects_late`` is set, no rows are lost to the watermark."""

    query: StreamingQuery
    table: Table
    corrects_late: bool = False

    def wait(self) -> int:
        """Wait for the stream to terminate, log dropped late rows per batch, and return the total dropped."""
        total_dropped, last_reported_batch_id, terminated = 0, -1, False
        while not terminated:
            terminated = self.query.awaitTermination(_PROGRESS_POLL_SECONDS)
            for progress in (
                progress
                for progress in self.query.recentProgress
                if progress.batchId > last_reported_batch_id
            ):
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if late_count and not self.corrects_late:
                    logger.warning(
                        "Batch %d for %s dropped %d late rows",
                        progress.batchId,
                        self.table.path,
                        late_count,
                    )
                    total_dropped, last_reported_batch_id = (
                        total_dropped + late_count,
                        progress.batchId,
                    )
        return total_dropped

    def result(self) -> DataFrame:
        """Wait for the stream to terminate and read its output table."""
        self.wait()
        return self.table.read()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that may exceed the heap. Session values override all but the required settings."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    # No output needs no-data micro-batches, and with them, processing-time timeouts would prevent termination.
    required = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    } | required


def start(
    rows: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, str], object],
    pace: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream checkpointed in ``folder``, calling ``on_batch`` with each micro-batch and its label.

    After a restart, the last batch may be replayed with the same rows and label. A new checkpoint produces new labels.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(rows.sparkSession, f"{folder}/_checkpoint/metadata").read_text()
        )["id"]
        on_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(process_batch)
    with _SETTINGS_LOCK, override_settings(
        rows.sparkSession, _get_state_store_settings(rows.sparkSession)
    ):
        return writer.trigger(**trigger).start(
            outputMode=output_mode, checkpointLocation=f"{folder}/_checkpoint"
        )


def with_event_time(
    rows: DataFrame, time_column: str, pace: StreamOptions
) -> DataFrame:
    """Add an ``event_time`` instant from a TIMESTAMP_NTZ column, with a watermark if ``pace.max_lateness`` is set."""
    events_df = rows.withColumn("event_time", to_instant(F.col(time_column)))
    return (
        events_df.withWatermark("event_time", pace.max_lateness)
        if pace.max_lateness
        else events_df
    )


def window_start() -> Column:
    """Return the start of the event-time ``window`` as a TIMESTAMP_NTZ in UTC."""
    return to_utc_ntz(F.col("window.start"))


def upsert_aggregates(
    aggregates_df: DataFrame, key: Sequence[str], output: str, pace: StreamOptions
) -> RunningStream:
    """Upsert a streaming aggregate into the table at ``output``. Only changed rows are written."""
    table = Table(aggregates_df.sparkSession, output, aggregates_df.schema, key)
    return RunningStream(
        start(
            aggregates_df,
            output,
            lambda updates_df, _: table.upsert(updates_df),
            pace,
            "update",
        ),
        table,
    )


def with_adaptive_execution(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Rebind a materialised micro-batch to ``spark``, since a stateful stream's session does not split skewed joins."""
    return empty_dataframe(spark, stored.schema).union(stored)
