"""Exactly-once processing of streams with duplicate and late rows, using bounded state.

Spark's state store deduplicates rows within the watermark delay (``StreamOptions.horizon``) and evicts older keys. The
stateful operator would also drop any row behind the watermark, so late rows bypass it. They are looked up in a ledger
of processed ids, reading only their daily partitions, and those not seen before are passed on as corrections.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import to_epoch_microseconds
from marquee.functions.numbers import coalesce_to_zero
from marquee.operators.joins import prefilter_by_keys
from marquee.operators.staging import keep, materialise_with_metrics
from marquee.session import run_concurrently
from marquee.sources.files import Location
from marquee.sources.partitioned import PartitionedTable, Partitioning
from marquee.sources.tables import Table
from marquee.streaming import runner
from marquee.streaming.runner import StreamOptions, RunningStream

_LEDGER_SCHEMA = "id bigint, micros bigint, batch string"
_DAILY_PARTITIONING = Partitioning("day", "micros div 86400000000")


def for_each_deduplicated_batch(
    df: DataFrame,
    key_col: str,
    time_col: str,
    batch_fn: Callable[[DataFrame, str], object],
    table: Table,
    options: StreamOptions,
) -> RunningStream:
    """Deduplicate a stream on the integer ``key_col`` and call ``batch_fn`` with each micro-batch's new rows and label.

    Duplicates must have the same ``time_col`` value; rows with a null timestamp are treated as very late. A replayed
    batch yields the same rows. The checkpoint and ledger are stored alongside ``table``, which ``batch_fn`` writes to.
    """
    spark = table.spark
    micros = coalesce_to_zero(to_epoch_microseconds(F.col(time_col)))
    ledger = PartitionedTable(
        spark, f"{table.path}/_counted", _LEDGER_SCHEMA, _DAILY_PARTITIONING
    )
    events_df = df.withColumn("event_time", F.timestamp_micros(micros))
    on_time_df = events_df.withWatermark(
        "event_time", options.max_lateness or options.horizon
    ).dropDuplicatesWithinWatermark([key_col])
    flagged_df = on_time_df.select(*df.columns, F.lit(False).alias("is_late"))
    if not options.max_lateness:
        flagged_df = flagged_df.union(df.withColumn("is_late", F.lit(True)))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        filtered_df = batch_df.where(
            ~F.col("is_late") | (micros <= _read_watermark_micros(table, label))
        )
        # Materialising the batch runs its stateful operators once, even for a replayed batch whose write is skipped.
        materialised_df, metrics = materialise_with_metrics(
            filtered_df, late=F.count_if("is_late")
        )
        incoming_df = runner.with_adaptive_execution(spark, materialised_df)
        new_df = incoming_df.where("NOT is_late").drop("is_late")
        if metrics["late"]:
            late_df = incoming_df.where("is_late").drop("is_late")
            processed_df = ledger.read_around(
                late_df.select(micros.alias("micros"))
            ).where(F.col("batch") != label)
            # The stateful operator drops late rows using the previous watermark, so some of these are already in new_df.
            seen_keys_df = prefilter_by_keys(
                new_df.select(key_col).union(processed_df.select("id")),
                late_df,
                key_col,
            )
            new_df = new_df.unionByName(
                keep(
                    late_df.dropDuplicates([key_col]).join(
                        seen_keys_df, key_col, "left_anti"
                    )
                )
            )
        if options.max_lateness:
            batch_fn(new_df, label)
        else:
            entries_df = new_df.select(
                F.col(key_col).cast("bigint"), micros, F.lit(label)
            ).toDF("id", "micros", "batch")
            run_concurrently(
                spark,
                lambda: batch_fn(new_df, label),
                lambda: ledger.append(entries_df, label),
            )

    return RunningStream(
        runner.start(flagged_df, table.path, process_batch, options),
        table,
        corrects_late=not options.max_lateness,
    )


def _read_watermark_micros(table: Table, label: str) -> int:
    """Read a micro-batch's watermark from the offset log. Spark logs it before the batch runs, so replays reuse it."""
    offset_file = Location(
        table.spark, f"{table.path}/_checkpoint/offsets/{label.rpartition('/')[2]}"
    )
    return (
        1000 * json.loads(offset_file.read_text().splitlines()[1])["batchWatermarkMs"]
    )


def append_exactly_once(
    df: DataFrame,
    key_col: str,
    time_col: str,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    options: StreamOptions,
) -> RunningStream:
    """Deduplicate a stream, apply ``transform`` and append the result to ``table`` exactly once."""
    return for_each_deduplicated_batch(
        df,
        key_col,
        time_col,
        lambda new_df, label: table.append(transform(new_df), label),
        table,
        options,
    )


@dataclass(frozen=True)
class TotalsSpec:
    """Specification of an incremental sum aggregation.

    The output of ``increments`` is grouped by ``groups`` and its other columns are summed. ``derived`` columns are
    computed from those sums. If ``by`` is set, the totals are partitioned and a batch reads only the partitions it
    updates.
    """

    increments: Callable[[DataFrame], DataFrame]
    groups: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)
    by: Partitioning | None = None

    def of(self, partials_df: DataFrame) -> DataFrame:
        """Sum increments or previous totals by group and compute the derived columns."""
        sum_columns = [
            name
            for name in partials_df.columns
            if name not in (*self.groups, *self.derived)
        ]
        totals_df = partials_df.groupBy(*self.groups).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return totals_df.withColumns(dict(self.derived))


def upsert_running_totals(
    df: DataFrame,
    key_col: str,
    time_col: str,
    spec: TotalsSpec,
    output_path: str,
    options: StreamOptions,
) -> RunningStream:
    """Maintain running totals of the deduplicated stream at ``output_path``, upserting only the changed groups."""
    spark = df.sparkSession
    schema = spec.of(spec.increments(df)).schema
    if spec.by:
        table = PartitionedTable(spark, output_path, schema, spec.by, spec.groups)
    else:
        table = Table(spark, output_path, schema, spec.groups)

    def upsert_batch(new_df: DataFrame, label: str) -> None:
        totals_df = spec.of(spec.increments(new_df))
        if table.exists():
            totals_df = keep(totals_df)
            existing_df = table.read_around(totals_df) if spec.by else table.read()
            totals_df = spec.of(
                totals_df.unionByName(
                    existing_df.join(totals_df, list(spec.groups), "left_semi")
                )
            )
        table.upsert(totals_df, label)

    return for_each_deduplicated_batch(
        df, key_col, time_col, upsert_batch, table, options
    )
