"""Streaming ingestion from the landing zone into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.joins import prefilter_by_keys
from marquee.operators.staging import keep
from marquee.plans.ingest.harvest import NOW_PLAYING, TOP_RATED
from marquee.plans.ingest.loading import (
    append_unknown,
    as_catalogue_rows,
    as_deliveries,
    last_deliveries,
    new_movies,
    parse_batch,
    stored_origins,
)
from marquee.sources.catalogue import (
    ID_RANGE_PARTITIONING,
    get_or_create_catalogue,
    get_movie_count,
    save_movie_count,
    get_write_token,
)
from marquee.sources.landing import Landing
from marquee.sources.partitioned import PartitionedTable
from marquee.streaming.runner import StreamOptions, RunningStream, start


def start_append(
    spark: SparkSession,
    landing: str,
    catalogue: str,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Start a stream that appends new movies from the now-playing feed to the catalogue.

    Records are deduplicated against the catalogue itself: an existing movie is never inserted again, so a replayed
    batch or a duplicate record is a no-op, however late it arrives.
    """
    table = get_or_create_catalogue(spark, catalogue)
    feed = Landing(spark, landing, NOW_PLAYING)

    def append_batch(files_df: DataFrame, _: str) -> None:
        batch = parse_batch(feed.records_of(files_df), catalogue)
        if batch.accepted:
            append_unknown(table, batch.records)

    return RunningStream(
        start(
            feed.stream(pace.max_files),
            f"{catalogue}/append_stream",
            append_batch,
            pace,
        ),
        table,
    )


def start_upsert(
    spark: SparkSession,
    landing: str,
    catalogue: str,
    pace: StreamOptions = StreamOptions(),
) -> RunningStream:
    """Start a stream that upserts top-rated records into the catalogue. The result is independent of arrival order.

    A state table stores the latest record for each id, so a late-arriving older record cannot overwrite it.
    The merge into that table is idempotent and is committed before the catalogue write, so a batch can be replayed
    after a failure at any point. In both tables, a batch reads only its id-range partitions and writes only its movies.
    """
    table = get_or_create_catalogue(spark, catalogue)
    feed = Landing(spark, landing, TOP_RATED)
    stream_dir = f"{catalogue}/upsert_stream"

    def upsert_batch(files_df: DataFrame, _: str) -> None:
        batch = parse_batch(feed.records_of(files_df), catalogue)
        if batch.accepted:
            write_token = get_write_token(table)
            movie_count = get_movie_count(table)
            existing_df = table.read_around(batch.records)
            movie_count += new_movies(existing_df, batch.records).count()
            schema = _merge_winning_records(batch.records, None, existing_df).schema
            state_table = PartitionedTable(
                spark,
                f"{stream_dir}/winners",
                schema,
                ID_RANGE_PARTITIONING,
                key=["id"],
            )
            state_df = (
                state_table.read_around(batch.records) if state_table.exists() else None
            )
            merged_df = keep(
                _merge_winning_records(batch.records, state_df, existing_df)
            )
            state_table.upsert(merged_df)
            table.upsert(as_catalogue_rows(merged_df))
            save_movie_count(table, write_token, movie_count)

    return RunningStream(
        start(feed.stream(pace.max_files), stream_dir, upsert_batch, pace), table
    )


def _merge_winning_records(
    batch_df: DataFrame, state_df: DataFrame | None, existing_df: DataFrame
) -> DataFrame:
    """Return the latest record for each id in the batch, with the ``origin`` the id had when it was first seen."""
    candidates_df = as_deliveries(batch_df)
    origins_df = prefilter_by_keys(stored_origins(existing_df), batch_df, "id")
    if state_df is not None:
        previous_df = prefilter_by_keys(state_df, batch_df, "id").join(
            batch_df.select("id").distinct(), "id", "left_semi"
        )
        candidates_df = candidates_df.unionByName(previous_df.drop("origin"))
        origins_df = origins_df.join(previous_df, "id", "left_anti").unionByName(
            previous_df.select("id", "origin")
        )
    return last_deliveries(candidates_df).join(origins_df, "id", "left")
