"""Test the storage layer: read-after-write consistency, failed writes and round trips."""

from __future__ import annotations

import json
import os
import time
from datetime import timedelta

import pytest

from marquee.session import override_settings
from marquee.sources import tables
from marquee.sources.catalogue import (
    get_or_create_catalogue,
    import_catalogue,
    read_catalogue,
)
from marquee.sources.files import Location
from marquee.sources.processed import read_processed, write_processed
from marquee.sources.schemas import CATALOGUE_COLUMNS, SchemaError, require_types
from marquee.sources.tables import ConcurrentWriteError, Table
from tests.support import make_df, rows, write_table

PAIR_SCHEMA = "id int, value string"


def test_table_applies_writes_in_order_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MIN_PENDING_CHANGES", 4)
    table = Table(spark, str(tmp_path / "a table"), PAIR_SCHEMA, key=["id"])
    assert not table.exists() and rows(table.read()) == []
    assert table.replace(make_df(spark, PAIR_SCHEMA, [(1, "a"), (2, "a")])) == 2
    table.upsert(make_df(spark, PAIR_SCHEMA, [(2, "b"), (3, "b")]))
    assert [
        table.append(make_df(spark, PAIR_SCHEMA, [(4, "c")]), "batch0")
        for _ in range(2)
    ] == [1, 0]
    table.upsert(make_df(spark, PAIR_SCHEMA, [(3, None)]))
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, None), (4, "c")]
    table.upsert(make_df(spark, PAIR_SCHEMA, [(4, "d")]))
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, None), (4, "d")]
    assert len(table.versions.current()) == 1 and len(table.versions.superseded()) == 5


def test_failed_write_is_not_visible_and_does_not_block_later_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    table.replace(make_df(spark, PAIR_SCHEMA, [(1, "old")]))
    with pytest.raises(InterruptedError), table.versions.writing() as version_dir:
        make_df(spark, PAIR_SCHEMA, [(1, "half")]).write.parquet(version_dir)
        raise InterruptedError
    assert rows(table.read()) == [(1, "old")]
    table.replace(table.read().replace("old", "new"))
    assert rows(table.read()) == [(1, "new")]


def test_conflicting_write_fails_without_losing_committed_rows(spark, tmp_path):
    slow_writer, fast_writer = (
        Table(spark, str(tmp_path), PAIR_SCHEMA) for _ in range(2)
    )
    fast_writer.replace(make_df(spark, PAIR_SCHEMA, [(1, "old")]))
    stale_df = slow_writer.read().replace("old", "new")
    fast_writer.append(make_df(spark, PAIR_SCHEMA, [(2, "added")]))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace(stale_df)
    with pytest.raises(ConcurrentWriteError), slow_writer.versions.writing(
        tables.APPEND
    ) as version_dir:
        fast_writer.append(make_df(spark, PAIR_SCHEMA, [(3, "added")]))
        make_df(spark, PAIR_SCHEMA, [(3, "lost")]).write.parquet(version_dir)
    slow_writer.replace(slow_writer.read().replace("old", "new"))
    assert rows(fast_writer.read()) == [(1, "new"), (2, "added"), (3, "added")]


def test_truncated_log_entry_is_skipped(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    table.append(make_df(spark, PAIR_SCHEMA, [(1, "a")]))
    (tmp_path / "_log/2").write_text("")
    table.append(make_df(spark, PAIR_SCHEMA, [(2, "b")]))
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_repeated_appends_are_compacted_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_PENDING_CHANGES", 3)
    monkeypatch.delattr(Location, "_matching")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(100_000, numPartitions=1))
    (base_version,) = table.versions.current()
    for batch_id in range(20):
        table.append(spark.range(1, numPartitions=1), f"batch {batch_id}")
        assert (
            len(table.versions.current()) <= 3
            and table.append(spark.range(1), f"batch {batch_id}") == 0
        )
    assert (
        table.read().count() == 100_020 and table.versions.current()[0] == base_version
    )


def test_csv_round_trip_preserves_titles(spark, tmp_path):
    titles = [
        "",
        "NA",
        "null",
        " a ",
        '"',
        '""',
        '\\"',
        "a\\",
        "a,b",
        "\n",
        "a\r\nb",
        "a\rb",
        "#a",
        "\ufeffa",
        "a\0b",
        "👻 ",
        "\\N",
    ]
    expected = [
        (movie_id, title, "tag " * 9000 * (movie_id % 2))
        for movie_id, title in enumerate(titles)
    ]
    write_processed(
        make_df(spark, "movie_id bigint, title string, tags string", expected),
        str(tmp_path / "csv"),
        "csv",
    )
    assert rows(read_processed(spark, str(tmp_path / "csv"))) == expected


def test_read_processed_rejects_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Parquet or CSV"):
        read_processed(spark, str(tmp_path))
    (tmp_path / "movies.csv").write_text("movie_id,title\n1,a\n")
    with pytest.raises(SchemaError, match="tags"):
        read_processed(spark, str(tmp_path))
    write_table(tmp_path / "movies.parquet", "movies", [])
    with pytest.raises(SchemaError, match="movie_id, tags"):
        read_processed(spark, str(tmp_path))


def test_import_conforms_to_catalogue_schema(spark, tmp_path):
    raw_df = make_df(spark, "id int, title string, extra string", [(1, "a", "x")])
    with pytest.raises(SchemaError, match="id is int, not bigint"):
        require_types(raw_df, {"id": "bigint"}, "movies")
    import_catalogue(raw_df, str(tmp_path / "table"))
    assert (
        dict(read_catalogue(spark, str(tmp_path / "table")).dtypes) == CATALOGUE_COLUMNS
    )
    with pytest.raises(FileExistsError):
        get_or_create_catalogue(
            spark, write_table(tmp_path / "plain.parquet", "movies", [])
        )
