"""Tests for parsing and loading. All malformed records are synthetic."""

from __future__ import annotations

import json
import os

import pytest
from marquee.sources.catalogue import IDS_PER_RANGE, read_catalogue
from marquee.sources.tables import Table
from marquee.streaming.catalogue import start_append, start_upsert
from tests.support import rows


def make_movie_json(*extra_fields: str) -> str:
    return "{" + ", ".join(['"id": 1', '"title": ""', *extra_fields]) + "}"


def write_delivery(path, mtime: int, *records: dict) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps(records))
    os.utime(path, (mtime, mtime))


def test_streaming_upsert_reads_only_affected_id_range_partitions(spark, tmp_path):
    landing_dir = tmp_path / "raw"
    catalogue_dir = tmp_path / "catalogue"
    write_delivery(
        landing_dir / "first.json",
        1,
        *({"id": partition * IDS_PER_RANGE, "title": "old"} for partition in range(3)),
    )
    start_upsert(spark, str(landing_dir), str(catalogue_dir)).wait()
    unaffected_files = {
        file: file.read_bytes()
        for file in catalogue_dir.glob("**/id_range=[02]/*.parquet")
    }
    for file in unaffected_files:
        file.write_text("Spoiled for the test: reading this would fail.")
    write_delivery(
        landing_dir / "second.json", 2, {"id": IDS_PER_RANGE, "title": "new"}
    )
    start_upsert(spark, str(landing_dir), str(catalogue_dir)).wait()
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    expected = [(0, "old"), (IDS_PER_RANGE, "new"), (2 * IDS_PER_RANGE, "old")]
    assert (
        len(unaffected_files) == 4
        and rows(read_catalogue(spark, str(catalogue_dir)), "id", "title") == expected
    )
