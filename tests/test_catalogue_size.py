"""Tests for the catalogue's movie count, which is cached between loads to avoid recounting the ids."""

from __future__ import annotations

import json

import pytest
from marquee.sources.catalogue import (
    get_or_create_catalogue,
    import_catalogue,
    get_movie_count,
    save_movie_count,
    get_write_token,
)
from marquee.streaming.catalogue import start_append, start_upsert
from tests.support import make_df, write_table


def movies(spark, *ids: int):
    return make_df(
        spark, "movies", [{"id": movie_id, "title": "A film"} for movie_id in ids]
    )


def test_movie_count_is_not_saved_after_concurrent_write(spark, tmp_path):
    import_catalogue(movies(spark, 1), catalogue_path := str(tmp_path / "catalogue"))
    table = get_or_create_catalogue(spark, catalogue_path)
    write_token = get_write_token(table)
    initial_count = get_movie_count(table)
    get_or_create_catalogue(spark, catalogue_path).append(movies(spark, 2))
    save_movie_count(table, write_token, initial_count + table.append(movies(spark, 3)))
    assert get_movie_count(table) == 3
