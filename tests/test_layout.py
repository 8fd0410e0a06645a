"""Tests that clustering similar items into shards reduces search work without affecting results or memory use."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import layout, similarity, tiles
from marquee.operators.layout import ShardLayout
from marquee.operators.staging import keep
from marquee.operators.vectors import Vectors
from tests.support import assert_rows_equal, make_df, rows
from tests.test_similarity import (
    SCHEMA,
    select_match_lists,
    brute_force_top_k,
    records,
    make_unit_vectors,
)


def test_most_matches_come_from_first_shard_searched(spark, monkeypatch):
    topics = np.kron(np.eye(8), make_unit_vectors(100, 15, 0.5, seed=1, copies=False))
    matrix = np.hstack(
        [topics, 0.3 * make_unit_vectors(800, 30, 0.1, seed=2, copies=False)]
    )
    match_counts = []
    original_stream = tiles.TileGrid.stream

    def stream_and_count_matches(*args, **kwargs):
        matches_df = keep(original_stream(*args, **kwargs))
        match_counts.append(matches_df.agg(F.sum(F.size("matches"))).first()[0] or 0)
        return matches_df

    monkeypatch.setattr(tiles.TileGrid, "stream", stream_and_count_matches)
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    assert_rows_equal(
        select_match_lists(
            similarity.nearest(vectors, vectors, 5, vectors.size // 4 + 1)
        ),
        brute_force_top_k(matrix @ matrix.T, 5),
    )
    assert sum(match_counts[1:]) < match_counts[0]


def test_dominant_cluster_does_not_skew_shard_sizes(spark):
    matrix = make_unit_vectors(1200, 40, 0.2, seed=3, copies=False)
    matrix[:1000, 0] = 50
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    shard_sizes = dict(
        rows(
            ShardLayout.by_content(vectors, vectors, 5, 4)
            .items.groupBy("shard")
            .count()
        )
    )
    assert sorted(shard_sizes) == [0, 1, 2, 3] and max(shard_sizes.values()) < 1.2 * 300


def test_top_k_is_exact_with_empty_sample(spark, monkeypatch):
    matrix = make_unit_vectors(90, 30, 0.1, seed=4)
    original_sample = layout._sample
    monkeypatch.setattr(
        layout, "_sample", lambda vectors: original_sample(vectors.only(spark.range(0)))
    )
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    assert_rows_equal(
        select_match_lists(
            similarity.nearest(vectors, vectors, 4, vectors.size // 8 + 1)
        ),
        brute_force_top_k(matrix @ matrix.T, 4),
    )


@pytest.mark.parametrize(
    ("cores", "shards", "blocks"), [(8, 5, 3), (12, 5, 7), (12, 1, 12), (12, 24, 1)]
)
def test_tile_grid_leaves_few_idle_cores_in_last_task_wave(
    monkeypatch, cores, shards, blocks
):
    monkeypatch.setattr(tiles, "parallelism", lambda _: cores)
    assert tiles.TileGrid.in_full_waves(
        None, tiles.TILE_SIZE, shards
    ) == tiles.TileGrid(blocks, shards)
