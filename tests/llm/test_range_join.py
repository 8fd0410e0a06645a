from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import range_join
from marquee.llm.range_join import find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id long, embedding array<double>"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(13)
    centre = rng.normal(size=5)
    points = [
        *rng.normal(size=(300, 5)),
        *(centre + 0.15 * rng.normal(size=(120, 5))),
        *[centre] * 20,
    ]
    embeddings = [
        (point * scale).tolist()
        for point, scale in zip(points, rng.choice([1, 1e-200, 1e200], 440))
    ]
    embeddings += [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None, 0, 0, 0],
        [1.0, 2.0],
        [1.0, 2.1],
        [7.0] * 9,
    ]
    embeddings += [
        [non_finite, 1.0, 1.0, 1.0, 1.0]
        for non_finite in (math.nan, math.nan, math.inf, -math.inf)
    ]
    rows = list(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    return [
        *rows,
        rows[0],
        (rows[1][0], embeddings[2]),
        (None, embeddings[3]),
        (None, [1.0] * 3),
    ]


@pytest.mark.parametrize(
    "block_numbers, min_cosine", [(1 << 19, 0.9), (100, 0.9), (100, 0.985)]
)
def test_links_and_clusters_match_brute_force(
    spark, monkeypatch, block_numbers, min_cosine
):
    monkeypatch.setattr(range_join, "BLOCK_NUMBERS", block_numbers)
    result_df = find_near_duplicate_vectors(
        make_corpus_df(spark, vectors(), SCHEMA), min_cosine
    )
    assert_rows_equal(
        result_df, brute_force.near_duplicate_vectors(vectors(), min_cosine)
    )


def test_well_separated_clusters_are_not_replicated_across_cells(spark):
    rng = np.random.default_rng(14)
    max_angle = math.acos(0.95)
    clustered = np.eye(16)[np.arange(400) % 8] + 0.02 * rng.normal(size=(400, 16))
    points_df = make_df(
        spark,
        "id long, vector array<double>, copies long",
        [(*row, 1) for row in enumerate(clustered)],
    )
    assigned_df = range_join._assign_cells(
        points_df, range_join._select_pivots(points_df, 400, 16, max_angle), max_angle
    )
    assert assigned_df.agg(
        F.max(F.size("cells")), F.count_distinct("cells"), F.every("central")
    ).first() == (1, 8, True)


def test_selects_enough_pivots_to_prune_most_pairs_with_many_clusters(spark):
    rng = np.random.default_rng(15)
    max_angle = math.acos(0.9)
    count = 20_000
    clustered = np.tile(rng.normal(size=(200, 64)), (100, 1)) + 0.35 * rng.normal(
        size=(count, 64)
    )
    points_df = make_df(
        spark,
        "id long, vector array<double>, copies long",
        [(*row, 1) for row in enumerate(clustered)],
    )
    pivots = range_join._select_pivots(points_df, count, 64, max_angle)
    assignments_df = range_join._assign_cells(points_df, pivots, max_angle).select(
        F.posexplode("cells")
    )
    pair_counts_df = assignments_df.groupBy("col").agg(
        F.expr(
            "count_if(pos = 0) * (count_if(pos = 0) / 2 + count_if(pos > 0)) AS pairs"
        )
    )
    assert pair_counts_df.agg(F.sum("pairs")).first()[0] < 0.02 * count * count / 2


def test_cosine_threshold_is_inclusive(spark):
    # The second and third vectors have norms 10 and 20, so their cosines with the first are 9 / 10 and 18 / 20.
    embeddings = [
        (1, [1.0, 0, 0, 0]),
        (2, [9.0, 3, 3, 1]),
        (3, [18.0, -6, -6, -2]),
        (4, [9.0, 3, -3, -1.000001]),
    ]
    result_df = find_near_duplicate_vectors(make_corpus_df(spark, embeddings, SCHEMA))
    assert_rows_equal(
        result_df.select("vec_id", "n_links"), [(1, 2), (2, 1), (3, 1), (4, 0)]
    )


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [1.0]), (2, [1.0])]])
def test_handles_too_few_vectors_to_join(spark, given):
    assert_rows_equal(
        find_near_duplicate_vectors(make_corpus_df(spark, given, SCHEMA)),
        brute_force.near_duplicate_vectors(given, 0.9),
    )
