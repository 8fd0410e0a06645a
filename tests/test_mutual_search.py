"""Tests for the similarity self-join: each shard pair is compared once and top-k results stay exact for both."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import kernels, tiles
from marquee.operators.similarity import nearest
from marquee.operators.staging import keep
from marquee.operators.vectors import Vectors
from tests.support import assert_rows_equal, make_df
from tests.test_similarity import (
    SCHEMA,
    select_match_lists,
    brute_force_top_k,
    records,
    make_unit_vectors,
)

NO_FALLBACK_OVERRIDES = {"_JOINED_PER_PRODUCT": 1e9}
LIMIT_OVERRIDES = [
    NO_FALLBACK_OVERRIDES,
    NO_FALLBACK_OVERRIDES | {"_GROUPED_TERMS": 0},
    NO_FALLBACK_OVERRIDES
    | {"_GROUPED_TERMS": 12, "_TERM_GROUPS": 3, "_ENTRIES_AT_ONCE": 2000},
    NO_FALLBACK_OVERRIDES
    | {"_GROUPED_TERMS": 3, "_CANDIDATES_PER_VECTOR": 10, "_CANDIDATES_AT_ONCE": 50},
    NO_FALLBACK_OVERRIDES
    | {"_GROUPED_TERMS": 3, "_CANDIDATES_PER_SIDE": 200, "_CANDIDATES_AT_ONCE": 50},
    {"_GROUPED_TERMS": 3},
]


def run_mutual_search(
    matrix: np.ndarray,
    num_left: int,
    k: int,
    thresholds: np.ndarray,
    cohorts: np.ndarray,
) -> dict:
    """Search the first ``num_left`` rows against the rest in both directions and return the matches by query.

    The right side is passed to the kernel in descending id order.
    """
    term_ids = pa.array(
        [np.flatnonzero(row).tolist() for row in matrix], pa.list_(pa.int32())
    )
    weights = pa.array(
        [row[row != 0].tolist() for row in matrix], pa.list_(pa.float64())
    )
    columns = {
        "term_ids": term_ids,
        "weights": weights,
        "floor": thresholds,
        "cohort": pa.array(cohorts, from_pandas=True),
    }
    table = pa.table(
        columns
        | dict.fromkeys(("id", "own_id", "query", "own_query"), np.arange(len(matrix)))
    )
    sides = table[:num_left].to_batches(70), table[num_left:].sort_by(
        [("id", "descending")]
    ).to_batches(70)
    batches = kernels.bidirectional_top_cosines(*sides, k, 9)
    results = [
        (row["query"], row["matches"]) for batch in batches for row in batch.to_pylist()
    ]
    assert len(results) == len(dict(results))
    return dict(results)


def compute_cross_group_scores(matrix: np.ndarray, num_left: int) -> np.ndarray:
    is_left = np.arange(len(matrix)) < num_left
    return matrix @ matrix.T * (is_left[:, None] != is_left)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(2, 200),
    st.sampled_from([(5, 0.5), (60, 0.14), (300, 0.05), (3000, 0.001), (40, 0.9)]),
    st.integers(1, 30),
    st.sampled_from(["copies", "near ties", "signed", "uneven", "common terms"]),
    st.sampled_from([[np.nan], [1.0], [1.0, 1.0, 2.0, np.nan]]),
    st.sampled_from([0.0, 0.3, 0.9, "just below the best"]),
    st.sampled_from(LIMIT_OVERRIDES),
    st.integers(0, 99),
)
def test_bidirectional_search_matches_brute_force_on_both_sides(
    count, shape, k, scenario, cohort_choices, max_threshold, limits, seed
):
    rng = np.random.default_rng(seed)
    matrix = make_unit_vectors(count, *shape, seed, scenario in ("copies", "near ties"))
    if scenario == "near ties":
        matrix *= 1 + 1e-5 * rng.random(matrix.shape)
    elif scenario == "signed":
        matrix *= rng.normal(size=matrix.shape)
    elif scenario == "uneven":
        matrix *= 10.0 ** rng.uniform(-3, 1, matrix.shape)
    elif scenario == "common terms":
        matrix[:, :20] = 0.05 * rng.random(matrix[:, :20].shape)
    cohorts = rng.choice(cohort_choices, count)
    num_left = int(rng.integers(1, count))
    scores = compute_cross_group_scores(matrix, num_left)
    thresholds = (
        scores.max(axis=1) * (1 - 1e-9)
        if isinstance(max_threshold, str)
        else max_threshold * rng.random(count)
    )
    thresholds[rng.random(count) < 0.1] = np.inf
    with patch.multiple(kernels, **limits):
        all_matches = run_mutual_search(matrix, num_left, k, thresholds, cohorts)
    scores[scores <= thresholds[:, None]] = 0
    non_peer_matches = {
        query: [m for m in matches if not m["is_peer"]]
        for query, matches in all_matches.items()
    }
    for matches_by_query, expected_scores in (
        (all_matches, scores),
        (non_peer_matches, scores * (cohorts[:, None] != cohorts)),
    ):
        top_k = [
            (query, [m["id"] for m in matches[:k]], [m["score"] for m in matches[:k]])
            for query, matches in matches_by_query.items()
        ]
        assert_rows_equal(
            [row for row in top_k if row[1]],
            [row for row in brute_force_top_k(expected_scores, k) if row[1]],
        )


def test_only_vectors_over_candidate_limit_fall_back_to_quantised_search(monkeypatch):
    matrix = make_unit_vectors(1200, 300, 0.02, seed=1, copies=False)
    fallback_queries = []
    original_top = kernels._QuantisedShard.top
    matrix[[0, -1]] = 300**-0.5
    thresholds = np.array([0.0, *[0.6] * 1198, 0.0])
    monkeypatch.setattr(
        kernels._QuantisedShard,
        "top",
        lambda *args: fallback_queries.extend(args[1]["query"].to_pylist())
        or original_top(*args),
    )
    matches_by_query = run_mutual_search(
        matrix, 600, 5, thresholds, np.full(1200, np.nan)
    )
    scores = compute_cross_group_scores(matrix, 600)
    expected = {
        query: ids
        for query, ids, _ in brute_force_top_k(
            scores * (scores > thresholds[:, None] + 1e-9), 5
        )
        if ids
    }
    above_threshold = {
        query: [m["id"] for m in matches if m["score"] > thresholds[query] + 1e-9]
        for query, matches in matches_by_query.items()
    }
    assert {query: ids for query, ids in above_threshold.items() if ids} == expected
    assert fallback_queries == [0, 1199]


@pytest.mark.parametrize("shards", [2, 5, 14])
def test_each_vector_is_routed_to_only_half_of_the_other_shards(
    spark, monkeypatch, shards
):
    matrix = make_unit_vectors(600, 300, 0.03, seed=2)
    routed_counts = []
    original_stream = tiles.TileGrid.stream
    monkeypatch.setattr(
        tiles.TileGrid,
        "stream",
        lambda *args, **kwargs: routed_counts.append(args[1].count())
        or original_stream(*args, **kwargs),
    )
    cohorts = np.arange(600) % 3
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix))).with_cohort(
        F.col("id") % 3
    )
    matches_df = keep(nearest(vectors, vectors, 7, vectors.size // shards + 1))
    assert_rows_equal(
        select_match_lists(matches_df.withColumn("matches", F.slice("matches", 1, 7))),
        brute_force_top_k(matrix @ matrix.T, 7),
    )
    non_peer_df = matches_df.withColumn(
        "matches", F.filter("matches", lambda match: ~match["is_peer"])
    )
    assert_rows_equal(
        select_match_lists(non_peer_df),
        brute_force_top_k(matrix @ matrix.T * (cohorts[:, None] != cohorts), 7),
    )
    assert sum(routed_counts[1:]) == shards // 2 * vectors.first_copies(7).count()
