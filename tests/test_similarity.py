"""Test similarity search against dense matrix products, with single and multiple tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import champions, descent, kernels, similarity, term_join, tiles
from marquee.operators.champions import ApproximationConfig
from marquee.operators.clusters import nearest_by_cluster
from marquee.operators.pairs import (
    max_pairwise_cosine,
    compute_pair_moments,
    find_similar_pairs,
)
from marquee.operators.similarity import nearest
from marquee.operators.staging import keep
from marquee.operators.tiles import TILE_SIZE
from marquee.operators.vectors import Vectors, drop_self_matches
from marquee.session import override_settings
from tests.support import assert_rows_equal, make_df, collect_plan_metrics, rows

SCHEMA = "id bigint, term_ids array<int>, weights array<double>"
PARAMETRIZE_SHARDING = pytest.mark.parametrize(
    "tile_size", ["one shard", "many shards"], indirect=True
)


def make_unit_vectors(
    count: int, num_terms: int, density: float, seed: int, copies: bool = True
) -> np.ndarray:
    """Generate sparse unit vectors, some of them all-zero. If ``copies`` is set, a third are duplicates."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 4, (count, num_terms)) * (
        rng.random((count, num_terms)) < density
    )
    if copies:
        matrix[::3] = np.arange(num_terms) < 2
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def records(matrix: np.ndarray) -> list[dict]:
    return [
        {
            "id": i,
            "term_ids": np.flatnonzero(row).tolist(),
            "weights": row[row > 0].tolist(),
        }
        for i, row in enumerate(matrix)
    ]


def brute_force_top_k(
    scores: np.ndarray, k: int, threshold: float = 0.0
) -> list[tuple]:
    """Return each row's index with the ids and scores of its top k columns above ``threshold``."""
    top_ids = [
        sorted(
            np.flatnonzero(row > threshold).tolist(),
            key=lambda j, row=row: (-round(row[j], 9), j),
        )[:k]
        for row in scores
    ]
    return [(i, ids, scores[i, ids].tolist()) for i, ids in enumerate(top_ids)]


def select_match_lists(matches_df):
    return matches_df.select(
        "id", F.col("matches.id").alias("ids"), F.col("matches.score")
    )


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    return make_unit_vectors(900, 120, 0.035, seed=0)


@pytest.fixture(scope="module")
def vectors(spark, matrix) -> Vectors:
    return Vectors.kept(make_df(spark, SCHEMA, records(matrix)))


@pytest.fixture(params=["one shard", "many shards", "by term, with split lists"])
def tile_size(request, monkeypatch) -> int:
    if request.param.startswith("by term"):
        monkeypatch.setattr(term_join, "ROUTING_COST", 0)
        monkeypatch.setattr(tiles, "_MAX_TASKS", 5)
        return 80
    return TILE_SIZE if request.param == "one shard" else 1500


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(1, 500),
    st.sampled_from([(5, 0.5), (60, 0.14), (200, 0.05), (3000, 0.001)]),
    st.integers(1, 60),
    st.booleans(),
    st.integers(0, 99),
)
def test_kernel_matches_dense_product(count, shape, k, copies, seed):
    matrix = make_unit_vectors(count, *shape, seed, copies)
    schema = pa.schema(
        [
            ("id", pa.int64()),
            ("term_ids", pa.list_(pa.int32())),
            ("weights", pa.list_(pa.float64())),
        ]
    )
    items = pa.Table.from_pylist(records(matrix), schema)
    batches = kernels.top_cosines(items.rename_columns({"id": "query"}), items, k, 9)
    results = [row for batch in batches for row in batch.to_pylist()]
    actual = [
        (
            row["query"],
            [m["id"] for m in row["matches"]],
            [m["score"] for m in row["matches"]],
        )
        for row in results
    ]
    assert_rows_equal(
        actual, [row for row in brute_force_top_k(matrix @ matrix.T, k) if row[1]]
    )


def run_screened_kernel(
    query_matrix: np.ndarray,
    item_matrix: np.ndarray,
    k: int,
    thresholds: np.ndarray,
    cohorts: np.ndarray,
) -> dict:
    """Return the screened kernel's matches by query. Both sides share ``cohorts``; items are sorted by descending id."""

    def to_arrow_table(matrix: np.ndarray) -> pa.Table:
        term_ids = pa.array(
            [np.flatnonzero(row).tolist() for row in matrix], pa.list_(pa.int32())
        )
        weights = pa.array(
            [row[row != 0].tolist() for row in matrix], pa.list_(pa.float64())
        )
        columns = [
            np.arange(len(matrix)),
            term_ids,
            weights,
            pa.array(cohorts, from_pandas=True),
        ]
        return pa.table(columns, ["id", "term_ids", "weights", "cohort"])

    queries = to_arrow_table(query_matrix)
    items = to_arrow_table(item_matrix)
    queries = queries.rename_columns({"id": "query"}).append_column(
        "floor", pa.array(thresholds)
    )
    input_batches = queries.to_batches(70), items.sort_by(
        [("id", "descending")]
    ).to_batches(70)
    batches = kernels.screened_top_cosines(*input_batches, k, 9)
    results = [
        (row["query"], row["matches"]) for batch in batches for row in batch.to_pylist()
    ]
    assert len(results) == len(dict(results))
    return dict(results)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from([(5, 0.5), (60, 0.14), (200, 0.05), (3000, 0.001), (400, 0.9)]),
    st.integers(1, 30),
    st.sampled_from(["copies", "near ties", "signed", "uneven", "common terms"]),
    st.sampled_from([[np.nan], [1.0], [1.0, 1.0, 2.0, np.nan]]),
    st.sampled_from([0.0, 0.3, 0.9]),
    st.integers(0, 99),
)
def test_screened_kernel_has_no_false_negatives(
    count, shape, k, scenario, cohort_choices, max_threshold, seed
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
    thresholds = max_threshold * rng.random(count)
    item_matrix = matrix * (np.arange(shape[0]) < 0.8 * shape[0])
    all_matches = run_screened_kernel(matrix, item_matrix, k, thresholds, cohorts)
    scores = matrix @ item_matrix.T
    scores[scores <= thresholds[:, None]] = 0
    non_peer_matches = {
        query: [m for m in matches if not m["is_peer"]]
        for query, matches in all_matches.items()
    }
    for actual, expected in (
        (all_matches, scores),
        (non_peer_matches, scores * (cohorts[:, None] != cohorts)),
    ):
        top_k = [
            (query, [m["id"] for m in matches[:k]], [m["score"] for m in matches[:k]])
            for query, matches in actual.items()
        ]
        assert_rows_equal(
            [row for row in top_k if row[1]],
            [row for row in brute_force_top_k(expected, k) if row[1]],
        )


def test_score_threshold_skips_posting_lists_of_common_terms(monkeypatch):
    matrix = np.hstack(
        [
            np.full((400, 16), 0.04),
            make_unit_vectors(400, 300, 0.03, seed=16, copies=False),
        ]
    )
    scanned_terms = []
    original_walk = kernels._QuantisedShard._walk
    monkeypatch.setattr(
        kernels._QuantisedShard,
        "_walk",
        lambda *args: scanned_terms.extend(args[2]) or original_walk(*args),
    )
    results = run_screened_kernel(
        matrix, matrix, 20, np.full(400, 0.35), np.full(400, np.nan)
    )
    expected = {
        query: ids
        for query, ids, _ in brute_force_top_k(matrix @ matrix.T, 20, 0.35)
        if ids
    }
    assert {
        query: [m["id"] for m in matches] for query, matches in results.items()
    } == expected
    assert min(scanned_terms) >= 16


def test_later_shards_emit_only_matches_that_outscore_earlier_shards(
    spark, monkeypatch
):
    matrix = make_unit_vectors(900, 60, 0.15, seed=17, copies=False)
    emitted_counts = []
    original_merge = similarity.merge_lists

    def spy_merge(partial_df, k):
        partial_df = keep(partial_df)
        emitted_counts.append(partial_df.agg(F.sum(F.size("matches"))).first()[0])
        return original_merge(partial_df, k)

    monkeypatch.setattr(similarity, "merge_lists", spy_merge)
    items = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    result_df = nearest(items.only(spark.range(20)), items, 5, items.size // 30 + 1)
    assert_rows_equal(
        select_match_lists(result_df), brute_force_top_k(matrix[:20] @ matrix.T, 5)
    )
    assert sum(emitted_counts) < 0.6 * 20 * 5 * 30


def test_nearest_does_not_materialise_tiles_that_share_tasks_and_batches(
    spark, vectors, matrix, monkeypatch
):
    monkeypatch.setattr(kernels, "sides", None)
    monkeypatch.setattr(tiles, "_MAX_TASKS", 2)
    subset = vectors.only(spark.range(60))
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        assert_rows_equal(
            select_match_lists(nearest(subset, subset, 3, 10)),
            brute_force_top_k(matrix[:60] @ matrix[:60].T, 3),
        )


@PARAMETRIZE_SHARDING
def test_nearest_is_exact_with_duplicate_vectors(vectors, matrix, tile_size):
    assert_rows_equal(
        select_match_lists(nearest(vectors, vectors, 7, tile_size)),
        brute_force_top_k(matrix @ matrix.T, 7),
    )


def test_per_shard_match_lists_are_shuffled_without_exploding(vectors):
    shuffle_metrics = collect_plan_metrics(
        nearest(vectors, vectors, 7, vectors.size // 3 + 1), "shuffleRecordsWritten"
    )
    assert max(count for _, count in shuffle_metrics) <= 2 * 3 * vectors.count


def test_filtering_vectors_recomputes_statistics(spark, vectors, matrix):
    sizes = (matrix > 0).sum(axis=1)
    for subset, subset_sizes in (
        (vectors.only(spark.range(10)), sizes[:10]),
        (vectors.without(spark.range(10)), sizes[10:]),
    ):
        assert (subset.count, subset.entries, subset.squared_sizes) == (
            len(subset_sizes),
            subset_sizes.sum(),
            subset_sizes @ subset_sizes,
        )


@PARAMETRIZE_SHARDING
def test_match_lists_are_complete_with_and_without_peers(vectors, matrix, tile_size):
    cohorts = np.where(
        np.arange(len(matrix)) < 800, np.arange(len(matrix)) // 400, np.nan
    )
    cohort_vectors = vectors.with_cohort(
        F.when(F.col("id") < 800, F.floor(F.col("id") / 400))
    )
    matches_df = keep(nearest(cohort_vectors, cohort_vectors, 7, tile_size))
    assert_rows_equal(
        select_match_lists(matches_df.withColumn("matches", F.slice("matches", 1, 7))),
        brute_force_top_k(matrix @ matrix.T, 7),
    )
    non_peers_df = matches_df.withColumn(
        "matches", F.filter("matches", lambda match: ~match["is_peer"])
    )
    assert_rows_equal(
        select_match_lists(non_peers_df),
        brute_force_top_k((matrix @ matrix.T) * (cohorts[:, None] != cohorts), 7),
    )


@pytest.mark.parametrize("floor", [0.05, 0.5])
def test_each_pair_above_threshold_is_returned_once(vectors, matrix, floor, tile_size):
    scores = np.triu(matrix @ matrix.T, 1)
    expected = [
        (int(a), int(b), float(scores[a, b]))
        for a, b in np.argwhere(scores.round(9) >= floor)
    ]
    assert_rows_equal(find_similar_pairs(vectors, floor, tile_size), expected)
    with pytest.raises(ValueError, match="above 0"):
        find_similar_pairs(vectors, 0.0)


def test_term_join_shuffles_prefixes_once_per_term_and_pairs_at_most_twice(
    spark, monkeypatch
):
    monkeypatch.setattr(term_join, "ROUTING_COST", 0)
    matrix = make_unit_vectors(300, 40, 0.2, seed=15, copies=False)
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    pair_count = np.triu(matrix @ matrix.T > 0.2, 1).sum()
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_counts = [
            count
            for _, count in collect_plan_metrics(
                find_similar_pairs(vectors, 0.2), "shuffleRecordsWritten"
            )
        ]
    assert sum(count >= pair_count for count in shuffle_counts) <= 2
    assert (
        sum(count for count in shuffle_counts if count < pair_count) <= vectors.entries
    )


@pytest.mark.parametrize(
    "tile_size", [TILE_SIZE, 800], ids=["one shard", "many shards"]
)
def test_pair_moments_match_brute_force(vectors, matrix, tile_size):
    scores = np.triu(matrix @ matrix.T, 1)
    assert compute_pair_moments(vectors, tile_size) == pytest.approx(
        (scores.sum(), (scores**2).sum()), rel=1e-9
    )


@pytest.mark.parametrize(
    ("terms", "copies"),
    [(40, True), (14, False), (200, False)],
    ids=["copies", "near copies", "all unlike"],
)
def test_max_pairwise_cosine(spark, terms, copies):
    matrix = make_unit_vectors(30, terms, 0.4, seed=1, copies=copies)
    max_cosine = max_pairwise_cosine(
        Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    )
    assert max_cosine == pytest.approx(np.triu(matrix @ matrix.T, 1).max())


def test_champion_list_depth_increases_to_target_recall_at_any_tile_size(
    spark, monkeypatch
):
    monkeypatch.setattr(champions, "_DEPTHS_PER_TRIAL", 2)
    matrix = make_unit_vectors(600, 60, 0.08, seed=2, copies=False)
    scores = matrix @ matrix.T * (1 - np.eye(len(matrix)))
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    unsharded_df, sharded_df = (
        keep(
            drop_self_matches(
                champions.approximate_nearest(
                    vectors, vectors, 6, ApproximationConfig(0.88, 200), tile_size
                ),
                5,
            )
        )
        for tile_size in (TILE_SIZE, 1200)
    )
    assert_rows_equal(
        select_match_lists(sharded_df), rows(select_match_lists(unsharded_df))
    )
    hits = total = 0
    for (query, ids, similarities), (_, _, true_scores) in zip(
        rows(select_match_lists(unsharded_df)),
        brute_force_top_k(scores, 5),
        strict=True,
    ):
        assert similarities == pytest.approx(scores[query, ids].tolist())
        hits = hits + sum(value > true_scores[-1] - 1e-9 for value in similarities)
        total = total + len(true_scores)
    assert 0.8 * total <= hits < total


def make_topic_vectors(
    count: int, num_topics: int, num_terms: int, seed: int, shared_terms: bool
) -> np.ndarray:
    """Generate unit vectors that each sample their terms from a single topic. A tenth are duplicates."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((count, num_terms))
    disjoint_terms = np.arange(num_terms).reshape(num_topics, -1)
    topic_terms = (
        [rng.choice(num_terms, 25, replace=False) for _ in range(num_topics)]
        if shared_terms
        else disjoint_terms
    )
    for row, topic in zip(matrix, rng.integers(num_topics, size=count)):
        row[rng.choice(topic_terms[topic], 9)] = rng.random(9) + 0.5
    matrix[::10] = matrix[0]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(matches_df, matrix: np.ndarray, k: int) -> float:
    """Return recall@k after asserting that the matches are unique and correctly scored."""
    scores = matrix @ matrix.T * (1 - np.eye(len(matrix)))
    hits = 0
    total = 0
    actual = rows(select_match_lists(drop_self_matches(matches_df, k)))
    for (query, ids, similarities), (_, _, true_scores) in zip(
        actual, brute_force_top_k(scores, k), strict=True
    ):
        assert len(set(ids)) == len(ids) and similarities == pytest.approx(
            scores[query, ids].tolist()
        )
        hits = hits + sum(value > true_scores[-1] - 1e-9 for value in similarities)
        total = total + len(true_scores)
    return hits / total


def test_nn_descent_reaches_target_recall_from_shallow_champion_lists_at_any_tile_size(
    spark, monkeypatch
):
    matrix = make_topic_vectors(2000, 40, 200, seed=4, shared_terms=True)
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    result = descent.run_nn_descent(vectors, 11, 0.9, sample_size=400)
    assert (
        compute_recall(
            champions.approximate_nearest(
                vectors, vectors, 11, ApproximationConfig(depth=11)
            ),
            matrix,
            10,
        )
        < 0.6
    )
    assert (
        result.depth == 11
        and result.rounds > 0
        and compute_recall(result.matched, matrix, 10) >= 0.9
    )
    monkeypatch.setattr(descent, "_ENTRIES_PER_TILE", 20_000)
    assert_rows_equal(
        select_match_lists(descent.run_nn_descent(vectors, 11, 0.9, 400, 7000).matched),
        rows(select_match_lists(result.matched)),
    )


def test_nn_descent_increases_seed_depth_when_neighbours_are_uninformative(
    spark, monkeypatch
):
    monkeypatch.setattr(descent, "FOLLOWED_LINKS", 1)
    matrix = make_unit_vectors(600, 60, 0.08, seed=2)
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix))).with_cohort(
        F.col("id") % 3
    )
    result = descent.run_nn_descent(vectors, 4, 0.97)
    assert result.depth > 4 and compute_recall(result.matched, matrix, 3) >= 0.97


def test_stalled_nn_descent_runs_only_one_extra_full_search(spark, monkeypatch):
    monkeypatch.setattr(descent, "FOLLOWED_LINKS", 1)
    query_counts = []
    original_search = champions._search
    monkeypatch.setattr(
        champions,
        "_search",
        lambda queries, *args: query_counts.append(queries.count)
        or original_search(queries, *args),
    )
    matrix = make_unit_vectors(1200, 60, 0.08, seed=12, copies=False)
    result = descent.run_nn_descent(
        Vectors.kept(make_df(spark, SCHEMA, records(matrix))), 4, 0.92, 300, 4000
    )
    assert (
        query_counts.count(len(matrix)) == 2
        and result.rounds == 1
        and compute_recall(result.matched, matrix, 3) >= 0.92
    )


def test_hub_neighbourhoods_are_bounded_and_cover_all_reverse_neighbours(spark):
    matches_df = spark.range(3000).selectExpr(
        "id AS query", "array(named_struct('id', 0L)) AS matches"
    )
    neighbourhoods = descent._build_neighbourhoods(matches_df, 1).toArrow().to_pandas()
    assert (
        neighbourhoods.id.nunique() == 3000
        and neighbourhoods.groupby("circle").size().max() <= 5 * descent.FOLLOWED_LINKS
    )


@pytest.mark.parametrize(
    ("shared_terms", "least_skipped"),
    [(False, 0.8), (True, 0)],
    ids=["apart", "overlapping"],
)
def test_nearest_by_cluster_is_exact_and_prunes_shards(
    spark, shared_terms, least_skipped
):
    matrix = np.vstack(
        [
            make_topic_vectors(1200, 12, 240, seed=5, shared_terms=shared_terms),
            np.zeros((2, 240)),
        ]
    )
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix))).with_cohort(
        F.col("id") % 2
    )
    result = nearest_by_cluster(vectors, vectors, 7, shard_size=500)
    matches_df = keep(result.matched)
    scores = matrix @ matrix.T
    cohorts = np.arange(len(matrix)) % 2
    assert_rows_equal(
        select_match_lists(matches_df.withColumn("matches", F.slice("matches", 1, 7))),
        brute_force_top_k(scores, 7),
    )
    non_peers_df = matches_df.withColumn(
        "matches", F.filter("matches", lambda match: ~match["is_peer"])
    )
    assert_rows_equal(
        select_match_lists(non_peers_df),
        brute_force_top_k(scores * (cohorts[:, None] != cohorts), 7),
    )
    assert result.skipped_share >= least_skipped


@pytest.mark.parametrize(
    ("tile_size", "bundles"),
    [(TILE_SIZE, 1), (2500, 3)],
    ids=["one bundle", "three bundles"],
)
def test_unpruned_shards_shuffle_one_row_per_query_and_bundle(
    spark, tile_size, bundles
):
    matrix = make_unit_vectors(600, 60, 0.15, seed=10, copies=False)
    vectors = Vectors.kept(make_df(spark, SCHEMA, records(matrix)))
    matches_df = select_match_lists(
        nearest_by_cluster(vectors, vectors, 7, 200, tile_size).matched
    )
    assert max(
        count for _, count in collect_plan_metrics(matches_df, "shuffleRecordsWritten")
    ) <= 2.5 * bundles * len(matrix)
    assert_rows_equal(matches_df, brute_force_top_k(matrix @ matrix.T, 7))
