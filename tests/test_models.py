"""Tests for the outputs and failure modes of the training, refresh and promotion jobs."""

from __future__ import annotations

import json
import random
from contextlib import closing
from datetime import datetime, timedelta

import numpy as np
import pytest

from marquee.operators import staging
from marquee.plans.features.lexicon import Lexicon
from marquee.plans.feedback import biases
from marquee.plans.feedback.biases import ConvergenceError, fit_biases
from marquee.plans.model.content_model import ContentModel, ModelNotFoundError
from marquee.plans.serving.answering import run_serving
from marquee.plans.serving.search import search_content
from marquee.sources.tables import Table
from tests.query_checks import solve_reference_biases
from tests.support import assert_rows_equal, get_final_plan, make_df, rows, write_table


def make_rating(
    rating_id: int, user_id: int, movie_id: int, rating: float | None
) -> dict:
    rated_at = datetime(2024, 1, 1) + timedelta(minutes=rating_id)
    return {
        "rating_id": rating_id,
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": rating,
        "rated_at": rated_at,
    }


def fit_content_model(spark, *tags: str) -> ContentModel:
    processed_df = make_df(
        spark,
        "movie_id bigint, title string, tags string",
        [(i, text, text) for i, text in enumerate(tags)],
    )
    return ContentModel.fit(
        processed_df,
        Lexicon(make_df(spark, "lexicon", [{"word": "rivers", "lemma": "river"}])),
    )


def test_serving_requires_saved_model_and_quarantines_invalid_requests(spark, tmp_path):
    requests = [
        {"request_id": i, "endpoint": "recommendations", "movie_id": 0, "top_k": k}
        for i, k in enumerate([2, 0])
    ]
    paths = (
        str(tmp_path / "model"),
        write_table(tmp_path / "in.parquet", "api_requests", requests),
        str(tmp_path / "out"),
    )
    with pytest.raises(ModelNotFoundError, match="train one first"):
        run_serving(spark, "recommendations", *paths)
    fit_content_model(spark, "river", "winter", "river", "").save(paths[0])
    responses_df = run_serving(spark.newSession(), "recommendations", *paths)
    assert_rows_equal(
        responses_df, [(0, 1, "ok", 2, "river", 1.0), (0, 2, "ok", 1, "winter", 0.0)]
    )
    assert rows(
        Table(spark, str(tmp_path / "out/invalid")).read(), "request_id", "reason"
    ) == [(1, "bad_top_k")]


def test_serving_raises_when_model_lacks_required_metadata(spark, tmp_path):
    requests = [
        {
            "request_id": 1,
            "endpoint": "recommendations",
            "movie_id": 0,
            "exclude_same_year": True,
        }
    ]
    model_path = str(tmp_path / "model")
    requests_path = write_table(tmp_path / "in.parquet", "api_requests", requests)
    fit_content_model(spark, "river", "winter", "river").save(model_path)
    for endpoint, full_cards in (
        ("recommendations", False),
        ("popular", False),
        ("movie", False),
        ("random", True),
    ):
        with pytest.raises(ModelNotFoundError, match="dates"):
            run_serving(
                spark,
                endpoint,
                model_path,
                requests_path,
                str(tmp_path / endpoint),
                full_cards,
            )


def test_search_matches_lemmas_only_with_clean_queries_enabled(spark):
    model = fit_content_model(spark, "river", "winter", "river")
    requests_df = make_df(
        spark, "api_requests", [{"request_id": 1, "top_k": 5, "query_text": "Rivers!"}]
    )
    assert rows(search_content(requests_df, model)) == []
    assert rows(search_content(requests_df, model, clean_queries=True), "movie_id") == [
        (0,),
        (2,),
    ]


def test_biases_converge_on_dense_disconnected_components(spark):
    rng = random.Random(4)
    component_sizes = {0: (60, 4), 100: (5, 50), 200: (1, 1)}
    ratings = [
        (id_offset + user, id_offset + movie, id_offset / 25 + rng.random())
        for id_offset, (num_users, num_movies) in component_sizes.items()
        for user in range(num_users)
        for movie in range(num_movies)
    ]
    ratings_df = make_df(
        spark, "user_id bigint, movie_id bigint, rating double", ratings
    )
    assert_rows_equal(
        fit_biases(ratings_df, penalty=0.1),
        solve_reference_biases(ratings, 0.1),
        tolerance=1e-7,
    )
    with pytest.raises(ConvergenceError):
        fit_biases(ratings_df, max_iterations=1)


def test_bias_iterations_do_not_shuffle_ratings(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(biases, "RATINGS_PER_SALT", 10)
    monkeypatch.setattr(biases, "_RATINGS_PER_TASK", (1, 30))
    ratings = [
        (user, movie, 1.0 + user * movie % 7)
        for user in range(40)
        for movie in range(1 + user % 4)
    ]
    ratings_df = make_df(
        spark, "user_id bigint, movie_id bigint, rating double", ratings
    )
    with closing(biases._RatingGraph(ratings_df, 10.0)) as graph:
        movies_df = make_df(
            spark,
            "movie_id bigint, rating_count bigint",
            [(movie, 40 - 10 * movie) for movie in range(4)],
        )
        joined_df = graph.with_values(movies_df, "movie_id", 4)
        assert (
            "Exchange"
            not in get_final_plan(joined_df).partition("InMemoryTableScan")[0]
        )
        assert len(set(rows(joined_df.where("movie_id = 0"), "salt"))) == 4
    assert_rows_equal(
        fit_biases(ratings_df), solve_reference_biases(ratings, 10), tolerance=1e-6
    )
