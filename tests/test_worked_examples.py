"""Tests for the reporting metrics, using small inputs with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import hypot, log

import pytest

from marquee.plans.features.lexicon import Lexicon
from marquee.plans.model.content_model import ContentModel
from marquee.plans.monitoring import cycles, metrics
from marquee.plans.serving.demand import compute_daily_cache_hits
from tests.support import assert_rows_equal, make_df, rows

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def model(spark) -> ContentModel:
    tags = [
        "river river storm",
        "river",
        "storm",
        "storm",
        "lonely",
        "desert",
        "desert",
        "desert",
        "",
    ]
    processed_df = make_df(
        spark,
        "movie_id bigint, title string, tags string",
        [(i, "", tag) for i, tag in enumerate(tags)],
    )
    return ContentModel.fit(processed_df, Lexicon(make_df(spark, "lexicon", [])))


def make_metric_samples_df(
    spark, metric: str, values_by_bound: dict[str, list[float | None]]
):
    series_labels = {
        "instance_name": "a",
        "metric": metric,
        "handler_path": "",
        "status_label": "",
    }
    samples = [
        series_labels
        | {
            "le": bound,
            "scraped_at": NOON + timedelta(seconds=10 * step),
            "sample_value": value,
        }
        for bound, values in values_by_bound.items()
        for step, value in enumerate(values)
    ]
    return make_df(spark, "metric_samples", samples)


def test_idf_is_smoothed_and_term_frequency_is_sublinear(model):
    river_idf = log(9 / 3) + 1
    storm_idf = log(9 / 4) + 1
    expected_terms = [
        ("river", 2, 3, river_idf),
        ("storm", 3, 3, storm_idf),
        ("desert", 3, 3, storm_idf),
    ]
    assert_rows_equal(
        rows(model.vocabulary.terms, "term", "doc_count", "total_count", "idf"),
        expected_terms,
    )
    l2_norm = hypot((1 + log(2)) * river_idf, storm_idf)
    expected_neighbours = [
        (0, 1, 1, (1 + log(2)) * river_idf / l2_norm),
        (0, 2, 2, storm_idf / l2_norm),
        (0, 3, 3, storm_idf / l2_norm),
    ]
    assert_rows_equal(model.neighbours().where("movie_id = 0"), expected_neighbours)


def test_rates_handle_counter_reset(spark):
    rates_df = metrics.compute_rates(
        make_metric_samples_df(spark, "hits_total", {"": [100, 130, None, 20, 45]})
    )
    expected = [
        (NOON - timedelta(minutes=offset), 30.0 + 20 + 25, 0.25) for offset in range(5)
    ]
    assert_rows_equal(
        rows(rates_df, "window_start", "increase", "per_second"), expected
    )


def test_quantiles_are_interpolated_within_bucket(spark):
    buckets_df = make_metric_samples_df(
        spark,
        "time_bucket",
        {"0.1": [5, 45], "0.5": [5, 85], "2": [7, 103], "+Inf": [7, 107]},
    )
    actual = rows(
        metrics.compute_latency_quantiles(buckets_df),
        "observations",
        "p50",
        "p95",
        "p99",
    )
    assert_rows_equal(
        actual, [(100.0, 0.1 + 0.4 * 10 / 40, 0.5 + 1.5 * 15 / 16, 2.0)] * 5
    )


def test_full_cache_rejects_new_entries_until_cleared(spark):
    # Request sequence: miss, miss, hit, miss (cache full), miss (cache full), unknown movie, cache clear, miss, hit, miss.
    movie_ids = [1, 2, 1, 3, 3, 99, None, 3, 3, 1]
    requests = [
        (i, NOON, "recommendations" if movie_id else "clear_cache", movie_id)
        for i, movie_id in enumerate(movie_ids)
    ]
    hits_df = compute_daily_cache_hits(
        make_df(spark, "api_requests", requests),
        spark.range(4).toDF("movie_id"),
        capacity=2,
    )
    assert_rows_equal(hits_df, [(NOON.date(), 2, 6, 0.25)])


def test_alerts_fire_only_when_thresholds_are_breached(spark):
    def make_cycle(
        cycle_id: int,
        status="healthy",
        health_ms=1000.0,
        failures=1,
        num_recommendations=3,
        similarity=0.05,
    ) -> dict:
        successful_probe = {
            "status": "success",
            "num_recommendations": num_recommendations,
            "avg_similarity": similarity,
        }
        return {
            "cycle_id": cycle_id,
            "checked_at": NOON.isoformat(),
            "health_check": {"status": status, "response_time_ms": health_ms},
            "rec_probes": [successful_probe] * (20 - failures)
            + [{"status": "error"}] * failures,
        }

    cycle_records = [
        make_cycle(0),
        make_cycle(1, "error", 5000.0),
        make_cycle(2, health_ms=1000.5),
        make_cycle(3, failures=2),
    ]
    cycle_records += [
        make_cycle(4, num_recommendations=2),
        make_cycle(5, similarity=0.049),
    ]
    alerts_df = cycles.explode_alerts(
        cycles.with_alerts(
            cycles.summarise_cycles(make_df(spark, "monitor_cycles", cycle_records))
        )
    )
    assert_rows_equal(
        rows(alerts_df, "cycle_id", "alert_type", "severity", "observed"),
        [
            (1, "API_DOWN", "CRITICAL", None),
            (2, "SLOW_RESPONSE", "WARNING", 1000.5),
            (3, "LOW_SUCCESS_RATE", "CRITICAL", 0.9),
            (4, "LOW_RECOMMENDATION_COUNT", "WARNING", 2.0),
            (5, "LOW_SIMILARITY", "WARNING", 0.049),
        ],
    )
