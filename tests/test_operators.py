"""Test the generic operators against brute-force results, including skewed keys and large-data code paths."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import joins, rate_limit
from marquee.operators.dictionary import Dictionary
from marquee.operators.ordering import (
    with_previous_reading,
    with_row_index,
    with_running_total,
)
from marquee.operators.ranking import top_n_per_group
from marquee.operators.rate_limit import apply_rate_limit
from marquee.operators.sampling import draw_samples
from marquee.operators.substrings import contains_join
from marquee.operators.summaries import equal_width_histograms, exact_quantiles
from marquee.session import override_settings
from tests.query_checks import reference_limiter_decisions, collect_ranked_lists
from tests.support import assert_rows_equal, get_final_plan, make_df, rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline", "joined"])
def test_dictionary_preserves_order_and_empty_rows(spark, max_inline):
    entries_df = make_df(
        spark, "word string, value string", [("a", "A"), ('"é"', "\\"), ("none", None)]
    )
    texts_df = make_df(
        spark,
        "id int, words array<string>",
        [(1, ["x", "a", '"é"', "none", "a"]), (2, [])],
    )
    dictionary = Dictionary(entries_df, max_inline)
    strict_df = dictionary.translate(texts_df, "id", F.col("words"), "value", "strict")
    result_df = dictionary.translate(
        strict_df, "id", F.col("words"), "value", "lenient", keep_unknown=True
    )
    assert rows(result_df, "id", "strict", "lenient") == [
        (1, [None, "A", "\\", None, "A"], ["x", "A", "\\", "none", "A"]),
        (2, [], []),
    ]
    assert ("Join" in get_final_plan(strict_df)) == (max_inline == 1)
    assert dictionary.size == 3


def test_skew_safe_join_splits_hot_key_against_aggregated_table(spark):
    facts_df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with override_settings(spark, skew_settings):
        joined_df = joins.skew_safe_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("count") + F.col("id")))
        )


@pytest.mark.parametrize(("max_keys", "remaining"), [(2, 2), (1, 100)])
def test_large_table_is_prefiltered_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, max_keys, remaining
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_keys)
    filtered_df = joins.prefilter_by_keys(
        spark.range(100), make_df(spark, "id bigint", [(3,), (3,), (7,)]), "id"
    )
    assert (
        filtered_df.count() == remaining
        and "Exchange hashpartitioning" not in get_final_plan(filtered_df)
    )


@pytest.mark.parametrize("limit", [2, 1200], ids=["map side", "salted"])
def test_top_n_per_group(spark, limit):
    numbers_df = spark.range(2000).withColumn("group", F.col("id") < 1500)
    result_df = top_n_per_group(numbers_df, ["group"], [F.desc("id")], limit)
    expected = [
        (max_id - i, max_id < 1500, i + 1)
        for max_id, size in ((1499, 1500), (1999, 500))
        for i in range(min(limit, size))
    ]
    assert_rows_equal(result_df, expected)
    assert ("Partial" in get_final_plan(result_df)) == (limit == 2)


def test_row_index_and_running_total_span_partitions(spark, many_partitions):
    values = [(i, i % 7 if i % 3 else 0) for i in range(300)]
    df = make_df(spark, "id int, value int", values)
    sorted_rows = sorted(values, key=lambda row: (-row[1], row[0]))
    order_by = [F.desc("value"), "id"]
    indexed_df, count = with_row_index(df, order_by, "place")
    assert count == 300
    assert_rows_equal(
        indexed_df, [(*row, index) for index, row in enumerate(sorted_rows)]
    )
    totals = accumulate(value for _, value in sorted_rows)
    assert_rows_equal(
        with_running_total(df, order_by, F.col("value"), "total"),
        [(*row, total) for row, total in zip(sorted_rows, totals)],
    )


def test_previous_reading_spans_empty_periods_and_ignores_duplicates(spark):
    readings = [
        ("a", 1, 1.0),
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("a", 2, 2.0),
        ("a", 45, 3.0),
        ("a", 50, 4.0),
        ("b", 60, 9.0),
    ]
    readings_df = make_df(spark, "series string, time int, value double", readings)
    result_df = with_previous_reading(
        readings_df, ["series"], "time", "value", F.floor(F.col("time") / 10)
    )
    assert rows(result_df) == [
        ("a", 2, 2.0, 1.0),
        ("a", 45, 3.0, 2.0),
        ("a", 50, 4.0, 3.0),
    ]


def test_exact_quantiles_match_numpy(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        "hot": [5.0] * 100 + [rng.uniform(0, 9) for _ in range(201)],
        "one": [-2.0],
        "two": [1.0, 2.0],
    }
    values = [
        (name, value) for name, members in groups.items() for value in [*members, None]
    ] + [("none", None)]
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    result_df = exact_quantiles(
        make_df(spark, "name string, value double", values), "name", "value", quantiles
    )
    assert_rows_equal(
        result_df,
        [
            (name, *np.quantile(members, list(quantiles.values())))
            for name, members in groups.items()
        ],
    )


def test_histogram_of_constant_measure_has_unit_range(spark):
    result_df = equal_width_histograms(
        make_df(spark, "measure string, bins int, value int", [("m", 2, 7)] * 3)
    )
    assert rows(result_df) == [("m", 0, 6.5, 7.0, 0), ("m", 1, 7.0, 7.5, 3)]


def test_contains_join_matches_brute_force_for_short_and_long_patterns(spark):
    rng = random.Random(2)
    texts, patterns = (
        {
            "".join(rng.choices("ab%👻", k=rng.randint(0, max_length)))
            for _ in range(150)
        }
        for max_length in (20, 7)
    )
    result_df = contains_join(
        make_df(
            spark,
            "pattern string",
            [(pattern,) for pattern in [*patterns, *patterns, None]],
        ),
        "pattern",
        make_df(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
        width=3,
    )
    assert_rows_equal(
        result_df,
        [(text, pattern) for text in texts for pattern in patterns if pattern in text],
    )


def test_contains_join_handles_very_long_texts(spark):
    text = " ".join(map(str, range(30_000)))
    patterns_df = make_df(
        spark, "pattern string", [(text[9:-9],), (text[9:-9] + "!",), (" 29999",)]
    )
    result_df = contains_join(
        patterns_df, "pattern", make_df(spark, "text string", [(text,)]), "text"
    )
    assert rows(result_df.select(F.length("pattern"))) == [(6,), (len(text) - 18,)]


def test_samples_are_uniform_permutations_independent_of_row_order(spark):
    draws_df = spark.range(2400).withColumn(
        "size", F.when(F.col("id") == 0, 9).otherwise(2)
    )

    def collect_samples(members: list[str]) -> dict:
        population_df = make_df(
            spark, "member string", [(member,) for member in members]
        )
        return collect_ranked_lists(
            draw_samples(
                draws_df, "id", "size", population_df, "member", seed=7
            ).toArrow(),
            "id",
            "member",
        )

    samples = collect_samples(["a", "b", "c", "d"])
    assert samples == collect_samples(["d", "b", "a", "c"])
    assert sorted(samples.pop(0)) == ["a", "b", "c", "d"]
    frequencies = Counter(map(tuple, samples.values()))
    assert frequencies.keys() == set(permutations("abcd", 2))
    assert all(145 < count < 255 for count in frequencies.values())


@pytest.mark.parametrize(
    ("limit", "max_stretch_calls"),
    [(1, 10_000), (4, 10_000), (4, 400), (3, 0)],
    ids=["limit of one", "no flood", "one flood", "only floods"],
)
def test_rate_limit_matches_sequential_reference(spark, limit, max_stretch_calls):
    rng = random.Random(limit)
    start = datetime(1969, 12, 31, 22, 30)
    offsets_by_client = {
        "overloaded for hours": [rng.randrange(0, 3 * 3600, 5) for _ in range(2500)],
        "near the limit": [rng.uniform(0, 9 * 3600) for _ in range(300 * limit)],
        "around the hour": [1740] * limit + [1799.999999, 1800, 1800, 1800, 1860],
        None: [1799] * 10,
    }
    events = [
        (client, start + timedelta(seconds=offset))
        for client, offsets in offsets_by_client.items()
        for offset in offsets
    ]
    calls = [
        {"call_id": i, "client_ip": client, "ts": ts}
        for i, (client, ts) in enumerate(events)
    ]
    calls += rng.sample(calls, 300) + calls[:1] * 100
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        decisions_df = apply_rate_limit(
            make_df(spark, "request_log", calls), limit, max_stretch_calls
        )
        assert_rows_equal(decisions_df, reference_limiter_decisions(calls, limit))


@pytest.mark.parametrize("seconds_apart", [40, 0.1], ids=["steady", "flooding"])
def test_rate_limit_distributes_single_client_across_partitions(
    spark, many_partitions, seconds_apart
):
    timestamps = (
        datetime(2024, 1, 1) + timedelta(seconds=seconds_apart * i) for i in range(4000)
    )
    calls_df = make_df(
        spark,
        "request_log",
        [{"call_id": i, "client_ip": "a", "ts": ts} for i, ts in enumerate(timestamps)],
    )
    partition_sizes_df = (
        apply_rate_limit(calls_df, 60, max_stretch_calls=1000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(rows(partition_sizes_df, "count")) < (4000 / 3,)


def test_rate_limit_processes_few_calls_sequentially_during_burst(spark, monkeypatch):
    offsets = random.Random(6).sample(
        range(10 * rate_limit.WINDOW_MICROSECONDS), 60_000
    )
    start = datetime(2024, 1, 1, 0, 55)
    limit = 10
    input_counts = []
    calls = [
        {"call_id": i, "client_ip": "a", "ts": start + timedelta(microseconds=offset)}
        for i, offset in enumerate(offsets)
    ]
    original_decide = rate_limit._decided_in_order

    def spy_decide(segments_df, limit):
        input_counts.append(segments_df.count())
        return original_decide(segments_df, limit)

    monkeypatch.setattr(rate_limit, "_decided_in_order", spy_decide)
    assert_rows_equal(
        apply_rate_limit(make_df(spark, "request_log", calls), limit, 1000),
        reference_limiter_decisions(calls, limit),
    )
    assert sum(input_counts) < len(calls) / 10
