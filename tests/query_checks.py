"""Checks for queries that cannot be expressed in SQL, using brute-force references or result invariants."""

from __future__ import annotations

import ast
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa

from tests.support import assert_rows_equal, read_records, rows, run_reference_sql


def collect_ranked_lists(
    result: pa.Table, key_column: str, *columns: str
) -> dict[int, list]:
    """Group values by key in rank order, asserting that ranks are consecutive from 1."""
    ranked_lists = defaultdict(list)
    for key, rank, *values in rows(result, key_column, "rank", *columns):
        ranked_lists[key].append(values[0] if len(values) == 1 else tuple(values))
        assert rank == len(ranked_lists[key])
    return ranked_lists


def reference_limiter_decisions(calls: list[dict], limit: int) -> list[tuple]:
    """Compute the expected sliding-window rate limiter decisions by replaying calls sequentially."""
    admitted_times, decisions = defaultdict(list), []
    for ts, call_id, client in sorted(
        {(call["ts"], call["call_id"], call["client_ip"]) for call in calls}
    ):
        window_count = sum(
            admitted_ts > ts - timedelta(seconds=60)
            for admitted_ts in admitted_times[client][-limit:]
        )
        if client is not None and window_count < limit:
            admitted_times[client].append(ts)
        decisions.append((call_id, client, ts, window_count, window_count < limit))
    return decisions


def rate_limit_admission(result: pa.Table, data_dir: str) -> None:
    assert_rows_equal(
        result, reference_limiter_decisions(read_records(data_dir, "request_log"), 60)
    )


def stream_rate_limiter(result: pa.Table, data_dir: str) -> None:
    hourly_calls = defaultdict(lambda: ([], []))
    for _, client, ts, _, is_admitted in reference_limiter_decisions(
        read_records(data_dir, "request_log"), 60
    ):
        if client is not None:
            hourly_calls[client, ts.replace(minute=0, second=0, microsecond=0)][
                is_admitted
            ].append(ts)
    assert_rows_equal(
        result,
        [
            (*key, len(admitted), len(rejected), min(rejected, default=None))
            for key, (rejected, admitted) in hourly_calls.items()
        ],
    )


def _parse_serialised_list(text: str) -> list:
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except (ValueError, SyntaxError):
            continue
        return value if isinstance(value, list) else []
    list_match = re.fullmatch(r"\[(.*)\]", text, re.DOTALL)
    return (
        list(
            filter(
                None, (item.strip().strip("'\"") for item in list_match[1].split(","))
            )
        )
        if list_match
        else []
    )


def parse_list_columns(result: pa.Table, data_dir: str) -> None:
    def extract_names(text: str | None, limit: int) -> str:
        names = []
        for item in _parse_serialised_list((text or "").strip())[:limit]:
            candidates = (
                map(item.get, ("name", "Name", "actor_name", "character", "keyword"))
                if isinstance(item, dict)
                else [item]
            )
            name = next(
                (
                    candidate
                    for candidate in candidates
                    if candidate and isinstance(candidate, str)
                ),
                "",
            )
            names.append(
                "".join(
                    char for char in name if char.isascii() and char.isalnum()
                ).lower()
            )
        return " ".join(filter(None, names))

    exports = read_records(data_dir, "movie_exports")
    assert_rows_equal(
        result,
        [
            (
                e["export_id"],
                e["movie_id"],
                extract_names(e["movie_cast"], 5),
                extract_names(e["keywords"], 10),
            )
            for e in exports
        ],
    )


def derive_lexicon(result: pa.Table, data_dir: str) -> None:
    stop_words = {
        word for word, is_stop in rows(result, "word", "clean_stop") if is_stop
    }
    assert {"the", "and", "because"} <= stop_words and sum(
        result["light_stop"].to_pylist()
    ) == 31
    text = " ".join(
        movie["overview"] or "" for movie in read_records(data_dir, "movies")
    )
    vocabulary = set(re.findall("[a-z0-9]{3,}", text.lower())) - stop_words
    lemmas = {}
    for singular in sorted(
        vocabulary, key=lambda word: (len(word), word), reverse=True
    ):
        plurals = {singular + "s", re.sub("(?<=[sxz])$|(?<=[cs]h)$", "es", singular)}
        plurals |= {re.sub("man$", "men", singular), re.sub("y$", "ies", singular)}
        lemmas |= {
            plural: singular
            for plural in plurals & vocabulary
            if plural != singular and not plural.endswith("ss")
        }
    assert_rows_equal(
        [row for row in rows(result, "word", "lemma") if row[1]], lemmas.items()
    )


def approximate_latency_percentiles(result: pa.Table, data_dir: str) -> None:
    daily_latencies = defaultdict(dict)
    for call in read_records(data_dir, "request_log"):
        daily_latencies[call["endpoint"], call["ts"].date()][call["call_id"]] = call[
            "response_time"
        ]
    assert result.num_rows == len(daily_latencies)
    for endpoint, day, request_count, *estimates in rows(result):
        latencies = np.array(list(daily_latencies[endpoint, day].values()))
        assert request_count == len(latencies)
        assert (
            latencies.min()
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= latencies.max()
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (latencies < estimate).sum() <= (
                quantile + 0.005
            ) * request_count + 1
            assert (latencies <= estimate).sum() >= (
                quantile - 0.005
            ) * request_count - 1


def approximate_neighbours(result: pa.Table, data_dir: str) -> None:
    join_keys = ["movie_id", "neighbour_id"]
    assert_rows_equal(
        result,
        run_reference_sql(data_dir, "similarities").join(
            result.select(join_keys), join_keys, join_type="left semi"
        ),
    )
    ground_truth = collect_ranked_lists(
        run_reference_sql(data_dir, "neighbour_table"), "movie_id", "similarity"
    )
    hits = 0
    for movie_id, neighbours in collect_ranked_lists(
        result, "movie_id", "similarity", "neighbour_id"
    ).items():
        assert len(neighbours) <= 10
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-round(neighbour[0], 9), neighbour[1])
        )
        hits += sum(
            round(similarity, 9) >= round(ground_truth[movie_id][:10][-1], 9)
            for similarity, _ in neighbours
        )
    assert hits >= 0.9 * sum(
        len(similarities[:10]) for similarities in ground_truth.values()
    )


def check_artifact_freshness(result: pa.Table, data_dir: str) -> None:
    model_row, (name, present, last_modified) = rows(result)
    assert model_row == ("model", False, None)
    assert (name, present) == (
        "processed_table",
        bool(read_records(data_dir, "movies")),
    )
    if present:
        assert abs(datetime.now(UTC).replace(tzinfo=None) - last_modified) < timedelta(
            hours=1
        )


def random_movies(result: pa.Table, data_dir: str) -> None:
    titles = dict(
        rows(run_reference_sql(data_dir, "model_movies"), "movie_id", "title")
    )
    requests = rows(
        run_reference_sql(data_dir, "validate_requests"),
        "request_id",
        "endpoint",
        "is_valid",
        "top_k",
    )
    expected_counts = {
        request_id: min(k, len(titles))
        for request_id, endpoint, is_valid, k in requests
        if is_valid and endpoint == "random" and titles
    }
    assert {
        request_id: len(set(sample))
        for request_id, sample in collect_ranked_lists(
            result, "request_id", "movie_id"
        ).items()
    } == expected_counts
    assert result.num_rows == sum(expected_counts.values())
    assert set(rows(result, "movie_id", "title")) <= titles.items()
    if expected_counts:
        lower_half = set(sorted(titles)[: len(titles) // 2])
        observed_fraction = np.mean(
            [movie_id in lower_half for movie_id in result["movie_id"].to_pylist()]
        )
        assert abs(observed_fraction - len(lower_half) / len(titles)) <= 3 / math.sqrt(
            result.num_rows
        )


def solve_reference_biases(ratings: list[tuple], reg_param: float) -> list[tuple]:
    """Fit the user and movie bias model by solving its normal equations as one dense linear system."""
    counts = Counter(
        entity
        for user_id, movie_id, _ in ratings
        for entity in (("user", user_id), ("movie", movie_id))
    )
    entity_index = {entity: i for i, entity in enumerate(counts)}
    global_mean = sum(rating for *_, rating in ratings) / max(len(ratings), 1)
    matrix = reg_param * np.eye(len(entity_index))
    rhs = np.zeros(len(entity_index))
    for user_id, movie_id, rating in ratings:
        indices = [entity_index["user", user_id], entity_index["movie", movie_id]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - global_mean
    return [
        (*entity, counts[entity], float(global_mean + bias))
        for entity, bias in zip(entity_index, np.linalg.solve(matrix, rhs))
    ]


def concept_drift(result: pa.Table, data_dir: str) -> None:
    movie_ids = {movie["id"] for movie in read_records(data_dir, "movies")}
    cutoff = datetime(2024, 9, 16)
    deduplicated = {
        (r["rated_at"], r["rating_id"]): r for r in read_records(data_dir, "ratings")
    }
    latest_ratings = {}
    daily_ratings = defaultdict(list)
    for (rated_at, _), record in sorted(deduplicated.items()):
        rating = record["user_id"], record["movie_id"], record["rating"]
        is_valid = rating[1] in movie_ids and 0.5 <= (rating[2] or 0) <= 10
        if rated_at < cutoff:
            latest_ratings[rating[:2]] = is_valid and rating
        elif is_valid:
            daily_ratings[rated_at.date()].append(rating)
    train_ratings = list(filter(None, latest_ratings.values()))
    global_mean = sum(rating for *_, rating in train_ratings) / max(
        len(train_ratings), 1
    )
    biases = {
        (entity, key): value - global_mean
        for entity, key, _, value in solve_reference_biases(train_ratings, 10.0)
    }

    def compute_metrics(ratings: list[tuple]) -> tuple:
        bias_pairs = [
            (biases.get(("user", user_id)), biases.get(("movie", movie_id)))
            for user_id, movie_id, _ in ratings
        ]
        actual = np.array(ratings)[:, 2]
        predicted = np.array(
            [global_mean + sum(filter(None, pair)) for pair in bias_pairs]
        )
        rmse = math.sqrt(np.mean((actual - predicted) ** 2))
        return (
            len(ratings),
            sum(None in pair for pair in bias_pairs),
            actual.mean(),
            predicted.mean(),
            rmse,
        )

    expected = [
        (day, *compute_metrics(ratings), compute_metrics(train_ratings)[-1])
        for day, ratings in daily_ratings.items()
        if train_ratings
    ]
    assert_rows_equal(result, expected, tolerance=1e-7)
