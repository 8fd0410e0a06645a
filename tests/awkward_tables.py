"""Generate a small edge-case dataset with many ties, duplicates, nulls and boundary values.

All of the data, including the malformed records and log lines, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables

# Just before the DST transition from 02:00 to 03:00 in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 50)
INFINITY, NAN = float("inf"), float("nan")

WORDS = """
    storm storms river harbour ghost ghosts wolves winter letters the and cannot gonna café l'été 1984 x_ray ok
""".split()
NAMES = [
    "Zoé Va-Ru",
    "Ann O'Lee",
    "ann olee",
    "B. Ito, Jr.",
    "",
    " ",
    None,
    "李",
    "Kim 2",
    "The",
]
TITLES = [
    "",
    "NA",
    "null",
    " Storm ",
    "Storm",
    "STORM",
    "The Storm",
    'A "Quoted", Back\\slash',
    "Two\r\nLines\n",
    "100% _Wolves_",
    "Été à İzmir",
    "The Long Winter of the Harbour Ghosts",
    "The Long Winter of the River Wolves",
    "Ghost 👻",
]
MOVIE_IDS = [-3, *range(1, 130), 2**40]


def _make_lexicon() -> list[dict]:
    entries = [
        ("the", None, True, True, True),
        ("and", None, True, False, True),
        ("can", None, True, False, False),
        ("letter", None, False, True, False),
        ("storms", "storm", False, False, False),
        ("ghosts", "ghost", False, False, True),
        ("ghost", "spirit", False, False, False),
        ("letters", "letter", False, False, False),
        ("wolves", "", False, False, False),
        ("harbour", "Sea-port", False, False, False),
    ]
    return [
        dict(zip(("word", "lemma", "clean_stop", "vector_stop", "light_stop"), entry))
        for entry in entries
    ]


def _make_text(rng: random.Random) -> str | None:
    words = [
        rng.choice([word, word, word.upper()])
        for word in rng.choices(WORDS, k=rng.randint(1, 6))
    ]
    return rng.choice(
        [
            None,
            "",
            "\u00a0\t",
            *[rng.choice([" ", ", ", "\u00a0", "\n"]).join(words)] * 12,
        ]
    )


def _make_names(rng: random.Random) -> list | None:
    return rng.choice(
        [
            None,
            [],
            [None],
            rng.choices(NAMES, k=2),
            rng.choices(NAMES, k=rng.randint(1, 13)),
        ]
    )


def _make_movie(rng: random.Random, movie_id: int) -> dict:
    content = {
        "overview": _make_text(rng),
        "movie_cast": _make_names(rng),
        "keywords": _make_names(rng),
    }
    if movie_id % 2 == 0:
        # Create more duplicates of one movie than fit in any result list.
        content = {
            "overview": "River ghosts",
            "movie_cast": ["Kim 2"],
            "keywords": None,
        }
    elif movie_id in (3, 5, 7, 9):
        content = {
            "overview": {3: "Unmatched", 5: "the and", 7: "lonely twins", 9: "twins"}[
                movie_id
            ]
        }
    return {
        "id": movie_id,
        "title": "Storm" if movie_id % 2 == 0 else rng.choice(TITLES),
        "original_language": rng.choice([None, "en", "en", "fr", "much too long"]),
        "genre_ids": rng.choice([None, [], [1, 1], [None, 2], [3, 1]]),
        "release_date": (
            date(2024, 9, 2)
            if movie_id % 2 == 0 and movie_id > 12
            else rng.choice(
                [
                    None,
                    date(1999, 12, 31),
                    date(2024, 8, 25),
                    date(2024, 8, 26),
                    date(2024, 9, 3),
                ]
            )
        ),
        "popularity": rng.choice([None, Decimal("1.5"), Decimal(movie_id % 1000)]),
        "vote_average": rng.choice(
            [
                None,
                Decimal("-0.5"),
                Decimal(0),
                Decimal("7.25"),
                Decimal(10),
                Decimal(11),
            ]
        ),
        "vote_count": rng.choice([None, -1, 0, 12]),
        "created_at": rng.choice(
            [None, datetime(2024, 7, 31, 23, 59, 59), datetime(2024, 8, 1), START_TIME]
        ),
        "updated_at": datetime(2030, 1, 1),
        **content,
    }


def _listing(rng: random.Random) -> dict:
    return {
        "id": rng.choice([None, 1, 2, *range(500, 512)]),
        "title": rng.choice([None, *TITLES]),
        "overview": _make_text(rng),
        "original_language": rng.choice(["en"] * 8 + ["much too long"]),
        "genre_ids": rng.choice([None, [4, None, 4]]),
        "release_date": rng.choice(
            ["2024-03-09"] * 4
            + ["2024-03-10", "2024-03-08", "2024-3-9", "2024-02-30", "", None]
        ),
        "popularity": rng.choice([None, 0.0000005, 1.25, 1e10, 3.0, 1e20]),
        "vote_average": rng.choice([None, 6.5]),
    }


def _make_pages(rng: random.Random) -> list[dict]:
    pages = []
    for run_id in range(16):
        for page_no in (1, 2, 2, 3, 5, 6):
            results = [rng.choice([None, *[_listing(rng)] * 9]) for _ in range(4)]
            status, results = rng.choice(
                [(200, results)] * 16
                + [(200, []), (200, None), (0, None), (500, results)]
            )
            pages.append(
                {
                    "page_id": len(pages),
                    "run_id": run_id,
                    "feed": "top_rated" if run_id % 3 == 0 else "now_playing",
                    "run_date": date(2024, 3, 9 + run_id % 2),
                    "page_no": page_no,
                    "fetched_at": START_TIME,
                    "http_status": status,
                    "results": results,
                }
            )
    return pages


def _make_detail_response(rng: random.Random, response_id: int) -> dict:
    detail_type = rng.choice(["credits", "keywords"])
    names = _make_names(rng)
    return {
        "response_id": response_id,
        "movie_id": rng.choice([1, *range(500, 510)]),
        "detail_type": detail_type,
        "fetched_at": START_TIME + timedelta(minutes=20 * rng.randint(0, 2)),
        "http_status": rng.choice([200, 200, 200, 404]),
        detail_type: names
        and [rng.choice([None, *[{"name": name}] * 6]) for name in names],
    }


def _make_landing_record(rng: random.Random, record_id: int) -> dict:
    listing = {
        **_listing(rng),
        rng.choice(["cast", "movie_cast"]): _make_names(rng),
        "keywords": rng.choice(["none", _make_names(rng)]),
    }
    body = json.dumps(listing, indent=rng.choice([None, 1]))
    file_index = rng.randint(0, 7)
    return {
        "record_id": record_id,
        "file_name": f"delivery-{file_index}.json",
        "feed": ["top_rated", "now_playing", "now_playing", "top_rated", "other"][
            file_index % 5
        ],
        "landed_at": START_TIME + timedelta(minutes=15 * (3 - file_index // 2)),
        "body": rng.choice(
            [body] * 20
            + [None, body[:-3], body + " x", "[]", body.replace("6.5", '"6.5"')]
        ),
    }


def _make_export(rng: random.Random, export_id: int) -> dict:
    def make_serialised_names() -> str | None:
        names = (_make_names(rng) or []) + rng.choice(
            [[], [1, True, ["nested"], {"name": "", "character": "İx Hero"}]]
        )
        valid_json = json.dumps(names)
        return rng.choice(
            [valid_json] * 4
            + [
                repr(names),
                f" {valid_json}\n",
                valid_json[:-1] + ",]",
                "[NaN]",
                '{"a":1,"a":2}',
                "null",
                "",
                None,
            ]
        )

    return {
        "export_id": export_id,
        "movie_id": export_id % 7,
        "overview": _make_text(rng),
        "movie_cast": make_serialised_names(),
        "keywords": make_serialised_names(),
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    candidate_ids = [None, 999, 2, 3, 5, 7, 128, *rng.sample(MOVIE_IDS, 3)]
    queries = [
        None,
        "st",
        "   ",
        " e ",
        "\u00a0STORM\t",
        "%",
        "0% _",
        "été à i\u0307zmir",
        "long winter of the ",
        "winter of the harbour ghosts!",
    ]
    return {
        "request_id": request_id,
        "received_at": START_TIME + timedelta(hours=request_id // 10),
        "endpoint": rng.choice(
            ["recommendations"] * 12
            + ["search"] * 6
            + [
                "batch",
                "movie",
                "popular",
                "random",
            ]
            * 2
            + ["clear_cache", "Movie"]
        ),
        "movie_id": rng.choice(candidate_ids),
        "movie_ids": rng.choice(
            [None, [], [2] * 20, [2] * 21, *[rng.choices(candidate_ids, k=4)] * 4]
        ),
        "top_k": rng.choice([None] * 6 + [0, 1, 3, 50, 50, 51, 100]),
        "min_similarity": rng.choice([None] * 6 + [-0.0, 0.3, 1.0, 1.5, NAN]),
        "exclude_same_year": rng.choice([None, False, True]),
        "query_text": rng.choice([*queries, *TITLES, *[_make_text(rng)] * 8]),
    }


def _make_rating(rng: random.Random, rating_id: int) -> dict:
    return {
        "rating_id": rating_id,
        "user_id": rng.choice([2**35] * 8 + list(range(16))),
        "movie_id": rng.choice([999, *MOVIE_IDS[:45], 2**40]),
        "rating": rng.choice(
            [None, NAN, 0.0, 0.5, 3.0, 6.5, 7.0, 7.0, 9.0, 10.0, 10.5]
        ),
        "rated_at": START_TIME + timedelta(minutes=10 * rng.randint(0, 8)),
    }


def _make_call(rng: random.Random, call_id: int) -> dict:
    in_burst = call_id % 2 == 0
    ts = START_TIME + timedelta(
        seconds=rng.randint(510, 700) if in_burst else rng.uniform(0, 90_000)
    )
    return {
        "call_id": call_id,
        "ts": ts,
        "logged_at": ts + timedelta(days=rng.choice([0, 0, 400])),
        "client_ip": (
            "192.0.2.1"
            if in_burst
            else rng.choice([None, "", "192.0.2.1", "192.0.2.2"])
        ),
        "endpoint": rng.choice(["recommendations", "search", "Search", "health"]),
        "status_code": rng.choice([200] * 6 + [0, 404, 500, 599, 600]),
        "response_time": rng.choice([0.0, 0.01, 0.25, 10.0, 11.0, rng.random()]),
        "result_count": rng.choice([None, 0, 10]),
        "error_type": rng.choice([None] * 6 + ["", "Timeout"]),
    }


def _make_log_line(rng: random.Random, line_id: int) -> dict:
    timestamps = ["2024-03-10 02:30:00,001", "2024-03-10 03:59:59,999"] * 6 + [
        "2024-02-30 00:00:00,000",
        "2024-03-10 24:00:00,000",
    ]
    messages = [
        "Request: GET /health",
        "Request: get /health",
        "Request: POST /a - b\n",
        "Response: 200 - Time: 0.003s - Path: /movie/12/34/x5/",
        "Response: 200 - Time: 10.500s - Path: /movie/7",
        "Response: 500 - Time: 0.250s - Path: /movie/٣",
        "Response: 200 - Time: 0.03s - Path: /health",
        "Error:  - Time: 1.000s",
        "Error: a - Time: 1.000s - Time: 2.000s",
        "Error: late - Time: 1.000s ",
        "",
    ]
    line = f"{rng.choice(timestamps)} - {rng.choice(['api', 'api', '-', 'a b'])} - INFO - {rng.choice(messages)}"
    return {
        "line_id": line_id,
        "instance_name": "a",
        "line_text": rng.choice([line] * 12 + [None, "", " " + line, line[:30]]),
    }


def _make_monitor_cycle(rng: random.Random, cycle_id: int) -> dict:
    def make_probes(make_fields) -> list | None:
        def make_probe() -> dict | None:
            outcome = {
                "status": rng.choice(["success"] * 8 + ["error", None]),
                "response_time_ms": rng.choice([None, 5.0, 8.5, 9.0, INFINITY]),
            }
            return rng.choice([None, *[outcome | make_fields()] * 15])

        return rng.choice([None, [], *[[make_probe() for _ in range(3)]] * 6])

    ts = START_TIME + timedelta(
        hours=rng.choice([0, 0.5, 1, 12, 24.5]), microseconds=rng.choice([0, 0, 1])
    )
    health_check = {
        "status": rng.choice(["healthy"] * 4 + ["error", None]),
        "response_time_ms": rng.choice([None, 3.0, 1000.0, 1000.5, INFINITY]),
    }
    return {
        "cycle_id": cycle_id,
        "instance_name": rng.choice(["a", "a", "b|c"]),
        "checked_at": rng.choice(
            [ts.isoformat()] * 15
            + [
                "2024-02-30T00:00:00",
                str(ts),
                "2024-03-10T02:00:00.5",
                "2024-03-10T02:00:00Z",
            ]
        ),
        "health_check": rng.choice([None, *[health_check] * 8]),
        "rec_probes": make_probes(
            lambda: {
                "movie_id": rng.choice([None, 1, 2]),
                "num_recommendations": rng.choice([None, 2, 3, 4]),
                "avg_similarity": rng.choice([None, 0.04, 0.05, 0.06]),
            }
        ),
        "search_probes": make_probes(
            lambda: {
                "query_text": rng.choice([None, "", "storm"]),
                "num_results": rng.choice([None, 2]),
            }
        ),
    }


def _make_metric_samples(rng: random.Random) -> list[dict]:
    series = [
        ("model_loaded", "", ""),
        ("cache_size", "", ""),
        ("cache_hits_total", "", ""),
        ("cache_misses_total", "", ""),
    ]
    series += [("http_requests_total", status, "") for status in ("2xx", "5xx")]
    series += [
        ("http_request_duration_seconds_bucket", "", bound)
        for bound in ("0.5", "1", "1.0", "5", "+Inf", "NaN", "")
    ]
    samples = [
        ("silent", "cache_size", "", "", "", START_TIME, None),
        ("a", "open_bucket", "", "", "+Inf", START_TIME, 1.0),
    ]
    for instance in "ab":
        for metric, status, bound in series:
            value = 0.0
            for minute in sorted(rng.sample([*range(0, 24), 70, 71, 300], 16)):
                value = rng.choice([0.0, value, value + 1, value + 20, value + 20])
                sample_value = rng.choice([value] * 10 + [None, NAN, INFINITY])
                samples.append(
                    (
                        instance,
                        metric,
                        "/x",
                        status,
                        bound,
                        START_TIME + timedelta(minutes=minute),
                        sample_value,
                    )
                )
    columns = (
        "instance_name",
        "metric",
        "handler_path",
        "status_label",
        "le",
        "scraped_at",
        "sample_value",
    )
    return [dict(zip(columns, sample)) for sample in samples]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables to the folder."""
    rng = random.Random(seed)

    def add_duplicates(records: list[dict]) -> list[dict]:
        all_records = records + rng.choices(records, k=len(records) // 4)
        return rng.sample(all_records, len(all_records))

    return write_tables(
        folder,
        lexicon=_make_lexicon(),
        movies=[
            _make_movie(rng, movie_id)
            for movie_id in rng.sample(MOVIE_IDS, len(MOVIE_IDS))
        ],
        listing_pages=_make_pages(rng),
        movie_details=[_make_detail_response(rng, i) for i in range(50)],
        landed_movies=[_make_landing_record(rng, i) for i in range(200)],
        movie_exports=[_make_export(rng, i) for i in range(100)],
        api_requests=add_duplicates([_make_request(rng, i) for i in range(600)]),
        ratings=add_duplicates([_make_rating(rng, i) for i in range(500)]),
        request_log=add_duplicates([_make_call(rng, i) for i in range(800)]),
        server_log=[_make_log_line(rng, i) for i in range(300)],
        monitor_cycles=add_duplicates(
            [_make_monitor_cycle(rng, i) for i in range(120)]
        ),
        metric_samples=add_duplicates(_make_metric_samples(rng)),
    )
