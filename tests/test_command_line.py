"""End-to-end tests that run every CLI job as a pipeline against a shared warehouse."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pytest

from marquee import cli
from marquee.plans.serving.service import run_all_endpoints
from marquee.session import run_concurrently
from marquee.sources.datasets import table_path
from marquee.sources.schemas import TABLE_SCHEMAS
from marquee.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    read_records,
    rows,
    run_command,
    run_reference_sql,
    write_table,
)

MOVIE_CARD_ENDPOINTS = ("recommendations", "search", "batch", "popular", "random")
# Steps run sequentially. Within a step, the chains of semicolon-separated commands run concurrently.
STEPS = (
    (
        "import {movies} @/catalogue; validate @/catalogue; page @/catalogue",
        "preprocess {movies} {lexicon} @/processed --file-format csv; train @/processed {lexicon} @/model",
        "update-ratings {ratings} {movies} @/ratings; train-factors @/ratings @/factors",
        "bootstrap {listing_pages} {movie_details} {lexicon} @/new",
        "harvest-top-rated {listing_pages} {movie_details} @/raw; upsert @/raw @/loaded; stream-upsert @/raw @/live",
        "harvest-recent {listing_pages} {movie_details} @/landing --since 2000-01-01",
        "record-cycles {monitor_cycles} @/history; daily-report @/history @/report",
    ),
    (
        *(
            f"serve {endpoint} @/model {{api_requests}} @/{endpoint} --full-cards"
            for endpoint in MOVIE_CARD_ENDPOINTS
        ),
        "serve search @/model {api_requests} @/titles --search-type title",
        "train @/processed {lexicon} @/rough --catalogue @/catalogue --neighbour-depth 5 --search-index",
        "train @/processed {lexicon} @/descended --neighbour-recall 0.9",
        "train @/processed {lexicon} @/kept --clustered-shards; index @/kept; import {movies} @/growing; "
        "update-model @/kept @/growing {landed_movies}; serve search @/kept {api_requests} @/found",
        "co-liked @/ratings @/co-liked; compare @/ratings @/model @/comparison",
        "append @/landing @/loaded; stream-append @/landing @/live",
        "refresh {listing_pages} {movie_details} {lexicon} @/new --since 2000-01-01",
    ),
    (
        "model-report @/model; status @/processed @/model; retrain-check @/catalogue @/landing @/history",
        "promote @/model @/rough @/ratings",
        "personal-lists @/ratings @/factors @/model @/lists",
        "serve-all @/model @/missing {api_requests} @/all; stream-recommendations @/model {api_requests} @/answers",
        "light-features {movie_exports} {lexicon} @/light; load-report {request_log} @/load; query top_actors {data}",
        "stream-counters {request_log} @/counters; stream-rates {request_log} @/rates --max-lateness 1\tday",
        "stream-routes {server_log} @/routes; stream-rate-limit {request_log} @/limits --limit 5",
        "stream-alerts {monitor_cycles} @/alerts; stream-uptime {monitor_cycles} @/uptime",
    ),
)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("warehouse")
    input_paths = {name: table_path(awkward_dir, name) for name in TABLE_SCHEMAS}

    def run_chain(chain: str) -> None:
        for command in chain.split("; "):
            argv = (
                arg.replace("@", str(folder)).format(data=awkward_dir, **input_paths)
                for arg in command.split(" ")
            )
            run_command(spark, *argv)

    for chains in STEPS:
        run_concurrently(spark, *(partial(run_chain, chain) for chain in chains))
    return folder


def read_responses(spark, output_dir: Path):
    return Table(spark, str(output_dir / "answers")).read()


def test_steps_cover_every_cli_job():
    commands = (
        command for chains in STEPS for chain in chains for command in chain.split("; ")
    )
    assert {command.split()[0] for command in commands} == set(cli.JOBS)


@pytest.mark.parametrize(
    ("output", "definition"),
    [
        ("popular", "serve_popular_movies"),
        ("titles", "title_search"),
    ],
)
def test_preprocess_train_and_serve_match_reference_sql(
    spark, awkward_dir, warehouse, output, definition
):
    assert_rows_equal(
        read_responses(spark, warehouse / output),
        run_reference_sql(awkward_dir, definition),
    )


@pytest.mark.parametrize("endpoint", MOVIE_CARD_ENDPOINTS)
def test_every_ranked_movie_includes_card_metadata(
    spark, awkward_dir, warehouse, endpoint
):
    expected_cards = {
        (
            movie["id"],
            movie["title"],
            str(movie["release_date"] or ""),
            float(movie["vote_average"] or 0),
            ", ".join(
                str(genre) for genre in movie["genre_ids"] or [] if genre is not None
            ),
        )
        for movie in read_records(awkward_dir, "movies")
    }
    ranked_df = read_responses(spark, warehouse / endpoint).where("rank > 0")
    id_column = "rec_id" if "rec_id" in ranked_df.columns else "movie_id"
    assert (
        set()
        < set(
            rows(
                ranked_df, id_column, "title", "release_date", "vote_average", "genres"
            )
        )
        <= expected_cards
    )


def test_retraining_rebuilds_search_index_for_new_version(
    spark, awkward_dir, warehouse
):
    run_command(
        spark,
        "train",
        warehouse / "processed",
        table_path(awkward_dir, "lexicon"),
        warehouse / "rough",
    )
    versions = sorted(warehouse.glob("rough/*-replace"))
    assert len(versions) > 1 and all(
        (version / "search_index").exists() for version in versions
    )
    assert not list(warehouse.glob("model/*/search_index"))


def test_compare_writes_lists_parameters_and_metrics_per_recommender(warehouse):
    (version_dir,) = warehouse.glob("comparison/*-replace")
    report = json.loads((version_dir / "report.json").read_text())
    for name in ("most_liked", "content", "co_liked", "collaborative"):
        assert (
            report[name]["parameters"]
            and 0 <= report[name]["measures"]["ndcg_at_5"] <= 1
        )
        assert list(version_dir.glob(f"lists/{name}/*.parquet"))


def test_batch_and_streaming_loads_match(spark, warehouse):
    batch_rows, stream_rows = (
        rows(Table(spark, str(warehouse / name), key=["id"]).read())
        for name in ("loaded", "live")
    )
    assert batch_rows and batch_rows == stream_rows


def test_bootstrap_writes_json_arrays_and_text_reports(warehouse):
    (raw_file,) = warehouse.glob("new/raw/*/*.json")
    assert {"id", "title", "cast", "keywords"} <= json.loads(raw_file.read_text())[
        0
    ].keys()
    coverage_report = min(warehouse.glob("new/processed/*/report.txt")).read_text()
    training_report = min(warehouse.glob("new/model/*/report/report.txt")).read_text()
    assert (
        "\nTags in %: " in coverage_report and "\nPreviews:\n  1: " in coverage_report
    )
    assert all(
        part in training_report
        for part in (
            "\nSamples:\n",
            "\n  Max terms: 10000\n",
            "\nArtifact bytes:\n  Movies: ",
        )
    )


def test_movie_cards_are_built_from_readable_raw_files_only(
    spark, warehouse, tmp_path, caplog
):
    (movie_id,), *_ = rows(read_responses(spark, warehouse / "popular"), "movie_id")
    (tmp_path / "raw").mkdir()
    for feed, vote_average in (("now_playing", 7), ("top_rated", 3)):
        (tmp_path / f"raw/{feed}.json").write_text(
            json.dumps([{"id": movie_id, "title": "", "vote_average": vote_average}])
        )
    # Synthetic corrupt file: it has a .gz extension but is not gzip-compressed.
    (tmp_path / "raw/broken.json.gz").write_text("no gzip")
    requests_path = write_table(
        tmp_path / "in",
        "api_requests",
        [{"request_id": 1, "endpoint": "movie", "movie_id": movie_id}],
    )
    responses_df = run_all_endpoints(
        spark,
        str(warehouse / "model"),
        str(tmp_path / "raw"),
        requests_path,
        str(tmp_path / "out"),
    )
    assert rows(responses_df, "movie_id", "vote_average") == [(movie_id, 7.0)]
    assert "broken.json.gz cannot be read" in caplog.text
    assert set(rows(read_responses(spark, warehouse / "all"), "vote_average")) == {
        (0.0,),
        (None,),
    }
