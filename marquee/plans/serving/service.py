"""Serve requests for all endpoints in one job, with movie metadata refreshed from the raw files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_to_zero
from marquee.operators.staging import keep, spread
from marquee.plans.ingest.harvest import TOP_RATED
from marquee.plans.ingest.loading import with_own_feed
from marquee.plans.ingest.records import accepted, parse_records, rejected
from marquee.plans.model.content_model import ContentModel
from marquee.plans.serving import browsing
from marquee.plans.serving.answering import ENDPOINT_HANDLERS, get_handler
from marquee.plans.serving.requests import deduplicate_and_validate
from marquee.session import run_concurrently
from marquee.sources.datasets import read_input
from marquee.sources.landing import Landing
from marquee.sources.tables import Table

logger = logging.getLogger(__name__)


def run_all_endpoints(
    spark: SparkSession,
    model_folder: str,
    raw_files: str,
    requests: str,
    output: str,
    search_type: str = "hybrid",
) -> DataFrame:
    """Serve all requests from a saved model, with votes, dates and genres from raw files, and return the responses.

    ``raw_files`` is a table of landed records or a folder of JSON files; files with 'now_playing' in their path are
    applied last. The location may be missing, and unreadable files are logged and skipped. The tables ``answers``,
    ``invalid`` (requests) and ``rejected`` (raw records) are written under ``output``. Every request has at least one
    response row; rank 0 marks an empty result.
    """
    handlers = {
        endpoint: get_handler(endpoint, search_type) for endpoint in ENDPOINT_HANDLERS
    }
    saved_model = ContentModel.load(spark, model_folder)
    landing = Landing(spark, raw_files, TOP_RATED)
    validated, parsed = run_concurrently(
        spark,
        lambda: keep(
            deduplicate_and_validate(read_input(spark, requests, "api_requests"))
        ),
        lambda: reduce(
            DataFrame.union,
            [*_parse_readable_files(landing, landing.files())]
            or _parse_readable_files(landing, []),
        ),
    )
    valid_requests = validated.where("is_valid")
    exclude_year_ids = valid_requests.where(
        "endpoint = 'recommendations' AND exclude_same_year"
    ).selectExpr("movie_id AS id")
    model = saved_model.with_cards(
        keep(browsing.with_latest_record(saved_model.movies, accepted(parsed))),
        exclude_year_ids,
    )

    def run_endpoint(endpoint: str) -> DataFrame:
        return _to_list_rows(
            handlers[endpoint](
                valid_requests.where(F.col("endpoint") == endpoint), model
            ),
            endpoint,
        )

    results = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(run_endpoint, endpoint) for endpoint in ENDPOINT_HANDLERS)
        ),
    )
    outputs = {
        "answers": _answers(validated, results, model.movies),
        "invalid": validated.where("NOT is_valid"),
        "rejected": rejected(parsed),
    }
    run_concurrently(
        spark,
        *(
            partial(Table(spark, f"{output}/{name}").replace, df)
            for name, df in outputs.items()
        ),
    )
    return Table(spark, f"{output}/answers", outputs["answers"].schema).read()


def _parse_readable_files(
    landing: Landing, files: Sequence[tuple[str, str]]
) -> Iterator[DataFrame]:
    """Yield the files' parsed records. On a read failure, bisect the list to isolate and skip the unreadable files."""
    try:
        yield keep(parse_records(spread(with_own_feed(landing, files))))
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(files) == 1:
            logger.warning(
                "The raw file %s cannot be read and is left out", files[0][0]
            )
        else:
            yield from _parse_readable_files(landing, files[: len(files) // 2])
            yield from _parse_readable_files(landing, files[len(files) // 2 :])


def _to_list_rows(responses: DataFrame, endpoint: str) -> DataFrame:
    """Project responses to request_id, ``batch_id`` (the source movie in a batch), rank, movie_id and similarity."""
    if endpoint == "movie":
        responses = responses.where("status = 'ok'").withColumn("rank", F.lit(1))
    columns = responses.columns
    return responses.selectExpr(
        "request_id",
        f"{'movie_id' if endpoint == 'batch' else 'bigint(NULL)'} AS batch_id",
        "rank",
        f"{'rec_id' if 'rec_id' in columns else 'movie_id'} AS movie_id",
        f"{next((name for name in ('similarity', 'score') if name in columns), 'double(NULL)')} AS similarity",
    )


def _answers(validated: DataFrame, results: DataFrame, movies: DataFrame) -> DataFrame:
    endpoint = F.col("endpoint")
    is_valid = F.col("is_valid")
    rank = coalesce_to_zero("rank")
    requests = validated.select(
        "request_id", endpoint, is_valid, F.col("movie_id").alias("asked_id")
    )
    source_id = F.when(
        is_valid & (endpoint == "recommendations"), F.col("asked_id")
    ).otherwise(coalesce_to_zero("batch_id"))
    is_missing = (rank == 0) & endpoint.isin("recommendations", "movie")
    status = F.when(~is_valid, "invalid").when(is_missing, "not_found").otherwise("ok")
    return requests.join(
        browsing.with_cards(results, movies, "movie_id"), "request_id", "left"
    ).select(
        "request_id",
        source_id.alias("source_id"),
        rank.alias("rank"),
        endpoint,
        status.alias("status"),
        "movie_id",
        "title",
        *browsing.display_columns(),
        "similarity",
    )
