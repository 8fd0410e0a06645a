"""Command-line interface: ``python -m marquee <job> ...``. Job arguments are derived from function signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.features.exports import run_light_features
from marquee.plans.features.preprocessing import run_preprocessing
from marquee.plans.feedback.co_likes import run_co_likes
from marquee.plans.feedback.collaborative import run_factor_training
from marquee.plans.feedback.comparison import run_comparison
from marquee.plans.feedback.evaluation import run_promotion, run_retrain_check
from marquee.plans.feedback.personal import run_personal_lists
from marquee.plans.feedback.ratings import run_ratings_update
from marquee.plans.ingest.harvest import run_recent_harvest, run_top_rated_harvest
from marquee.plans.ingest.loading import run_append, run_upsert
from marquee.plans.model.refresh import (
    EmptyCatalogue,
    artifact_status,
    run_bootstrap,
    run_refresh,
)
from marquee.plans.model.training import read_training_report, run_training
from marquee.plans.model.updating import run_model_update
from marquee.plans.monitoring.history import record_cycles, run_report
from marquee.plans.profiling.quality import check_expectations
from marquee.plans.serving.answering import run_serving
from marquee.plans.serving.browsing import CATALOGUE_PAGE_SIZE, get_page_by_rating
from marquee.plans.serving.search_index import run_indexing
from marquee.plans.serving.service import run_all_endpoints
from marquee.plans.traffic.calls import run_load_report
from marquee.queries import QUERIES
from marquee.session import create_session
from marquee.sources.catalogue import import_catalogue, read_catalogue
from marquee.sources.locks import AlreadyRunning
from marquee.sources.schemas import SchemaError
from marquee.sources.tables import ConcurrentWriteError
from marquee.streaming import catalogue as catalogue_streams
from marquee.streaming import monitoring, rate_limiter, serving, traffic
from marquee.streaming.runner import StreamOptions, RunningStream

_MAX_DISPLAY_ROWS = 50
_ARGUMENT_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}
# Errors with self-explanatory messages, reported without a traceback.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    SchemaError,
    AlreadyRunning,
    ConcurrentWriteError,
    EmptyCatalogue,
)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of input tables; show the result or write it to a new Parquet directory."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query '{name}'. Choose from: {', '.join(QUERIES)}"
        )
    result = QUERIES[name](spark, data_dir)
    return result.write.parquet(output) if output else result


def run_import(spark: SparkSession, source: str, catalogue: str) -> None:
    """Import movies from Parquet or a JDBC URL into a catalogue table."""
    import_catalogue(read_catalogue(spark, source), catalogue)


def run_validation(spark: SparkSession, catalogue: str) -> DataFrame:
    """Count the movies that violate each data quality expectation."""
    return check_expectations(read_catalogue(spark, catalogue))


def get_catalogue_page(
    spark: SparkSession,
    catalogue: str,
    limit: int = CATALOGUE_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the catalogue, sorted by rating in descending order."""
    return get_page_by_rating(read_catalogue(spark, catalogue), limit, offset)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "import": run_import,
    "harvest-top-rated": run_top_rated_harvest,
    "harvest-recent": run_recent_harvest,
    "upsert": run_upsert,
    "append": run_append,
    "validate": run_validation,
    "page": get_catalogue_page,
    "preprocess": run_preprocessing,
    "light-features": run_light_features,
    "train": run_training,
    "update-model": run_model_update,
    "index": run_indexing,
    "model-report": read_training_report,
    "bootstrap": run_bootstrap,
    "refresh": run_refresh,
    "status": artifact_status,
    "serve": run_serving,
    "serve-all": run_all_endpoints,
    "update-ratings": run_ratings_update,
    "train-factors": run_factor_training,
    "personal-lists": run_personal_lists,
    "co-liked": run_co_likes,
    "compare": run_comparison,
    "promote": run_promotion,
    "retrain-check": run_retrain_check,
    "record-cycles": record_cycles,
    "daily-report": run_report,
    "load-report": run_load_report,
    "stream-append": catalogue_streams.start_append,
    "stream-upsert": catalogue_streams.start_upsert,
    "stream-recommendations": serving.start_recommendations,
    "stream-counters": traffic.start_service_counters,
    "stream-rates": traffic.start_request_rates,
    "stream-routes": traffic.start_route_trends,
    "stream-rate-limit": rate_limiter.start_rate_limiter,
    "stream-alerts": monitoring.start_cycle_alerts,
    "stream-uptime": monitoring.start_rolling_uptime,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marquee", description="Run one of the library's jobs."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default whatever Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = _ARGUMENT_TYPES.get(parameter.annotation.removesuffix(" | None"))
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "pace":
        parser.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, such as '1 minute'",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
        parser.add_argument(
            "--max-lateness",
            help="drop state and rows older than this, such as '3 days'",
        )
        parser.add_argument(
            "--horizon",
            default=StreamOptions.horizon,
            help="how far back the state reaches",
        )
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.default is False:
        parser.add_argument(option, action="store_true")
    elif arg_type:
        parser.add_argument(option, type=arg_type, default=parameter.default)


def run(spark: SparkSession, job: str, **arguments) -> None:
    """Run a job with the parsed arguments and print its result."""
    if "interval" in arguments:
        arguments["pace"] = StreamOptions(
            *(arguments.pop(field.name) for field in fields(StreamOptions))
        )
    result = JOBS[job](spark, **arguments)
    if isinstance(result, RunningStream):
        print(f"{result.wait()} rows were dropped as too late")
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    try:
        run(create_session(arguments.pop("master")), **arguments)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"marquee: {error}") from error
