"""Batch serving job that processes one endpoint's requests using a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.staging import keep
from marquee.plans.model.content_model import ContentModel
from marquee.plans.serving import browsing
from marquee.plans.serving.lookup_index import LookupIndex
from marquee.plans.serving.recommendations import Recommender
from marquee.plans.serving.requests import get_invalid_requests, get_valid_requests
from marquee.plans.serving.search import search, search_content, search_titles
from marquee.plans.serving.search_index import SearchIndex
from marquee.session import run_concurrently
from marquee.sources.datasets import read_input
from marquee.sources.tables import Table

EndpointHandler = Callable[[DataFrame, ContentModel], DataFrame]


def _lookup_movies(movie_ids: DataFrame, model: ContentModel) -> DataFrame:
    """Return the cards for ``movie_ids``. The result may also include other movies."""
    movies = model.movies_with_cards()
    index = LookupIndex.of(model)
    return index.movies_of(movie_ids) if index else movies


def _get_top_rated_movies(model: ContentModel) -> DataFrame:
    """Return the cards for all 'popular' list candidates. The result may also include other movies."""
    movies = model.movies_with_cards()
    index = LookupIndex.of(model)
    return index.best_rated_movies() if index else movies


def _build_random_lists(requests: DataFrame, model: ContentModel) -> DataFrame:
    index = LookupIndex.of(model)
    return (
        index.random_lists(requests)
        if index
        else browsing.random_lists(requests, model.movies)
    )


SEARCH_HANDLERS: dict[str, EndpointHandler] = {
    "hybrid": search,
    "title": lambda requests, model: search_titles(
        requests, model.movies, SearchIndex.of(model)
    ),
    "content": search_content,
}
ENDPOINT_HANDLERS: dict[str, EndpointHandler] = {
    "recommendations": lambda requests, model: Recommender(model).recommend(requests),
    "batch": lambda requests, model: Recommender(model).recommend_batches(requests),
    "search": search,
    "movie": lambda requests, model: browsing.get_movie_cards(
        requests, _lookup_movies(requests.select("movie_id"), model)
    ),
    "popular": lambda requests, model: browsing.build_popular_lists(
        requests, _get_top_rated_movies(model)
    ),
    "random": _build_random_lists,
}


def get_handler(endpoint: str, search_type: str = "hybrid") -> EndpointHandler:
    """Return the handler that serves an endpoint's valid requests from a model."""
    if endpoint not in ENDPOINT_HANDLERS:
        raise ValueError(
            f"Cannot answer '{endpoint}' requests; the endpoints are {', '.join(ENDPOINT_HANDLERS)}"
        )
    if search_type not in SEARCH_HANDLERS:
        raise ValueError(
            f"There is no '{search_type}' search; the types are {', '.join(SEARCH_HANDLERS)}"
        )
    return (
        SEARCH_HANDLERS[search_type]
        if endpoint == "search"
        else ENDPOINT_HANDLERS[endpoint]
    )


def run_serving(
    spark: SparkSession,
    endpoint: str,
    model_folder: str,
    requests: str,
    output: str,
    full_cards: bool = False,
    search_type: str = "hybrid",
) -> DataFrame:
    """Serve one endpoint's requests from a saved model and return the responses.

    Responses are written to the ``answers`` table under ``output``, and rejected requests to ``invalid`` with their
    reason. With ``full_cards``, each returned movie is enriched with its release date, rating and genres.
    ``search_type`` is 'hybrid', 'title' or 'content'.
    """
    handler = get_handler(endpoint, search_type)
    model = ContentModel.load(spark, model_folder)
    requests_df = read_input(spark, requests, "api_requests")
    responses_table = Table(spark, f"{output}/answers")
    invalid_table = Table(spark, f"{output}/invalid")

    def write_responses() -> None:
        responses = handler(get_valid_requests(requests_df, endpoint), model)
        if full_cards:
            join_key = "rec_id" if "rec_id" in responses.columns else "movie_id"
            responses = keep(responses) if LookupIndex.of(model) else responses
            responses = browsing.with_cards(
                responses, _lookup_movies(responses.select(join_key), model), join_key
            )
        responses_table.replace(responses)

    run_concurrently(
        spark,
        write_responses,
        lambda: invalid_table.replace(get_invalid_requests(requests_df, endpoint)),
    )
    return responses_table.read()
