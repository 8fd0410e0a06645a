"""Serve recommendations from a saved model's precomputed neighbour lists, with one key lookup per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import let, make_nested_literal, coalesce_to_empty
from marquee.functions.numbers import round_for_comparison, coalesce_to_zero
from marquee.operators.joins import prefilter_by_keys, skew_safe_join
from marquee.operators.staging import keep
from marquee.plans.model.content_model import ContentModel, ModelNotFoundError
from marquee.plans.serving.lookup_index import LookupIndex


class Recommender:
    """Serves validated requests. Create one per model so that a stream incurs the setup cost only once.

    If the model has a saved ``LookupIndex``, only the index is read. Otherwise the model is scanned on every call.
    """

    def __init__(self, model: ContentModel):
        if model.stored_lists is None:
            raise ModelNotFoundError(
                "This model has no saved neighbours, so it can only serve searches."
            )
        self._model = model
        self._index = LookupIndex.of(model)
        self._answer = _answer(
            make_nested_literal(
                (self._index or model).fillers(), "array<struct<id bigint, year int>>"
            )
        )

    def with_answers(self, requests: DataFrame) -> DataFrame:
        """Add ``answer``, an array of recommended (``id``, ``score``) structs that is empty for an unknown movie."""
        if (
            not self._model.has_cards
            and not requests.where("exclude_same_year").isEmpty()
        ):
            raise ModelNotFoundError(
                "This model has no release dates, so it cannot exclude a year."
            )
        movie_ids = requests.select(F.col("movie_id").alias("id"))
        neighbours = (
            self._index.lists_of(movie_ids)
            if self._index
            else prefilter_by_keys(self._model.stored_lists, movie_ids, "id")
        )
        joined = skew_safe_join(
            requests,
            neighbours.withColumnRenamed("id", "movie_id"),
            ["movie_id"],
            "left",
        )
        return joined.select(*requests.columns, self._answer.alias("answer"))

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Return one row per recommended movie, or a single 'not_found' row with rank 0 for a request with none."""
        ranked = _explode_recommendations(self.with_answers(requests), "request_id")
        movies = self._model.movies
        if self._index:
            ranked = keep(ranked)
            movies = self._index.movies_of(ranked.select("rec_id"))
        with_titles = skew_safe_join(
            ranked,
            movies.select(F.col("movie_id").alias("rec_id"), "title"),
            ["rec_id"],
            "left",
        )
        status = F.when(F.col("rank") > 0, "ok").otherwise("not_found")
        return with_titles.select(
            "request_id",
            "rank",
            status.alias("status"),
            "rec_id",
            "title",
            "similarity",
        )

    def recommend_batches(self, requests: DataFrame) -> DataFrame:
        """Return recommendations, or a rank 0 row, per distinct movie in each batch. Ignores ``exclude_same_year``."""
        exploded = requests.withColumn(
            "movie_id", F.explode(F.array_distinct("movie_ids"))
        )
        responses = self.with_answers(
            exploded.withColumn("exclude_same_year", F.lit(False))
        )
        return _explode_recommendations(responses, "request_id", "movie_id")


def _explode_recommendations(responses: DataFrame, *keys: str) -> DataFrame:
    return responses.select(*keys, F.posexplode_outer("answer")).select(
        *keys,
        coalesce_to_zero(F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("rec_id"),
        F.col("col.score").alias("similarity"),
    )


def _answer(fallback_movies: Column) -> Column:
    """Build a request's recommendation array from the precomputed ``matches`` of its movie."""
    min_similarity = F.col("min_similarity")
    top_k = F.col("top_k")
    exclude_same_year = F.col("exclude_same_year")

    def filter_or_pad(matches: Column) -> Column:
        def is_eligible_fallback(movie: Column) -> Column:
            is_excluded = F.coalesce(
                exclude_same_year & (movie["year"] == F.col("release_year")),
                F.lit(False),
            )
            return (
                (movie["id"] != F.col("movie_id"))
                & ~F.array_contains(matches["id"], movie["id"])
                & ~is_excluded
            )

        def to_match(movie: Column) -> Column:
            return F.struct(
                movie["id"].alias("id"),
                F.lit(0.0).alias("score"),
                F.lit(False).alias("is_peer"),
            )

        padded = F.concat(
            matches,
            F.transform(F.filter(fallback_movies, is_eligible_fallback), to_match),
        )
        return (
            F.when(
                min_similarity > 0,
                F.filter(
                    matches,
                    lambda match: round_for_comparison(match["score"])
                    >= min_similarity,
                ),
            )
            .when(F.array_size(matches) < top_k, F.slice(padded, 1, top_k))
            .otherwise(matches)
        )

    candidates = F.when(
        exclude_same_year, F.filter("matches", lambda match: ~match["is_peer"])
    ).otherwise(F.col("matches"))
    return coalesce_to_empty(let(F.slice(candidates, 1, top_k), filter_or_pad))
