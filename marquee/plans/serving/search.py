"""Title, content and hybrid search. Each distinct query is evaluated only once.

Searches use the model's saved ``SearchIndex`` if it has one and fall back to a full scan otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import take_first
from marquee.functions.numbers import (
    round_for_comparison,
    coalesce_to_zero,
    integer_divide,
)
from marquee.functions.text import strip
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import collect_top_n, top_n_per_group
from marquee.operators.similarity import nearest
from marquee.operators.staging import keep
from marquee.operators.substrings import contains_join
from marquee.operators.vectors import Vectors
from marquee.plans.model.content_model import ContentModel
from marquee.plans.serving.requests import MAX_TOP_K
from marquee.plans.serving.search_index import SearchIndex
from marquee.session import run_concurrently

# Scores for exact, prefix and substring title matches.
EXACT_SCORE = 1.0
PREFIX_SCORE = 0.9
SUBSTRING_SCORE = 0.7


def _find_title_hits(
    queries: DataFrame, movies: DataFrame, index: SearchIndex | None
) -> DataFrame:
    """Return ``query``, ``id``, ``length`` and ``score`` for the candidate titles that contain a query."""
    if index:
        hits = index.titles_containing(queries)
    else:
        titles = movies.select("movie_id", F.lower("title"), F.length("title")).toDF(
            "id", "lowered", "length"
        )
        # Among movies that share a title, only the first MAX_TOP_K can appear in a result.
        candidates = top_n_per_group(
            titles, ["lowered"], ["length", "id"], MAX_TOP_K
        ).drop("rank")
        match_flags = {
            "starts": F.startswith("lowered", "query"),
            "equals": F.col("lowered") == F.col("query"),
        }
        hits = contains_join(queries, "query", candidates, "lowered").withColumns(
            match_flags
        )
    score = (
        F.when(F.col("equals"), EXACT_SCORE)
        .when(F.col("starts"), PREFIX_SCORE)
        .otherwise(SUBSTRING_SCORE)
    )
    return hits.select("query", "id", "length", score.alias("score"))


def _rank_title_matches(
    queries: DataFrame, movies: DataFrame, index: SearchIndex | None
) -> DataFrame:
    """Collect ``title_matches`` for each ``query`` with a hit, ordered by descending score, title length and id."""
    hits = _find_title_hits(queries, movies, index)
    order_by = [F.desc("score"), "length", "id"]
    return collect_top_n(
        hits, ["query"], order_by, MAX_TOP_K, F.struct("id", "score"), "title_matches"
    )


def _vectorise_queries(
    queries: DataFrame, model: ContentModel, clean_queries: bool = False
) -> Vectors:
    texts = queries.select("query").distinct().withColumn("text", F.col("query"))
    if clean_queries:
        texts = model.lexicon.clean(texts, "query", "text", "words").withColumn(
            "text", F.concat_ws(" ", "words")
        )
    return model.vectorise(texts, "query", "text")


def _find_content_matches(
    queries: DataFrame,
    model: ContentModel,
    index: SearchIndex | None,
    clean_queries: bool,
) -> DataFrame:
    """Return the nearest movies to each ``query`` as ``content_matches``."""
    vectors = _vectorise_queries(queries, model, clean_queries)
    neighbours = (
        index.terms.nearest(vectors, MAX_TOP_K)
        if index
        else nearest(vectors, model.vectors, MAX_TOP_K)
    )
    return neighbours.select(
        F.col("id").alias("query"), F.col("matches").alias("content_matches")
    )


def _normalised_query() -> Column:
    return strip(F.lower("query_text")).alias("query")


def _asked(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "top_k", _normalised_query())


def _tag_with_source(matches: Column, source: str) -> Column:
    def to_hit(match: Column) -> Column:
        return F.struct(
            match["id"].alias("movie_id"),
            F.lit(source).alias("matched_by"),
            match["score"].alias("score"),
        )

    return F.transform(matches, to_hit)


def _explode_hits(
    results: DataFrame, hits: Column, movies: DataFrame, index: SearchIndex | None
) -> DataFrame:
    """Explode the source-tagged hits into one row each, adding the rank and movie title."""
    exploded = results.select("request_id", F.posexplode(hits))
    ranked = exploded.select("request_id", (F.col("pos") + 1).alias("rank"), "col.*")
    if index:
        ranked = keep(ranked)
        movies = index.titles_of(ranked.select("movie_id"))
    with_titles = skew_safe_join(
        ranked, movies.select("movie_id", "title"), ["movie_id"]
    )
    return with_titles.select(
        "request_id", "rank", "movie_id", "title", "matched_by", "score"
    )


def search_titles(
    requests: DataFrame, movies: DataFrame, index: SearchIndex | None = None
) -> DataFrame:
    """Find exact, prefix and substring title matches, ignoring case and whitespace around the query."""
    queries = _asked(requests)
    titles = movies if index else keep(movies.select("movie_id", "title"))
    results = skew_safe_join(
        queries, _rank_title_matches(queries, titles, index), ["query"]
    )
    hits = _tag_with_source(take_first(F.col("title_matches"), F.col("top_k")), "title")
    return _explode_hits(results, hits, titles, index).drop("matched_by")


def search_content(
    requests: DataFrame, model: ContentModel, clean_queries: bool = False
) -> DataFrame:
    """Find the movies whose tags are most similar to each query.

    By default a query is vectorised without text cleaning. With ``clean_queries`` it is first preprocessed like a
    movie overview, so that a plural matches its lemma in the tags.
    """
    queries = _asked(requests)
    index = SearchIndex.of(model)
    results = skew_safe_join(
        queries, _find_content_matches(queries, model, index, clean_queries), ["query"]
    )
    hits = _tag_with_source(
        take_first(F.col("content_matches"), F.col("top_k")), "content"
    )
    return (
        _explode_hits(results, hits, model.movies, index)
        .drop("matched_by")
        .withColumnRenamed("score", "similarity")
    )


def search(
    requests: DataFrame, model: ContentModel, clean_queries: bool = False
) -> DataFrame:
    """Run a hybrid search: up to ``top_k // 2`` title hits, then up to ``top_k // 2`` content hits, minus duplicates.

    If there are no title hits, or ``top_k`` is 1, all results come from content search.
    """
    queries = keep(_asked(requests))
    index = SearchIndex.of(model)
    title_matches, content_matches = run_concurrently(
        requests.sparkSession,
        lambda: _rank_title_matches(queries, model.movies, index),
        lambda: _find_content_matches(queries, model, index, clean_queries),
    )
    half_k = integer_divide(F.col("top_k"), 2).cast("int")
    by_title = F.col("by_title")
    results = skew_safe_join(
        queries, content_matches.join(title_matches, "query", "left"), ["query"]
    )
    with_title_hits = results.withColumn(
        "by_title", take_first(F.col("title_matches"), half_k)
    )
    by_content = F.filter(
        take_first(
            F.col("content_matches"),
            F.when(F.size(by_title) > 0, half_k).otherwise(F.col("top_k")),
        ),
        lambda match: ~F.array_contains(by_title["id"], match["id"]),
    )
    return _explode_hits(
        with_title_hits,
        F.concat(
            _tag_with_source(by_title, "title"), _tag_with_source(by_content, "content")
        ),
        model.movies,
        index,
    )


def count_matches(
    requests: DataFrame, model: ContentModel, index: SearchIndex
) -> DataFrame:
    """Count title and content matches per distinct ``query_text``, and return the best match of each type."""
    queries = keep(
        requests.select("query_text").distinct().select("*", _normalised_query())
    )
    best_title = F.min_by(
        "id", F.struct(-round_for_comparison("score"), "length", "id")
    ).alias("best_title_id")
    title_hits, content_counts = run_concurrently(
        requests.sparkSession,
        lambda: _find_title_hits(queries, model.movies, index),
        lambda: index.terms.counts(_vectorise_queries(queries, model)).toDF(
            "query", "content_matches", "best_content_id"
        ),
    )
    title_counts = title_hits.groupBy("query").agg(
        F.count("*").alias("title_matches"), best_title
    )
    joined = skew_safe_join(
        queries, title_counts.join(content_counts, "query", "right"), ["query"]
    )
    return joined.drop("query").withColumns(
        {name: coalesce_to_zero(name) for name in ("title_matches", "content_matches")}
    )
