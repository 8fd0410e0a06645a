"""Movie tags: one string per movie that combines overview, cast and keywords, weighted by repetition."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalise_names, repeat_and_join
from marquee.operators.summaries import stack_rows
from marquee.plans.features.lexicon import Lexicon

MAX_TAG_CAST = 5
MAX_TAG_KEYWORDS = 10
PART_COLUMNS = {
    "overview": "overview_part",
    "cast": "cast_part",
    "keywords": "keyword_part",
}


class TagWeights(NamedTuple):
    """The number of times each text part is repeated in the tags."""

    overview: int
    cast: int
    keywords: int

    def tags(self) -> Column:
        """Build the tag string from the three text part columns; '' if all are empty."""
        return repeat_and_join(zip(map(F.col, PART_COLUMNS.values()), self))

    def tags_length(self) -> Column:
        """Compute the length of ``tags`` without building the string."""
        padded_lengths = (
            F.when(F.col(part) == "", 0).otherwise(F.length(part) + 1)
            for part in PART_COLUMNS.values()
        )
        return F.greatest(
            sum(length * weight for length, weight in zip(padded_lengths, self)) - 1,
            F.lit(0),
        )


MODEL_WEIGHTS = TagWeights(3, 1, 2)
# Weighting strategies compared in the feature study.
STRATEGIES = {
    "equal_weight": TagWeights(1, 1, 1),
    "overview_heavy": TagWeights(3, 1, 1),
    "metadata_heavy": TagWeights(1, 2, 2),
    "keywords_heavy": TagWeights(1, 1, 3),
}


@cache
def _clean_name_columns(keyword_limit: int | None) -> dict[str, Column]:
    return {
        "cast_names": normalise_names(F.col("movie_cast"), MAX_TAG_CAST),
        "keyword_names": normalise_names(F.col("keywords"), keyword_limit),
    }


def with_text_parts(df: DataFrame) -> DataFrame:
    """Add the three text part columns by concatenating ``overview_words``, ``cast_names`` and ``keyword_names``."""
    array_cols = ("overview_words", "cast_names", "keyword_names")
    return df.withColumns(
        {
            part: F.concat_ws(" ", words)
            for part, words in zip(PART_COLUMNS.values(), array_cols)
        }
    )


def clean_content(
    movies: DataFrame, lexicon: Lexicon, keyword_limit: int | None = MAX_TAG_KEYWORDS
) -> DataFrame:
    """Return the movies, keyed by ``movie_id``, with their cleaned token arrays and text parts."""
    renamed = movies.withColumnRenamed("id", "movie_id")
    cleaned = lexicon.clean(renamed, "movie_id", "overview", "overview_words")
    return with_text_parts(cleaned.withColumns(_clean_name_columns(keyword_limit)))


def filter_movies_with_content(movies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the movies that a model would include (those with non-empty tags), without fitting one.

    The overview is checked last, so it is only cleaned for the few movies that have neither cast nor keywords.
    """
    has_tags = (
        (F.size("cast_names") > 0)
        | (F.size("keyword_names") > 0)
        | (F.size("overview_words") > 0)
    )
    return clean_content(movies, lexicon).where(has_tags)


def completeness_score() -> Column:
    """Count how many of the three text parts are non-empty."""
    return sum((F.col(part) != "").cast("int") for part in PART_COLUMNS.values())


def build_movie_tags(movies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the movies, keyed by ``movie_id``, with the ``tags`` used to train the model."""
    return clean_content(movies, lexicon).withColumn("tags", MODEL_WEIGHTS.tags())


def build_strategy_tags(content: DataFrame) -> DataFrame:
    """Return one row per movie and strategy, with the tags and their length."""
    tags_by_strategy = {
        name: {"tags": weights.tags()} for name, weights in STRATEGIES.items()
    }
    return content.select(
        "movie_id", stack_rows("strategy", tags_by_strategy)
    ).withColumn("tags_length", F.length("tags"))
