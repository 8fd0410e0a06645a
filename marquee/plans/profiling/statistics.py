"""Descriptive statistics of the catalogue and its content features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import take_first
from marquee.functions.numbers import coalesce_to_zero
from marquee.functions.text import extract_alpha_words, word_count
from marquee.operators.ranking import most_frequent_values
from marquee.operators.staging import keep
from marquee.operators.summaries import (
    equal_width_histograms,
    exact_quantiles,
    stack_rows,
    compute_summaries,
)
from marquee.plans.features.tags import STRATEGIES

NUMERIC_COLUMNS = ("vote_average", "vote_count", "popularity")
CONTENT_MEASURES = ("cast_count", "keyword_count", "overview_length")
# Number of bins per histogram.
HISTOGRAM_BINS = {
    "overview_chars": 50,
    "overview_words": 50,
    "cast_count": 20,
    "keyword_count": 20,
    "overview_length": 30,
    "completeness": 4,
    **dict.fromkeys(STRATEGIES, 30),
}


def describe(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    moment_aggs = {
        "value_count": F.count,
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
    }
    min_max_aggs = {"min_value": F.min, "max_value": F.max}
    stats_df = compute_summaries(
        numeric_df,
        "column_name",
        {
            name: {
                label: agg_func(name)
                for label, agg_func in (moment_aggs | min_max_aggs).items()
            }
            for name in columns
        },
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    summary_df = stats_df.join(
        exact_quantiles(unpivoted_df, "column_name", "value", quartiles),
        "column_name",
        "left",
    )
    return summary_df.select(
        "column_name", *moment_aggs, "min_value", *quartiles, "max_value"
    )


def frequent_entries(
    movies: DataFrame,
    array_col: str,
    output_col: str,
    limit: int,
    first: int | None = None,
) -> DataFrame:
    """Return the most frequent elements of an array column, without normalising them.

    If ``first`` is set, only that many leading elements of each array are counted.
    """
    entries = movies.select(
        F.explode(take_first(F.col(array_col), first)).alias(output_col)
    )
    return most_frequent_values(entries, output_col, limit, "entries")


def frequent_words(
    movies: DataFrame, limit: int = 20, min_letters: int = 4
) -> DataFrame:
    """Return the most frequent alphabetic words in the raw overviews, including stop words."""
    words = movies.select(
        F.explode(extract_alpha_words(F.col("overview"), min_letters)).alias("word")
    )
    return most_frequent_values(words, "word", limit, "occurrences")


def summarise_overview_lengths(movies: DataFrame) -> DataFrame:
    """Return one row with the overview count, total length when joined by spaces, and mean character and word counts."""
    char_count = F.length("overview")
    return movies.where(F.col("overview").isNotNull()).agg(
        F.count("*").alias("overviews"),
        coalesce_to_zero(F.sum(char_count) + F.count("*") - 1).alias("total_chars"),
        F.avg(char_count).alias("avg_chars"),
        F.avg(word_count(F.col("overview"))).alias("avg_words"),
    )


def select_length_and_rating(movies: DataFrame) -> DataFrame:
    """Return the overview length and rating of each movie that has both."""
    return movies.where(
        F.col("overview").isNotNull() & F.col("vote_average").isNotNull()
    ).select(
        F.col("id").alias("movie_id"),
        F.length("overview").alias("overview_chars"),
        F.col("vote_average").cast("double"),
    )


def summarise_tag_lengths(features: DataFrame) -> DataFrame:
    """Compute the mean, exact median and standard deviation of tag length, and the empty tag count, per strategy."""
    length_exprs = {
        name: {"length": weights.tags_length()} for name, weights in STRATEGIES.items()
    }
    lengths = keep(features.select(stack_rows("strategy", length_exprs)))
    stats_df = lengths.groupBy("strategy").agg(
        F.avg("length").alias("mean_length"),
        F.stddev_samp("length").alias("std_length"),
        F.count_if(F.col("length") == 0).alias("empty_count"),
    )
    medians = exact_quantiles(lengths, "strategy", "length", {"median_length": 0.5})
    return stats_df.join(medians, "strategy").select(
        "strategy", "mean_length", "median_length", "std_length", "empty_count"
    )


def compute_histograms(features: DataFrame) -> DataFrame:
    """Compute equal-width histograms of text lengths, content counts and completeness in a single pass."""
    derived_cols = {
        "overview_chars": F.length("overview"),
        "overview_words": word_count(F.col("overview")),
        **{name: weights.tags_length() for name, weights in STRATEGIES.items()},
    }
    measures = {
        name: {"bins": F.lit(bins), "value": derived_cols.get(name, F.col(name))}
        for name, bins in HISTOGRAM_BINS.items()
    }
    unpivoted_df = features.select(stack_rows("measure", measures))
    return equal_width_histograms(unpivoted_df).withColumnRenamed(
        "count", "movie_count"
    )


def _pearson(first: str, second: str) -> dict[str, Column]:
    """Return pair count and Pearson correlation aggregates over the rows where both columns are non-null.

    Avoids ``corr``, which fails on a constant column in ANSI mode.
    """
    both_non_null = F.col(first).isNotNull() & F.col(second).isNotNull()
    x, y = (
        F.when(both_non_null, F.col(name).cast("double")) for name in (first, second)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return {
        "pairs": F.count(x),
        "correlation": F.when(
            has_variance, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
        ),
    }


def rating_correlations(features: DataFrame) -> DataFrame:
    """Compute each content measure's Pearson correlation with the rating, or null if either column is constant."""
    measures = features.select(*CONTENT_MEASURES, "vote_average")
    return compute_summaries(
        measures,
        "feature",
        {name: _pearson(name, "vote_average") for name in CONTENT_MEASURES},
    )


def correlation_matrix(features: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the content measures and the rating, to identify redundant features."""
    columns = (*CONTENT_MEASURES, "vote_average")
    pair_aggs = {
        f"{first} {second}": {
            "feature_a": F.lit(first),
            "feature_b": F.lit(second),
            **_pearson(first, second),
        }
        for first, second in combinations(columns, 2)
    }
    return compute_summaries(features.select(*columns), "cell", pair_aggs).drop("cell")
