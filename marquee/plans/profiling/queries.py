"""Profiling queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.staging import spread
from marquee.plans.features.queries import load_study_features
from marquee.plans.features.tags import MAX_TAG_CAST
from marquee.plans.profiling import statistics
from marquee.sources.catalogue import read_catalogue
from marquee.sources.datasets import load, table_path

__all__ = [
    "feature_correlation_matrix",
    "feature_histograms",
    "feature_rating_correlation",
    "numeric_summary",
    "overview_length_vs_rating",
    "overview_text_stats",
    "overview_top_words",
    "tag_strategy_stats",
    "top_actors",
    "top_keywords",
]

RECENT_SINCE = date(2024, 8, 1)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and quartiles for rating, vote count and popularity."""
    return statistics.describe(load(spark, data_dir, "movies"))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 actors who appear most often among a movie's five top-billed cast members."""
    return statistics.frequent_entries(
        load(spark, data_dir, "movies"), "movie_cast", "actor", 20, first=MAX_TAG_CAST
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent keywords."""
    return statistics.frequent_entries(
        load(spark, data_dir, "movies"), "keywords", "keyword", 30
    )


def overview_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview length statistics in characters and words."""
    return statistics.summarise_overview_lengths(load(spark, data_dir, "movies"))


def overview_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent overview words of four or more letters."""
    return statistics.frequent_words(spread(load(spark, data_dir, "movies")))


def overview_length_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for a scatter plot of overview length against rating."""
    return statistics.select_length_and_rating(load(spark, data_dir, "movies"))


def tag_strategy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four tag strategies by tag length."""
    return statistics.summarise_tag_lengths(load_study_features(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of text lengths, content counts and completeness."""
    return statistics.compute_histograms(load_study_features(spark, data_dir))


def feature_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of content counts and overview length with the rating."""
    return statistics.rating_correlations(load_study_features(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between content counts, overview length and rating."""
    return statistics.correlation_matrix(load_study_features(spark, data_dir))
