"""Numeric content features for each movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import percent
from marquee.operators.dictionary import Dictionary
from marquee.operators.summaries import compute_summaries
from marquee.plans.features.tags import PART_COLUMNS, completeness_score

LOW_COVERAGE_PCT = 90
MAX_OVERVIEW_LENGTH = 500
RARE_KEYWORD_MOVIES = 40
FEATURE_COLUMNS = (
    "overview_length",
    "cast_count",
    "keyword_count",
    "has_overview",
    "has_cast",
    "has_keywords",
    "completeness",
)


def with_features(content: DataFrame) -> DataFrame:
    """Add counts, presence flags and a completeness score from 0 to 3 to cleaned content."""
    return content.withColumns(
        {
            "overview_length": F.length("overview_part"),
            "cast_count": F.size("cast_names"),
            "keyword_count": F.size("keyword_names"),
            **{
                f"has_{field}": F.col(part_col) != ""
                for field, part_col in PART_COLUMNS.items()
            },
            "completeness": completeness_score(),
        }
    )


def compute_coverage(
    features: DataFrame, threshold_pct: float = LOW_COVERAGE_PCT
) -> DataFrame:
    """Compute the percentage of movies that have each content field, flagging coverage below ``threshold_pct``."""
    counts = {
        field: {"covered": F.count_if(f"has_{field}"), "total_movies": F.count("*")}
        for field in PART_COLUMNS
    }
    coverage_pct = percent(F.col("covered"), F.col("total_movies"))
    return compute_summaries(features, "feature", counts).withColumns(
        {"coverage_pct": coverage_pct, "is_low": coverage_pct < threshold_pct}
    )


def trim_long_tails(
    features: DataFrame,
    max_length: int = MAX_OVERVIEW_LENGTH,
    rare_threshold: int = RARE_KEYWORD_MOVIES,
) -> DataFrame:
    """Cap the overview length and keep only keywords that appear in more than ``rare_threshold`` movies."""
    keyword_counts = (
        features.select(F.explode(F.array_distinct("keyword_names")).alias("word"))
        .groupBy("word")
        .count()
    )
    common_keywords = Dictionary(
        keyword_counts.where(F.col("count") > rare_threshold).select(
            "word", F.col("word").alias("kept")
        )
    )
    masked = common_keywords.translate(
        features, "movie_id", F.col("keyword_names"), "kept", "marked"
    )
    return masked.select(
        "movie_id",
        F.least("overview_length", F.lit(max_length)).alias("capped_length"),
        F.array_compact("marked").alias("common_keywords"),
        (F.size("marked") - F.size(F.array_compact("marked"))).alias("dropped"),
    )
