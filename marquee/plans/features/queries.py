"""Entry points that run the feature jobs on a directory of input tables. Outputs are written to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.staging import spread
from marquee.plans.features import content, exports, tags
from marquee.plans.features.lexicon import Lexicon, derived_words
from marquee.session import new_workspace
from marquee.sources.datasets import load, table_path
from marquee.sources.processed import PROCESSED_COLUMNS, read_processed
from marquee.sources.schemas import to_ddl
from marquee.sources.tables import Table, empty_dataframe

__all__ = [
    "build_optimized_features",
    "clean_overviews",
    "derive_lexicon",
    "feature_coverage",
    "list_column_profile",
    "movie_features",
    "parse_list_columns",
    "tag_strategies",
    "trim_features",
]


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(load(spark, data_dir, "lexicon"))


def load_study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned content and features for the feature study, with no limit on keywords per movie."""
    movies = spread(load(spark, data_dir, "movies"))
    return content.with_features(
        tags.clean_content(movies, load_lexicon(spark, data_dir), keyword_limit=None)
    )


def derive_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon of stop words and plural lemmas from the overviews, for when no lexicon table is available."""
    return derived_words(spread(load(spark, data_dir, "movies")))


def clean_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overview as lower-case lemmas, with stop words and short tokens removed."""
    return load_study_features(spark, data_dir).select(
        "movie_id",
        F.col("overview_part").alias("overview_clean"),
        F.size("overview_words").alias("token_count"),
    )


def tag_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's tags under the feature study's four weighting strategies."""
    return tags.build_strategy_tags(load_study_features(spark, data_dir))


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's content counts, presence flags and completeness score."""
    return load_study_features(spark, data_dir).select(
        "movie_id", *content.FEATURE_COLUMNS
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of movies that have each content field."""
    return content.compute_coverage(load_study_features(spark, data_dir))


def trim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's capped overview length and its keywords, with rare keywords removed."""
    return content.trim_long_tails(load_study_features(spark, data_dir))


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the cast and keyword names in the catalogue exports."""
    return exports.parse_exported_names(spread(load(spark, data_dir, "movie_exports")))


def list_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types found in the exported list columns."""
    return exports.count_json_types(load(spark, data_dir, "movie_exports"))


def build_optimized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the light features for the catalogue exports and return the resulting table."""
    output_path = new_workspace(spark, "light-features")
    exports.run_light_features(
        spark,
        table_path(data_dir, "movie_exports"),
        table_path(data_dir, "lexicon"),
        output_path,
    )
    return Table(spark, output_path).read()
