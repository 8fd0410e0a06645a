"""Features from catalogue exports, in which the cast and keyword lists are serialised as strings."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.arrays import take_first
from marquee.functions.dumped_lists import (
    extract_item_name,
    parse_json_or_simple_literal,
    split_bracketed_list,
    python_literal_to_json,
)
from marquee.functions.json_values import (
    allow_duplicate_keys,
    elements,
    strict_cast,
    members,
    parse_strict_json,
)
from marquee.functions.text import normalise_names, strip
from marquee.operators.staging import spread, with_column_no_inline
from marquee.plans.features.lexicon import Lexicon
from marquee.plans.features.tags import (
    MODEL_WEIGHTS,
    MAX_TAG_CAST,
    MAX_TAG_KEYWORDS,
    completeness_score,
    with_text_parts,
)
from marquee.sources.datasets import read_input
from marquee.sources.tables import Table

logger = logging.getLogger(__name__)

# Maps each serialised list column to its cleaned output column and the maximum number of items to keep.
LIST_COLUMNS = {
    "movie_cast": ("cast_names", MAX_TAG_CAST),
    "keywords": ("keyword_names", MAX_TAG_KEYWORDS),
}
MIN_LIGHT_NAME_LENGTH = 2


def parse_exported_names(exports: DataFrame) -> DataFrame:
    """Parse and clean cast and keyword names, trying JSON, then a Python literal, then splitting on commas."""
    allow_duplicate_keys(exports.sparkSession)
    df = exports.withColumns({column: strip(F.col(column)) for column in LIST_COLUMNS})
    parsed = (
        parse_json_or_simple_literal(F.col(name)).alias(name) for name in LIST_COLUMNS
    )
    df = with_column_no_inline(df, "json", F.struct(*parsed))
    literals = {
        f"{column}_literal": python_literal_to_json(
            F.when(F.col("json")[column].isNull(), F.col(column))
        )
        for column in LIST_COLUMNS
    }
    return df.withColumns(literals).select(
        "export_id", "movie_id", *map(_parse_and_join_names, LIST_COLUMNS)
    )


@cache
def _parse_and_join_names(column: str) -> Column:
    output_col, limit = LIST_COLUMNS[column]
    value = F.coalesce(F.col("json")[column], F.try_parse_json(f"{column}_literal"))
    parsed = F.transform(
        take_first(elements(value), limit), lambda item: extract_item_name(item)
    )
    names = F.when(value.isNull(), split_bracketed_list(F.col(column))).otherwise(
        parsed
    )
    return F.concat_ws(" ", normalise_names(names, limit)).alias(output_col)


def count_json_types(exports: DataFrame) -> DataFrame:
    """Count the missing, invalid, array, object and scalar values in each list column under strict JSON parsing."""
    allow_duplicate_keys(exports.sparkSession)
    unpivoted = exports.unpivot("export_id", list(LIST_COLUMNS), "column_name", "text")
    value = F.col("value")
    with_sizes = with_column_no_inline(
        unpivoted, "value", parse_strict_json(F.col("text"))
    ).withColumns(
        {
            "items": F.array_size(elements(value)),
            "keys": F.array_size(F.map_keys(members(value))),
        }
    )
    json_type = (
        F.when(F.col("text").isNull(), "missing")
        .when(value.isNull(), "invalid")
        .when(F.col("items").isNotNull(), "array")
        .when(F.col("keys").isNotNull(), "object")
        .otherwise("scalar")
    )
    length = F.coalesce("items", "keys")
    return with_sizes.groupBy("column_name", json_type.alias("shape")).agg(
        F.count("*").alias("row_count"),
        F.min("export_id").alias("first_export_id"),
        F.avg(length).alias("avg_length"),
        F.max(length).alias("max_length"),
    )


@cache
def _parse_strict_json_names(column: str) -> Column:
    items = take_first(
        elements(parse_strict_json(F.col(column))), LIST_COLUMNS[column][1]
    )
    names = normalise_names(
        F.transform(items, lambda item: F.lower(strict_cast(item, "string")))
    )
    return F.filter(names, lambda name: F.length(name) >= MIN_LIGHT_NAME_LENGTH)


def build_light_features(exports: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build tags and counts with light cleaning: strict JSON string arrays, a short stop list and no lemmatisation."""
    allow_duplicate_keys(exports.sparkSession)
    cleaned = lexicon.clean_lightly(
        exports, "export_id", "overview", "overview_words"
    ).withColumns(
        {
            output_col: _parse_strict_json_names(column)
            for column, (output_col, _) in LIST_COLUMNS.items()
        }
    )
    return with_text_parts(cleaned).select(
        "export_id",
        "movie_id",
        MODEL_WEIGHTS.tags().alias("tags"),
        MODEL_WEIGHTS.tags_length().alias("tags_length"),
        F.size("cast_names").alias("cast_count"),
        F.size("keyword_names").alias("keyword_count"),
        completeness_score().alias("completeness"),
    )


def run_light_features(
    spark: SparkSession, exports: str, lexicon: str, output: str
) -> dict[str, float | None]:
    """Overwrite the ``output`` table with the light features and return content coverage metrics."""
    features = build_light_features(
        spread(read_input(spark, exports, "movie_exports")),
        Lexicon(read_input(spark, lexicon, "lexicon")),
    )
    observation = Observation()
    Table(spark, output).replace(
        features.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(F.col("tags_length") > 0).alias("rows_with_tags"),
            F.avg("tags_length").alias("avg_tags_length"),
            F.avg("completeness").alias("avg_completeness"),
        )
    )
    logger.info("Light features written to %s: %s", output, observation.get)
    return observation.get
