"""The processed table that preprocessing hands to training, as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.files import Location
from marquee.sources.schemas import MOVIE_CARD_COLUMNS, to_ddl, require_columns
from marquee.sources.tables import VersionStore

PROCESSED_COLUMNS = {
    "movie_id": "bigint",
    "title": "string",
    "tags": "string",
    "tags_length": "int",
    "has_content": "boolean",
}
REQUIRED_COLUMNS = ("movie_id", "title", "tags")

# Standard CSV quoting. Spark's defaults trim spaces, escape with backslashes and rewrite line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_processed(
    processed_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write the processed table to a new directory. For CSV, array columns are serialised as JSON."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(
            f"The processed table is written as parquet or csv, not as {file_format}"
        )
    if file_format == "parquet":
        return processed_df.write.parquet(path)
    json_columns = {
        name: F.to_json(name)
        for name, sql_type in processed_df.dtypes
        if sql_type.startswith("array")
    }
    processed_df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(path)


def read_processed(spark: SparkSession, input_path: str) -> DataFrame:
    """Read the processed table from a preprocessing output directory or a plain path, preferring Parquet to CSV."""
    latest_version = VersionStore(spark, input_path).latest()
    source = Location(
        spark, f"{latest_version.path}/movies" if latest_version else input_path
    )
    for file_format, read_fn in (("parquet", _read_parquet), ("csv", _read_csv)):
        suffix = f".{file_format}"
        if (
            source.path.endswith(suffix)
            if source.is_file()
            else source.has_match(f"*{suffix}")
        ):
            return read_fn(spark, source.path)
    raise FileNotFoundError(
        f"There is no processed table, as Parquet or CSV, at {input_path}"
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    processed_df = spark.read.parquet(path, pathGlobFilter="*.parquet")
    require_columns(processed_df.columns, REQUIRED_COLUMNS, "The processed table")
    return processed_df


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "pathGlobFilter": "*.csv",
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(path).columns
    require_columns(header, REQUIRED_COLUMNS, "The processed table")
    schema = to_ddl({name: PROCESSED_COLUMNS.get(name, "string") for name in header})
    card_columns = {
        name: (
            F.from_json(name, sql_type)
            if sql_type.startswith("array")
            else F.col(name).cast(sql_type)
        )
        for name, sql_type in MOVIE_CARD_COLUMNS.items()
        if name in header
    }
    # CSV cannot distinguish an empty string from null, and title and tags are never null.
    return (
        spark.read.options(**options)
        .csv(path, schema)
        .fillna("", ["title", "tags"])
        .withColumns(card_columns)
    )
