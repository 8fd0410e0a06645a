"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import Location, glob_escape
from marquee.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the declared schema of ``table``, which avoids schema inference from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(str(path))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table from ``data_dir``."""
    return read_input(spark, table_path(data_dir, table), table)


def stream_input(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = Location(spark, path)
    if not location.is_file():
        return reader.parquet(location.path)
    # The streaming file source treats a plain path as a directory, so a single file needs a glob pattern.
    parent_dir, separator, file_name = glob_escape(location.path).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
