"""Storage backends for the movie catalogue: a table written by the load jobs, plain Parquet, or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.staging import parallelism
from marquee.sources.files import Location
from marquee.sources.partitioned import PartitionedTable, Partitioning
from marquee.sources.schemas import CATALOGUE_COLUMNS, TABLE_SCHEMAS, require_columns
from marquee.sources.tables import Table, Version, empty_dataframe

# Partition by id range to co-locate new releases, whose ids are close together. Ranges wrap around at MAX_RANGES.
IDS_PER_RANGE, MAX_RANGES = 1 << 18, 1024
ID_RANGE_PARTITIONING = Partitioning(
    "id_range", f"pmod(id div {IDS_PER_RANGE}, {MAX_RANGES})"
)
_MAX_CONNECTIONS = 32


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, TABLE_SCHEMAS["movies"], ID_RANGE_PARTITIONING, key=["id"]
    )


def get_or_create_catalogue(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the catalogue table at ``path``, creating an empty one if it does not exist."""
    table = _open_table(spark, path)
    if not table.exists():
        if table.versions.location.is_file() or table.versions.location.has_match(
            "*.parquet"
        ):
            raise FileExistsError(
                f"{path} holds plain Parquet; copy it to a table with import_catalogue first."
            )
        table.replace(empty_dataframe(spark, TABLE_SCHEMAS["movies"]))
    return table


def import_catalogue(movies: DataFrame, path: str) -> None:
    """Overwrite the catalogue table at ``path`` with the given movies."""
    table = _open_table(movies.sparkSession, path)
    save_movie_count(
        table, get_write_token(table), table.replace(conform_to_schema(movies))
    )


def get_movie_count(table: Table) -> int:
    """Return the row count saved by the last load, falling back to a table scan."""
    count_file = _movie_count_location(table, table.versions.latest())
    return int(count_file.exists() and count_file.read_text() or table.read().count())


def get_write_token(table: PartitionedTable) -> int:
    """Return a token for detecting concurrent writes. It is unchanged while ``table`` is the only writer."""
    latest = table.versions.latest()
    return (latest.number if latest else 0) - table.writes


def save_movie_count(table: PartitionedTable, write_token: int, count: int) -> None:
    """Save the row count, unless another job has written since the pre-load ``get_write_token`` call."""
    latest = table.versions.latest()
    if latest.number - table.writes == write_token:
        _movie_count_location(table, latest).create(str(count))


def _movie_count_location(table: Table, version: Version) -> Location:
    return Location(table.spark, version.path) / "_movie_count"


def conform_to_schema(movies: DataFrame) -> DataFrame:
    """Cast to the catalogue schema, dropping extra columns and null-filling missing ones. Requires id and title."""
    input_columns = movies.columns
    require_columns(input_columns, ["id", "title"], "The catalogue")
    column_exprs = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in CATALOGUE_COLUMNS
    }
    return movies.select(
        [
            column_exprs[name].cast(sql_type).alias(name)
            for name, sql_type in CATALOGUE_COLUMNS.items()
        ]
    )


def read_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalogue from a table directory, a Parquet path or a ``jdbc:`` URL, with its stored types."""
    if location.startswith("jdbc:"):
        return _read_jdbc(spark, location)
    table = _open_table(spark, location)
    return table.read() if table.exists() else spark.read.parquet(location)


def _read_jdbc(spark: SparkSession, url: str, table: str = "movies") -> DataFrame:
    """Read the table over parallel JDBC connections, partitioned by id range."""
    min_id, max_id = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS low, MAX(id) AS high FROM {table}) bounds"
    ).first()
    num_partitions = min(parallelism(spark), _MAX_CONNECTIONS)
    df = spark.read.jdbc(
        url,
        table,
        "id",
        min_id or 0,
        max_id or 0,
        num_partitions,
        properties={"preferTimestampNTZ": "true"},
    )
    return conform_to_schema(df)
