"""Run the ingest jobs on a directory of input tables. Outputs are written to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.staging import spread
from marquee.session import new_workspace
from marquee.sources.catalogue import import_catalogue, read_catalogue
from marquee.sources.datasets import load, table_path
from marquee.sources.schemas import MOVIE_FIELDS

__all__ = []

ADDED_MOVIE_COLUMNS = (
    "id",
    "title",
    "release_date",
    "vote_average",
    "movie_cast",
    "keywords",
    "created_at",
)


def get_raw_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the raw listing pages and movie detail responses."""
    return table_path(data_dir, "listing_pages"), table_path(data_dir, "movie_details")


def create_catalogue_copy(spark: SparkSession, data_dir: str) -> str:
    """Copy the input movies into a new catalogue table and return its path."""
    path = new_workspace(spark, "catalogue")
    import_catalogue(load(spark, data_dir, "movies"), path)
    return path


def _summarise_ingested_records(records_df: DataFrame, metric_col: str) -> DataFrame:
    renamed_df = records_df.withColumnsRenamed({"id": "movie_id", "cast": "movie_cast"})
    return renamed_df.select(
        "page_id",
        "slot",
        "run_id",
        "movie_id",
        "title",
        "release_date",
        metric_col,
        "movie_cast",
        "keywords",
    )
