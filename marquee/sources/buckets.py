"""Parquet lookup tables, partitioned by the hash bucket of a key and sorted within each file.

A lookup is an ordinary filter: Spark prunes the other partitions, and Parquet statistics skip most remaining pages.
Buckets are partition directories rather than ``bucketBy`` buckets, so any session can use them without a metastore.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import prefilter_by_keys
from marquee.sources.files import glob_escape

MAX_BUCKETS = 4096
# Maximum number of keys in an IN filter. More keys would touch most of the table, so it is scanned instead.
MAX_LITERAL_KEYS = 2000
# The preferred bucket count is used as long as the rows per bucket stay within these bounds.
ROWS_PER_BUCKET = (2_000, 4_000_000)
_PREFERRED_BUCKETS = 32


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table. ``rows`` includes the ``bucket`` column, and ``count`` is the number of buckets."""

    rows: DataFrame
    count: int

    @staticmethod
    def write(
        df: DataFrame, row_count: int, key: Column, sort_columns: list[str], path: str
    ) -> dict[str, str | int]:
        """Write to a new directory and return the metadata that ``read`` needs. A hot key is split across files."""
        min_rows, max_rows = ROWS_PER_BUCKET
        num_buckets = min(
            max(
                min(row_count // min_rows, _PREFERRED_BUCKETS),
                row_count // max_rows + 1,
            ),
            MAX_BUCKETS,
        )
        bucketed_df = df.withColumn(
            "bucket",
            (F.crc32(key.cast("string").cast("binary")) % num_buckets).cast("int"),
        )
        sorted_df = bucketed_df.repartitionByRange(
            "bucket", *sort_columns
        ).sortWithinPartitions("bucket", *sort_columns)
        sorted_df.write.partitionBy("bucket").parquet(path)
        return {"schema": bucketed_df.schema.toNullable().toDDL(), "count": num_buckets}

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, schema: str, count: int
    ) -> BucketedTable:
        return cls(spark.read.schema(schema).parquet(glob_escape(path)), count)

    def holding(self, keys: Iterable[int | str]) -> DataFrame:
        """Return all rows in the buckets that the given keys hash to."""
        bucket_ids = sorted(
            {zlib.crc32(str(key).encode()) % self.count for key in keys}
        )
        return self.rows.where(isin_integers("bucket", bucket_ids))

    def lookup(self, column: str, keys: DataFrame) -> DataFrame:
        """Return rows whose integer key is in the single-column ``keys``. Large key sets may return extra rows."""
        if (
            key_values := collect_distinct_if_small(keys, MAX_LITERAL_KEYS)
        ) is not None:
            return (
                self.holding(key_values)
                .where(isin_integers(column, key_values))
                .drop("bucket")
            )
        df = self.rows.drop("bucket")
        return prefilter_by_keys(df, keys.toDF(column), column).select(df.columns)


def collect_distinct_if_small(df: DataFrame, limit: int) -> list | None:
    """Collect the distinct non-null values of a single-column DataFrame, or return None if they exceed ``limit``."""
    values = [value for (value,) in df.dropna().distinct().limit(limit + 1).collect()]
    return values if len(values) <= limit else None


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Like ``isin`` for integers, but sent to the JVM as one SQL expression instead of value by value."""
    return F.expr(f"{column} IN ({', '.join(map(str, map(int, values))) or 'NULL'})")
