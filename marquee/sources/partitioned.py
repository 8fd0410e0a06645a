"""Tables written with one directory per partition, so that reads can use partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.buckets import (
    MAX_LITERAL_KEYS,
    collect_distinct_if_small,
    isin_integers,
)
from marquee.sources.files import Location
from marquee.sources.tables import Table, Version, empty_dataframe

_MIN_PARTITION_VALUE = -(2**31)


@dataclass(frozen=True)
class Partitioning:
    """A partition column's ``name`` and the SQL ``expression`` that computes its integer value."""

    name: str
    expression: str

    @classmethod
    def by_day(cls, time_col: str) -> Partitioning:
        """Partition by the date of a ``timestamp_ntz`` column, as days since the Unix epoch."""
        return cls("day", f"unix_date(date({time_col}))")

    @property
    def value(self) -> Column:
        return F.expr(self.expression).cast("int")


class PartitionedTable(Table):
    """A partitioned Parquet ``Table`` with an explicit schema. Rows with the same key must be in the same partition.

    ``writes`` counts the versions committed by this instance, including compactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            schema if isinstance(schema, str) else schema.toNullable().toDDL(),
            key,
        )
        self.by = partitioning
        self.writes = 0
        self._wanted: Column | None = None

    def read_where(self, partition_filter: Column) -> DataFrame:
        """Read the partitions that match a filter on the partition column. Files in other partitions are not opened."""
        view = copy(self)
        # Versions written before the table was partitioned have a null partition value and may contain any row.
        view._wanted = partition_filter | F.col(self.by.name).isNull()
        df = view.read()
        self._last_read = view._last_read
        return df

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, falling back to a full scan if there are too many."""
        partitions = (
            collect_distinct_if_small(rows.select(self.by.value), MAX_LITERAL_KEYS)
            if self.exists()
            else None
        )
        return (
            self.read()
            if partitions is None
            else self.read_where(isin_integers(self.by.name, partitions))
        )

    def last_partition(self) -> int | None:
        """Return the maximum partition value, based on the directory names."""
        version_dirs = (
            Location(self.spark, version.path) for version in self.versions.current()
        )
        dir_names = (
            name
            for version_dir in version_dirs
            for name in version_dir.glob_backwards(f"{self.by.name}=*[0-9]")
        )
        return max((int(name.partition("=")[2]) for name in dir_names), default=None)

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        return super()._combined(versions).drop("_metadata")

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {self.by.name} int")
        metadata_col = F.struct("_metadata.file_path").alias("_metadata")
        df = reduce(
            DataFrame.union,
            (
                reader.parquet(version.path).select("*", metadata_col)
                for version in versions
            ),
        )
        return (df if self._wanted is None else df.where(self._wanted)).drop(
            self.by.name
        )

    def _write(self, rows: DataFrame, *args, **kwargs) -> int:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = rows.withColumn(self.by.name, self.by.value).hint(
            "rebalance", self.by.name
        )
        row_count = super()._write(rebalanced_df, *args, **kwargs)
        self.writes += 1
        return row_count

    def _save(self, rows: DataFrame, version_dir: str) -> None:
        rows.write.partitionBy(self.by.name).parquet(version_dir)
        if not Location(self.spark, version_dir).has_match(f"{self.by.name}=*"):
            # An empty partitioned write produces no files, but readers need one to infer the schema.
            empty_dataframe(self.spark, self.schema).write.parquet(
                f"{version_dir}/{self.by.name}={_MIN_PARTITION_VALUE}"
            )
