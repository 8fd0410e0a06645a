"""Versioned output tables that stay readable during a write or after a failed one.

Plain Parquet has no transactions, and ``overwrite`` deletes the old rows before the new ones exist. Each write
therefore goes to a new version directory and becomes visible only once it is recorded in the commit log::

    catalogue/00000001-replace/    full snapshot
    catalogue/00000002-append/     appended rows
    catalogue/00000003-upsert/     rows that replace earlier ones with the same key
    catalogue/_log/3               the directories that make up the table after the third commit

This module never deletes data. ``VersionStore.superseded`` lists the directories that a retention job may remove;
the commit log must be kept.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.ranking import first_per_group
from marquee.sources.files import Location

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
# Once a table has more than MIN_PENDING_CHANGES active versions, the newest ones are compacted, stopping at the first
# older version that is more than MERGE_RATIO times their combined size.
MIN_PENDING_CHANGES, MERGE_RATIO = 16, 4

_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"
# A stream only ever replays its last micro-batch, so a short label history is enough.
_MAX_RETAINED_LABELS = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the table concurrently. Nothing was committed, so the job can be rerun."""


@dataclass(frozen=True)
class Version:
    """A committed write."""

    path: str
    number: int
    kind: str


class VersionStore:
    """Manages the version directories and commit log under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(reversed(self.current()), None)

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        return [self._version(name) for name in self._last_entry()[1]["folders"]]

    def superseded(self) -> list[Version]:
        """Return the replaced and abandoned versions, which new readers no longer need."""
        current = self.current()
        all_versions = (
            map(self._version, self.location.glob_backwards(_VERSION_GLOB))
            if current
            else ()
        )
        return [
            version
            for version in all_versions
            if version.number < current[-1].number and version not in current
        ]

    def has_label(self, label: str) -> bool:
        """Return whether a recent commit has this label. Streams use this to detect a replayed micro-batch."""
        return label in self._last_entry()[1]["labels"]

    def started(self, kind: str) -> bool:
        """Return whether any write of this kind was started, even if it was never committed."""
        return self.location.has_match(_VERSION_GLOB + kind)

    @contextmanager
    def writing(
        self,
        kind: str = REPLACE,
        label: str = "",
        base_versions: list[Version] | None = None,
        merging: int = 0,
    ) -> Iterator[str]:
        """Yield the path of a new version directory and commit it if the block exits without an error.

        Uses optimistic concurrency control: the commit raises ``ConcurrentWriteError`` if the snapshot no longer
        matches ``base_versions`` (by default, the snapshot on entry). The new version replaces the last ``merging``
        versions.
        """
        base_versions = self.current() if base_versions is None else base_versions
        candidates = (
            f"{number:0{_VERSION_DIGITS}d}-{kind}"
            for number in count(base_versions[-1].number + 1 if base_versions else 1)
        )
        name = next(filter(self._claim, candidates))
        yield f"{self.location.path}/{name}"
        number, entry = self._last_entry()
        retained_dirs = (
            [] if kind == REPLACE else entry["folders"][: len(base_versions) - merging]
        )
        labels = (
            [*entry["labels"], label][-_MAX_RETAINED_LABELS:]
            if label
            else entry["labels"]
        )
        if [*map(self._version, entry["folders"])] == base_versions:
            with suppress(FileExistsError):
                return self._entry(number + 1).create(
                    json.dumps({"folders": [*retained_dirs, name], "labels": labels})
                )
        raise ConcurrentWriteError(
            f"Another job wrote to {self.location.path} in the meantime; run this one again."
        )

    def _claim(self, name: str) -> bool:
        """Try to reserve a directory name, so that two writers never write to the same directory."""
        with suppress(FileExistsError):
            (self.location / f"_log/{name}").create()
            return True
        return False

    def _version(self, name: str) -> Version:
        return Version(
            f"{self.location.path}/{name}",
            int(name[:_VERSION_DIGITS]),
            name[_VERSION_DIGITS + 1 :],
        )

    def _entry(self, number: int) -> Location:
        return self.location / f"_log/{number}"

    def _last_entry(self) -> tuple[int, dict[str, list[str]]]:
        """Return the last log entry number and the contents of the latest valid entry.

        Entry numbers have no gaps, so a binary search finds the last one without listing an ever-growing directory.
        """
        upper_bound = next(
            4**power for power in count() if not self._entry(4**power).exists()
        )
        last_number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 4 + 1,
                key=lambda n: not self._entry(n).exists(),
            )
            - 1
        )
        for number in range(last_number, 0, -1):
            # An entry is incomplete if its writer crashed while creating it.
            with suppress(json.JSONDecodeError):
                return last_number, json.loads(self._entry(number).read_text())
        return last_number, {"folders": [], "labels": []}


class Table:
    """A versioned table stored as Parquet or JSON. ``key`` is only required for upserts.

    A write raises ``ConcurrentWriteError`` if another job has committed since this instance last read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.file_format = file_format
        self.versions = VersionStore(spark, path)
        self._last_read: list[Version] | None = None

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. A table that was never written reads as empty if it has an explicit schema."""
        versions = self._last_read = self.versions.current()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return empty_dataframe(self.spark, self.schema)
        return self._combined(versions)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the number of rows written. ``rows`` may be derived from the table itself."""
        return self._write(rows, REPLACE)

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows and return the number written. The write is skipped if ``label`` was already committed."""
        return self._change(rows, APPEND, label)

    def upsert(self, rows: DataFrame, label: str = "") -> int:
        """Like ``append``, but replace stored rows that have the same key. ``rows`` must have one row per key."""
        if not self.key:
            raise ValueError(f"The table at {self.path} needs a key for upserts")
        return self._change(rows, UPSERT, label)

    def _change(self, rows: DataFrame, kind: str, label: str) -> int:
        if label and self.versions.has_label(label):
            return 0
        row_count = self._write(rows, kind, label)
        if len(versions := self.versions.current()) > MIN_PENDING_CHANGES:
            self._merge_last(versions)
        return row_count

    def _merge_last(self, versions: list[Version]) -> None:
        """Compact the newest versions. Sizes then decrease geometrically, so each row is rewritten O(log n) times."""
        sizes = [Location(self.spark, version.path).size() for version in versions]
        start = len(versions) - 2
        while start and sizes[start - 1] <= MERGE_RATIO * sum(sizes[start:]):
            start -= 1
        to_compact, self._last_read = versions[start:], versions
        kind = (
            UPSERT if any(version.kind == UPSERT for version in to_compact) else APPEND
        )
        self._write(
            self._combined(to_compact),
            kind if start else REPLACE,
            merging=len(to_compact),
        )

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        first_upsert = next(
            (i for i, version in enumerate(versions) if i and version.kind == UPSERT),
            None,
        )
        if first_upsert is None:
            return self._scan(versions)
        if not self.key:
            raise ValueError(
                f"The table at {self.path} holds upserts, and can only be read with its key"
            )
        # Version numbers are zero-padded, so file paths sort in write order.
        changes_df = self._scan(versions[first_upsert:]).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_df = first_per_group(changes_df, self.key, [F.desc("_file")]).drop(
            "_file"
        )
        return latest_df.unionByName(
            self._scan(versions[:first_upsert]).join(changes_df, self.key, "left_anti")
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        return self.spark.read.load(
            paths, self.file_format, self.schema, recursiveFileLookup=True
        )

    def _write(
        self, rows: DataFrame, kind: str, label: str = "", merging: int = 0
    ) -> int:
        self.schema = self.schema or rows.schema
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        base_versions, self._last_read = self._last_read, None
        with self.versions.writing(kind, label, base_versions, merging) as version_dir:
            self._save(observed_df, version_dir)
        return observation.get["rows"]

    def _save(self, rows: DataFrame, version_dir: str) -> None:
        return (
            write_json(rows, version_dir)
            if self.file_format == "json"
            else rows.write.save(version_dir, self.file_format)
        )


def write_json(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 JSON Lines to a new directory, preserving null fields and microsecond precision."""
    rows.write.partitionBy(*partition_by).options(
        encoding="UTF-8",
        ignoreNullFields=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).json(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so that joins against it are optimised away."""
    return spark.createDataFrame([], schema).limit(0)
