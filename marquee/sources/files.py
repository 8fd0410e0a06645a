"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def glob_escape(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


@cache
def _hadoop_path_class():
    return getattr(SparkContext._jvm, "org.apache.hadoop.fs.Path")


def _listing(files_df: DataFrame) -> DataFrame:
    return files_df.select("path", "_metadata.file_path", "modificationTime").toDF(
        "path", "url", "modified"
    )


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str, file_system=None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = _hadoop_path_class()(self.path)
        self._fs = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self._fs)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def modified(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Set the modification time to now."""
        self._fs.setTimes(self._path, int(time.time() * 1000), -1)

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Lazily yield the paths that match the pattern, relative to this directory, in reverse order."""
        statuses = self._matching(pattern)
        depth = pattern.count("/") + 1
        for index in reversed(range(len(statuses))):
            yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the pattern."""
        return bool(self._matching(pattern))

    def _matching(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                _hadoop_path_class()(f"{glob_escape(self.path)}/{pattern}")
            )
            or []
        )

    def create(self, text: str = "") -> None:
        """Write a new UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        try:
            stream = self._fs.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.path) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def data_files(self, glob_filter: str = "*") -> DataFrame:
        """Recursively list the ``path``, URL-encoded ``url`` and ``modified`` time of files matching ``glob_filter``.

        Hidden and metadata files (names starting with '_' or '.') are skipped. No file is opened.
        """
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_filter
        )
        return _listing(reader.load(glob_escape(self.path), "binaryFile"))

    def arriving_files(
        self, glob_filter: str = "*", max_files: int | None = None
    ) -> DataFrame:
        """Return the ``data_files`` listing as a stream, with at most ``max_files`` files per micro-batch."""
        rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, pathGlobFilter=glob_filter, **rate_limit_options
        )
        return _listing(reader.load(self.path, "binaryFile", _FILE_SCHEMA))

    @contextmanager
    def held(self, text: str = "") -> Iterator[None]:
        """Create this file as a lock file and delete it on exit. The file must not already exist."""
        self.create(text)
        try:
            yield
        finally:
            self._fs.delete(self._path, False)
