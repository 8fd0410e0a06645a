"""Join helpers for skewed keys and for joining a small batch to a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.staging import (
    MAX_BROADCAST_ROWS,
    estimate_size_bytes,
    materialise_with_count,
)

LARGE_TABLE_BYTES = 256 << 20


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``rows`` across tasks.

    Spark only splits skewed partitions if both sides come directly from a shuffle and nothing downstream relies
    on their partitioning. That fails in the most common case, where ``table`` was just grouped by the join key.
    Adding the key's hash to the join keys forces a new shuffle on both sides. A small ``table`` is still broadcast
    once AQE has measured its size.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_key_hash", key_hash).join(
        table.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the keys present in ``rows``, using a broadcast semi join.

    A left outer or anti join cannot broadcast its left side, so looking up a small batch would shuffle the whole
    table. With this prefilter, the full table is only scanned. The table is returned unchanged if it is small or
    there are too many keys to broadcast.
    """
    if estimate_size_bytes(table) < LARGE_TABLE_BYTES:
        return table
    keys, key_count = materialise_with_count(rows.select(key).distinct())
    return (
        table.join(F.broadcast(keys), key, "left_semi")
        if key_count <= MAX_BROADCAST_ROWS
        else table
    )
