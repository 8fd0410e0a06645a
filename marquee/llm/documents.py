"""Document keys and helpers for materialising narrow per-document tables.

A document's composite key is its id plus a hash of its text. Ids may therefore be null or duplicated, and rows share a
result only if both their id and text match.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.staging import materialise_with_metrics, choose_task_count

DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc long, version long"
MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_TASK = (2_000, 50_000)
_MAX_ID = (1 << 63) - 1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def key_columns() -> tuple[Column, Column]:
    """Return the column expressions for ``DOC_KEY``. Null ids sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)), F.xxhash64(
        text_bytes()
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY`` columns and the text as ``bytes``, dropping all other columns."""
    columns = F.col("doc_id").cast("long"), *key_columns(), text_bytes()
    return docs.select(*columns).toDF("doc_id", *DOC_KEY, "bytes")


def materialise_compact(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a narrow DataFrame, collect its metrics, and coalesce it according to its ``row_count``.

    Without coalescing, it would inherit the high partition count of the full corpus.
    """
    materialised, metrics = materialise_with_metrics(
        rows, row_count=F.count("*"), **metric_exprs
    )
    # Use at least two partitions: with one, Spark would skip the shuffles that parallelise downstream work.
    return (
        materialised.coalesce(
            max(
                choose_task_count(
                    rows.sparkSession, metrics["row_count"], *_ROWS_PER_TASK
                ),
                2,
            )
        ),
        metrics,
    )


def materialise_with_size(
    rows: DataFrame, row_bytes: Column | None = None
) -> tuple[DataFrame, int, int]:
    """Materialise ``rows`` and return them with their count and estimated size in bytes.

    ``row_bytes`` is the size of a row's strings and arrays.
    """
    row_size = F.lit(_ROW_OVERHEAD_BYTES) + (
        0 if row_bytes is None else F.coalesce(row_bytes.cast("long"), F.lit(0))
    )
    materialised, metrics = materialise_compact(rows, size=F.sum(row_size))
    return materialised, metrics["row_count"], metrics["size"] or 0


def is_broadcastable(size: int) -> bool:
    """Return whether a table of ``size`` bytes is within the broadcast threshold."""
    return size <= MAX_BROADCAST_BYTES


def prepare_lookup_table(rows: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Materialise a lookup table and hint a broadcast join if it is small enough, otherwise a sort-merge join.

    Materialising it lets adaptive query execution split skewed keys on the other side of the join.
    """
    materialised, _, size = materialise_with_size(rows, row_bytes)
    return materialised.hint("broadcast" if is_broadcastable(size) else "merge")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
