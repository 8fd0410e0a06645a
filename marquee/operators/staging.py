"""Helpers for checkpointing intermediate results and sizing tasks to the cluster."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.session import get_shared_dir

# Assumes narrow rows of a few numeric columns, where a million rows take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
_MIN_BYTES_PER_TASK = 256 << 10
_SMALL_BYTES_PER_CORE = 32 << 20


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(
    spark: SparkSession, work: int, least_per_task: int, most_per_task: int
) -> int:
    """Return a task count of one per core, adjusted to keep the work per task within the given bounds."""
    return max(
        min(parallelism(spark), work // least_per_task),
        math.ceil(work / most_per_task),
        1,
    )


def keep(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = keep(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    checkpointed, metrics = materialise_with_metrics(rows, rows_kept=F.count("*"))
    return checkpointed, metrics["rows_kept"]


def is_broadcastable(row_count: int) -> bool:
    """Return whether a table of ``row_count`` narrow rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if its row count allows, and a sort-merge join otherwise."""
    return F.broadcast(rows) if is_broadcastable(row_count) else rows.hint("merge")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is the total size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan ahead of CPU-heavy work, but only if it has too few bytes and files to use all cores."""
    num_cores = parallelism(rows.sparkSession)
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    is_small = size_bytes < num_cores * _SMALL_BYTES_PER_CORE
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and is_small and len(rows.inputFiles()) < num_tasks
        else rows
    )


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining its expression into each downstream filter."""
    return rows.withColumn(name, F.explode(F.array(value)))
