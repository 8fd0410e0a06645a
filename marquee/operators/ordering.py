"""Row indices, running totals and lagged values over data too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.arrays import make_nested_literal
from marquee.operators.ranking import SortOrder
from marquee.operators.staging import keep

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def _compute_partition_offsets(
    partitioned: DataFrame, amount: Column
) -> tuple[Column, int]:
    """Return the sum over all earlier partitions as a column, and the grand total. Collects one value per partition."""
    sums = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (sums.get(i) or 0 for i in range(max(sums, default=0) + 1)), initial=0
        )
    )
    return make_nested_literal(offsets, "array<bigint>")[F.col("_range")], offsets[-1]


def with_row_index(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index and also return the row count. ``order_by`` must define a total order."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    partitioned = keep(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_index)
    )
    offset, row_count = _compute_partition_offsets(partitioned, F.lit(1))
    return (
        partitioned.withColumn(output_col, offset + F.col(output_col)).drop("_range"),
        row_count,
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of an integer ``amount``. ``order_by`` must define a total order."""
    partitioned = keep(_range_partition(df, order_by))
    offset, _ = _compute_partition_offsets(partitioned, amount)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(amount).over(running_window)
    ).drop("_range")


def with_previous_reading(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    value_col: str,
    period: Column,
) -> DataFrame:
    """Add the ``previous`` reading's value to each reading, dropping the first reading of each series.

    Rows of a series with the same timestamp must be duplicates and count once. Each series is partitioned by
    ``period``, such as the hour of ``time_col``; only each period's first and last readings cross partitions.
    """
    # Both branches reuse this shuffle, so the input is scanned once.
    readings = df.select(
        *series_cols, time_col, value_col, period.alias("_period")
    ).repartition(*series_cols, "_period")
    period_window = Window.partitionBy(*series_cols, "_period").orderBy(time_col)
    within_period = readings.withColumns(
        {
            "previous": F.lag(value_col).over(period_window),
            "_previous_time": F.lag(time_col).over(period_window),
        }
    ).where(F.col("_previous_time") < F.col(time_col))
    boundaries = readings.groupBy(*series_cols, "_period").agg(
        F.min(time_col).alias(time_col),
        F.min_by(value_col, time_col).alias(value_col),
        F.max_by(value_col, time_col).alias("_last"),
    )
    period_starts = boundaries.withColumn(
        "previous",
        F.lag("_last").over(Window.partitionBy(*series_cols).orderBy("_period")),
    )
    columns = [*series_cols, time_col, value_col, "previous"]
    return within_period.select(columns).union(
        period_starts.where(F.col("previous").isNotNull()).select(columns)
    )
