"""Summary aggregations, exact quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import INFINITY, coalesce_to_zero, integer_divide
from marquee.operators.joins import skew_safe_join
from marquee.operators.ordering import with_running_total


def stack_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per entry: its key in ``label_col``, then its columns."""
    return F.inline(_labelled_structs(label_col, rows))


def compute_summaries(
    df: DataFrame, label_col: str, summaries: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of aggregates per entry of ``summaries`` in a single pass, even if the input is empty."""
    return df.agg(_labelled_structs(label_col, summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _labelled_structs(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias(label_col),
                *(value.alias(column) for column, value in values.items()),
            )
            for name, values in rows.items()
        )
    )


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column per quantile.

    Spark's ``percentile`` holds all distinct values of a group in one task. This instead counts the distinct values,
    sorts them across the cluster, and selects only the values at the required positions.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative = with_running_total(
        counts, [group_col, value_col], F.col("_copies"), "_end"
    )
    start = F.col("_end") - F.col("_copies")
    end = F.col("_end")
    group_stats = cumulative.groupBy(group_col).agg(
        F.min(start).alias("_first"), F.sum("_copies").alias("_size")
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (F.col("_first") + position).between(start, end - 1),
                F.col(value_col).cast("double"),
            )
        )

    def quantile(q: float) -> Column:
        position = (F.col("_size") - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    joined = skew_safe_join(cumulative, group_stats, [group_col])
    return joined.groupBy(group_col).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )


def equal_width_histograms(df: DataFrame) -> DataFrame:
    """Bin rows of (``measure``, ``bins``, integer ``value``) between each measure's minimum and maximum.

    Returns measure, bin, lower_edge, upper_edge and count, including empty bins. The maximum falls in the last bin;
    a constant measure gets a range of width 1 centred on its value. The window only runs over distinct values.
    """
    value, bins, low, high, bin_index = map(
        F.col, ["value", "bins", "low", "high", "bin"]
    )
    measure_window = Window.partitionBy("measure")
    counts = df.where(value.isNotNull()).groupBy("measure", "bins", "value").count()
    bounded = counts.withColumns(
        {
            "low": F.min(value).over(measure_window),
            "high": F.max(value).over(measure_window),
        }
    )
    value_bin = F.when(low == high, integer_divide(bins, 2)).otherwise(
        F.least(
            integer_divide((value.cast("bigint") - low) * bins, high - low), bins - 1
        )
    )
    # Explode the minimum value's row to every bin so that empty bins appear in the output.
    binned = bounded.withColumn("own_bin", value_bin.cast("int")).withColumn(
        "bin",
        F.explode(
            F.when(value == low, F.sequence(F.lit(0), bins - 1)).otherwise(
                F.array("own_bin")
            )
        ),
    )
    totals = binned.groupBy("measure", "bin", "bins", "low", "high").agg(
        coalesce_to_zero(
            F.sum(F.when(bin_index == F.col("own_bin"), F.col("count")))
        ).alias("count")
    )
    margin = F.when(low == high, 0.5).otherwise(0.0)

    def bin_edge(index: Column) -> Column:
        return low - margin + index * (high - low + 2 * margin) / bins

    edges = bin_edge(bin_index).alias("lower_edge"), bin_edge(bin_index + 1).alias(
        "upper_edge"
    )
    return totals.select("measure", "bin", *edges, "count")


def cumulative_histograms(
    df: DataFrame, bounds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count and sum rows of (``histogram_name``, ``value``) at or below each of that histogram's bounds.

    Every histogram ends with an unbounded bucket whose ``upper_bound`` is null. Empty buckets are included.
    """
    buckets = [
        {"histogram_name": name, "bucket_no": number, "upper_bound": bound}
        for name, limits in bounds.items()
        for number, bound in enumerate([*map(float, limits), None], start=1)
    ]
    buckets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(buckets),
        "histogram_name string, bucket_no int, upper_bound double",
    )
    upper_bounds = F.coalesce(
        *(
            F.when(F.col("histogram_name") == name, F.lit([*map(float, limits)]))
            for name, limits in bounds.items()
        )
    )
    bucket_no = F.size(F.filter(upper_bounds, lambda bound: bound < F.col("value"))) + 1
    bucket_totals = df.groupBy("histogram_name", bucket_no.alias("bucket_no")).agg(
        F.count("*").alias("observations"), F.sum("value").alias("value_sum")
    )
    cumulative_window = Window.partitionBy("histogram_name").orderBy("bucket_no")
    return buckets_df.join(
        bucket_totals, ["histogram_name", "bucket_no"], "left"
    ).withColumns(
        {
            name: coalesce_to_zero(F.sum(name).over(cumulative_window))
            for name in ("observations", "value_sum")
        }
    )


def bucket_quantiles(
    buckets: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each group's percentiles from cumulative (``bound``, ``count``) buckets by linear interpolation.

    Returns ``observations`` and one column per percentile, such as ``p95``. Counts are first made monotonic with a
    running maximum. A percentile in the infinite bucket is reported as the largest finite bound. Groups with no
    observations or no finite bucket are dropped.
    """
    bound, count, prev_bound, prev_count = map(
        F.col, ["bound", "count", "lower", "below"]
    )
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(bound)
    monotonic = buckets.withColumn("count", F.max(count).over(ordered_window))
    intervals = monotonic.withColumns(
        {
            "lower": F.lag(bound, default=0.0).over(ordered_window),
            "below": F.lag(count, default=0.0).over(ordered_window),
            "observations": F.max(F.when(bound == INFINITY, count)).over(group_window),
            "least_bound": F.min(bound).over(group_window),
        }
    ).where((F.col("observations") > 0) & (F.col("least_bound") < INFINITY))

    def percentile(pct: int) -> Column:
        # Compare values scaled by 100, because 0.95 times a count is not exact in floating point.
        target = F.col("observations") * pct
        estimate = prev_bound + (bound - prev_bound) * F.try_divide(
            target / 100 - prev_count, count - prev_count
        )
        return F.min_by(
            F.when(bound == INFINITY, prev_bound).otherwise(estimate),
            F.when(count * 100 >= target, bound),
        )

    return intervals.groupBy(*group_cols).agg(
        F.max("observations").alias("observations"),
        *(percentile(pct).alias(f"p{pct}") for pct in percentiles),
    )
