"""Top-k selection that limits each group before the shuffle, so a skewed group costs no more than the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import hash_bucket

# Up to this rank, Spark automatically applies a row_number filter on the map side (WindowGroupLimit).
_MAP_SIDE_LIMIT = 1000
_NUM_SALTS = 256

SortOrder = Sequence[Column | str]


def _rank_and_limit(
    df: DataFrame, group_cols: SortOrder, order_by: SortOrder, limit: int, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= limit)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column."""
    if limit > _MAP_SIDE_LIMIT:
        df = _rank_and_limit(
            df,
            [*group_cols, hash_bucket(_NUM_SALTS, *df.columns)],
            order_by,
            limit,
            rank,
        )
    return _rank_and_limit(df, group_cols, order_by, limit, rank)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return _rank_and_limit(df, group_cols, order_by, 1, "_place").drop("_place")


def collect_top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    item: Column,
    output_col: str,
) -> DataFrame:
    """Return one row per group, collecting ``item`` from its first ``limit`` rows into the array ``output_col``."""
    ranked_items = F.collect_list(F.struct("_place", item.alias("item")))
    top_rows = top_n_per_group(df, group_cols, order_by, limit, "_place")
    return top_rows.groupBy(*group_cols).agg(
        F.sort_array(ranked_items)["item"].alias(output_col)
    )


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1. The limit is applied before the ranking window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    global_window = Window.partitionBy(hash_bucket(1, df.columns[0]))
    return top_rows.select(
        F.row_number().over(global_window.orderBy(*order_by)).alias(rank), "*"
    )


def most_frequent_values(
    df: DataFrame, value_col: str, limit: int, count_col: str
) -> DataFrame:
    """Return a column's most frequent non-null values with their counts, breaking ties by ascending value."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias(count_col))
    )
    return top_n_rows(counts, [F.desc(count_col), value_col], limit)
