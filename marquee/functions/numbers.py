"""Numeric expressions with consistent handling of ties, division by zero and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and metrics are compared at this precision so that floating-point summation order does not affect results.
COMPARISON_DECIMALS = 9
INFINITY = float("inf")


def round_for_comparison(value: Column | str) -> Column:
    """Round to the precision used for sorting and threshold checks."""
    return F.round(value, COMPARISON_DECIMALS)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def is_finite(value: Column) -> Column:
    """Return false for NaN and positive or negative infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < INFINITY


def finite_mean(col_name: str) -> Column:
    """Aggregate function: return the mean of a column's finite values."""
    return F.avg(F.when(is_finite(F.col(col_name)), F.col(col_name)))


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows (0 to 1) matching the condition. Null is treated as false."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def coalesce_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket from 0 to ``num_buckets`` - 1. Deterministic, so it is safe under task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
