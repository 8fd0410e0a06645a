"""Expressions over arrays."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    An expression used inside a lambda is evaluated again for every element, and naming it in an earlier
    ``select`` does not help once a filter is pushed through. On long texts that would be quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_nested_literal(value: Any, sql_type: DataType | str) -> Column:
    """A literal of nested lists and dicts. It travels as one text, where ``lit`` builds a column per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def coalesce_to_empty(items: Column) -> Column:
    """The array, or an empty one for null."""
    return F.coalesce(items, F.array())


def take_first(items: Column, count: int | Column | None) -> Column:
    """The first ``count`` elements, or all of them for ``None``. A null array counts as empty."""
    return coalesce_to_empty(items if count is None else F.slice(items, 1, count))


def array_sum(values: Column) -> Column:
    """The sum of the elements as a double; 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def l2_norm(values: Column) -> Column:
    """The square root of the sum of the squared elements."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value * value)
    )


def array_mean(values: Column) -> Column:
    """The mean of the non-null elements; null if there are none."""
    present = F.array_compact(values)
    return F.try_divide(array_sum(present), F.array_size(present))


def array_value_counts(items: Column) -> Column:
    """A struct of the distinct ``items``, none of which may be null, in ascending order, and their ``counts``."""

    def runs(ordered: Column) -> Column:
        is_last = F.transform(
            ordered, lambda item, i: F.when(~item.eqNullSafe(F.get(ordered, i + 1)), i)
        )
        return let(
            F.array_compact(is_last),
            lambda ends: F.struct(
                F.transform(ends, lambda end: F.get(ordered, end)).alias("items"),
                F.transform(
                    ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                ).alias("counts"),
            ),
        )

    return let(F.sort_array(items), runs)
