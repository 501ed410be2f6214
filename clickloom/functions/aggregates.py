"""Aggregates with constant-size buffers, so partial aggregation reduces large groups pre-shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, struct, when

from clickloom.functions.values import ColumnLike, as_column


def total(value: ColumnLike, condition: Column | None = None) -> Column:
    """Sum `value` over the matching rows, returning zero instead of null if there are none."""
    value = as_column(value) if condition is None else when(condition, as_column(value))
    return coalesce(F.sum(value), lit(0))


def count_distinct_where(value: ColumnLike, condition: Column | None = None) -> Column:
    """Return the exact count of distinct non-null values in the matching rows."""
    return count_distinct(
        value if condition is None else when(condition, as_column(value))
    )


def time_ordered_struct(
    value: ColumnLike, micros: ColumnLike = "event_micros"
) -> Column:
    """Build a sortable struct whose minimum has the earliest non-null value in its `value` field.

    Null timestamps sort last, and ties are broken by the smallest value.
    """
    value = as_column(value)
    micros = as_column(micros)
    sort_key = struct(
        micros.isNull().alias("untimed"), micros.alias("micros"), value.alias("value")
    )
    return when(value.isNotNull(), sort_key)


def earliest_value(value: ColumnLike, micros: ColumnLike = "event_micros") -> Column:
    """Return the group's earliest non-null value, regardless of row order."""
    return F.min(time_ordered_struct(value, micros))["value"]


def most_frequent(value: ColumnLike, count: ColumnLike) -> Column:
    """Return the non-null mode, given one row and count per value. Ties go to the smallest."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
