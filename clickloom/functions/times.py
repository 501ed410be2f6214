"""Helpers for epoch microseconds and UTC dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    datediff,
    last_day,
    lit,
    make_date,
    months_between,
    regexp_replace,
    timestamp_micros,
    trunc,
    when,
)

from clickloom.functions.values import ColumnLike, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNITS = ("day", "week", "month")


def event_time(micros: ColumnLike) -> Column:
    return timestamp_micros(micros)


def utc_day(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a UTC date."""
    micros = as_column(micros)
    epoch_days = call_function("div", micros, lit(DAY)) - (micros % DAY < 0).cast("int")
    return date_from_unix_date(epoch_days.cast("int"))


def shard_date(shard: ColumnLike) -> Column:
    """Convert a valid `YYYYMMDD` shard name to a date. Arithmetic is much cheaper than parsing."""
    date_int = as_column(shard).cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    return make_date(year, month, date_int % 100)


def strict_date(text: ColumnLike, separator: str = "") -> Column:
    """Parse exactly `YYYY`, `MM` and `DD` joined by `separator` as a date, or null if invalid."""
    text = as_column(text)
    pattern = rf"\A(?!0000)([0-9]{{4}}){separator}([0-9]{{2}}){separator}([0-9]{{2}})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")
    )


def time_bucket(day: ColumnLike, unit: str) -> Column:
    """Truncate `day` to the start of its day, week (Monday) or calendar month."""
    _check_unit(unit)
    return as_column(day) if unit == "day" else trunc(day, unit)


def bucket_end(start: ColumnLike, unit: str) -> Column:
    """Return the last day of the bucket that begins on `start`."""
    _check_unit(unit)
    return (
        last_day(start)
        if unit == "month"
        else date_add(start, 6 if unit == "week" else 0)
    )


def buckets_between(start: ColumnLike, day: ColumnLike, unit: str) -> Column:
    """Return the bucket offset of `day` from the bucket that begins on `start`."""
    bucket = time_bucket(day, unit)
    if unit == "month":
        return months_between(bucket, start).cast("int")
    return (datediff(bucket, start) / (7 if unit == "week" else 1)).cast("int")


def _check_unit(unit: str) -> None:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
