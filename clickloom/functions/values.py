"""Scalar predicates and conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    when,
)

ColumnLike = Column | str

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def is_missing(value: ColumnLike) -> Column:
    """Return whether the value is null or an empty string. Whitespace does not count as missing."""
    return coalesce(as_column(value).cast("string") == "", lit(True))


def null_if_empty(value: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(~is_missing(value), as_column(value))


def is_event(name: str | None) -> Column:
    """Return whether `event_name` equals `name`. Returns false, not null, if either is null."""
    return lit(False) if name is None else col("event_name").eqNullSafe(name)


def resolve_identity(login_id: ColumnLike, cookie_id: ColumnLike) -> Column:
    """Return the user's login ID, falling back to the cookie ID."""
    return coalesce(login_id, cookie_id)


def list_size(values: ColumnLike) -> Column:
    """Return the array length, treating a null array as empty."""
    return coalesce(array_size(values), lit(0))


def finite_or_null(number: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(number).cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def strip_query_string(url: ColumnLike) -> Column:
    """Return the part of a URL before the first `?`."""
    return substring_index(url, "?", 1)


def site_section(url: ColumnLike) -> Column:
    """Extract the first path segment of a URL, such as `p` in `https://shop.example/p/lamp`."""
    return regexp_extract(url, r"\A(?:[A-Za-z]+://[^/?#]*)?/?([^/?#]*)", 1)
