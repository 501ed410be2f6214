"""Lookups in the `params` column, an array of key-value structs with four typed value fields.

Duplicate keys prevent converting the array to a map, so lookups return the first match. Indexing
by position instead of using a higher-order function preserves codegen and allows nested column
pruning, so Parquet reads only the keys and the requested value field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
)

from clickloom.conventions import VALUE_PARAM
from clickloom.functions.values import finite_or_null

NUMERIC_VALUE_TYPES = ("int", "float", "double")
PARAM_VALUE_TYPES = ("string", *NUMERIC_VALUE_TYPES)


def param_keys(params_col: str = "params") -> Column:
    """Return a row's parameter keys in array order."""
    return col(f"{params_col}.key")


def event_param(
    key: str | Column, value_type: str = "string", params_col: str = "params"
) -> Column:
    """Return the first match's `value_type` field, or null if the array, key or field is missing."""
    index = (array_position(param_keys(params_col), key) - 1).cast("int")
    return get(f"{params_col}.value.{value_type}_value", index)


def has_param(key: str | Column, params_col: str = "params") -> Column:
    """Return whether the key is present, regardless of its value. Never null."""
    return coalesce(array_contains(param_keys(params_col), key), lit(False))


def numeric_param(key: str | Column, params_col: str = "params") -> Column:
    """Return the first finite value among the parameter's integer, float and double fields."""
    return coalesce(
        *[
            finite_or_null(event_param(key, value_type, params_col))
            for value_type in NUMERIC_VALUE_TYPES
        ]
    )


def event_amount() -> Column:
    """Return the event's numeric `value` parameter, falling back to the `value_usd` column."""
    return coalesce(numeric_param(VALUE_PARAM), finite_or_null("value_usd"))
