"""The two supported table layouts and their mapping to the canonical event schema.

A *flat* table has one scalar column per attribute. A nested *export* has structs, a parameter array
and one shard per day. Operators work only on canonical events, which have these columns:

    event_date          shard date in an export; UTC date of the event in a flat table
    event_micros        event time, in microseconds since the Unix epoch
    event_name          event type
    event_id            a flat table's id; for an export, which has none, the composite event key
    login_id, cookie_id user identifiers; in a flat table, all sessions share an empty cookie id
    user_key            login id, falling back to the cookie id
    first_touch_micros  when the cookie was first seen
    session_id          source session id; in an export, unique only together with the cookie id
    in_session          whether the row has both a session id and a cookie id
    engaged             whether the row marks its session as engaged
    page, source, device, browser, country, state, platform
    params              parameter array, for use with `clickloom.functions.params`
    item_categories     one entry per product in the event
    transaction_id, value_usd

Missing columns become typed nulls. Column pruning means Spark reads only the fields a query uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    date_add,
    lit,
    struct,
    timestamp_diff,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DateType, StructType, TimestampType

from clickloom.conventions import ENGAGED_PARAM, PAGE_PARAM, SESSION_ID_PARAM
from clickloom.dates import DateWindow
from clickloom.functions.params import event_param
from clickloom.functions.times import DAY, event_time, shard_date, utc_day
from clickloom.functions.values import (
    ColumnLike,
    as_column,
    is_missing,
    resolve_identity,
)
from clickloom.sources.schemas import (
    PARAMS_TYPE,
    SchemaError,
    missing_fields,
    field_type,
)

# The numeric column comes first in both keys because sorts compare a prefix of the first column.
SESSION_KEY = ("session_id", "cookie_id")
EVENT_KEY = ("event_micros", "cookie_id", "event_name", "session_id")


class Layout(Enum):
    """A table layout and the required columns that identify it."""

    EXPORT = (
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "event_params",
    )
    FLAT = ("created_at", "event_type", "session_id")


def detect_layout(schema: StructType) -> Layout:
    """Detect the layout from the schema, raising `SchemaError` if neither layout matches."""
    missing_by_layout = {
        layout: missing_fields(schema, layout.value) for layout in Layout
    }
    for layout, missing in missing_by_layout.items():
        if not missing:
            return layout
    raise SchemaError(
        f"Not an event table: as a nested export it lacks {', '.join(missing_by_layout[Layout.EXPORT])}; "
        f"as a flat table it lacks {', '.join(missing_by_layout[Layout.FLAT])}"
    )


def project_fields(table: DataFrame, columns: Mapping[str, ColumnLike]) -> DataFrame:
    """Select and alias columns, nested fields or expressions to map a table to a layout."""
    return table.select(
        *[as_column(value).alias(name) for name, value in columns.items()]
    )


def filter_window(table: DataFrame, window: DateWindow) -> DataFrame:
    """Filter a flat table or an export to the rows within the date window.

    The source column is compared with literals of the same type, which allows partition pruning
    and predicate pushdown to the Parquet reader.
    """
    start_str = window.start.isoformat()
    end_str = window.end.isoformat()
    if detect_layout(table.schema) is Layout.EXPORT:
        data_type = table.schema["event_date"].dataType
        if not isinstance(data_type, DateType):
            start_str = start_str.replace("-", "")
            end_str = end_str.replace("-", "")
        bounds = lit(start_str).cast(data_type), lit(end_str).cast(data_type)
        return table.filter(col("event_date").between(*bounds))

    data_type = table.schema["created_at"].dataType
    created_at = col("created_at")
    start = lit(start_str).cast("date")
    end_exclusive = date_add(lit(end_str).cast("date"), 1)
    return table.filter(
        (created_at >= _midnight(start, data_type))
        & (created_at < _midnight(end_exclusive, data_type))
    )


def canonical_events(table: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Map each row of a batch or streaming DataFrame in either layout to a canonical event."""
    rows = table if window is None else filter_window(table, window)
    return rows.select(*canonical_columns(table.schema).values())


def session_rows(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return canonical events that belong to a session and have no nulls in `required_cols`."""
    # Spark expands a null check on a parameter into one per nesting level; `dropna` avoids this.
    return events.dropna(subset=[*SESSION_KEY, *required_cols])


def normalize_events(table: DataFrame) -> DataFrame:
    """Convert either layout to an eight-column flat table, for tools that only read flat tables.

    An export has no event id, so `id` holds the page, falling back to the event name.
    """
    is_export = detect_layout(table.schema) is Layout.EXPORT
    id_col = (
        coalesce("page", "event_name") if is_export else col("event_id").cast("string")
    )
    return project_fields(
        canonical_events(table),
        {
            "created_at": event_time("event_micros"),
            "user_id": col("user_key").cast("string"),
            "session_id": col("session_id").cast("string"),
            "id": id_col,
            "event_type": "event_name",
            "browser": "browser",
            "traffic_source": "source",
            "state": "state",
        },
    )


@lru_cache(maxsize=32)
def canonical_columns(schema: StructType) -> Mapping[str, Column]:
    """Return the expression for each canonical column, given the source schema."""
    build_columns = (
        _export_columns if detect_layout(schema) is Layout.EXPORT else _flat_columns
    )
    return {name: column.alias(name) for name, column in build_columns(schema).items()}


def _export_columns(schema: StructType) -> dict[str, Column]:
    login_id = _optional_column(schema, "user_id")
    cookie_id = col("user_pseudo_id")
    session_id = event_param(SESSION_ID_PARAM, "int", "event_params")
    engaged_str = event_param(ENGAGED_PARAM, "string", "event_params")
    engaged_int = event_param(ENGAGED_PARAM, "int", "event_params")
    is_date_type = isinstance(schema["event_date"].dataType, DateType)
    return {
        "event_date": col("event_date") if is_date_type else shard_date("event_date"),
        "event_micros": col("event_timestamp"),
        "event_name": col("event_name"),
        "event_id": struct(
            "event_timestamp", cookie_id, "event_name", session_id.alias("session")
        ),
        "login_id": login_id,
        "cookie_id": cookie_id,
        "user_key": resolve_identity(login_id, cookie_id),
        "first_touch_micros": _optional_column(
            schema, "user_first_touch_timestamp", kind="bigint"
        ),
        "session_id": session_id,
        "in_session": cookie_id.isNotNull() & session_id.isNotNull(),
        "engaged": engaged_str.eqNullSafe("1") | engaged_int.eqNullSafe(1),
        "page": event_param(PAGE_PARAM, "string", "event_params"),
        "source": _optional_column(schema, "traffic_source.source"),
        "device": _optional_column(schema, "device.category"),
        "browser": _optional_column(schema, "device.web_info.browser"),
        "country": _optional_column(schema, "geo.country"),
        "state": _optional_column(schema, "geo.state", "geo.region"),
        "platform": _optional_column(schema, "platform"),
        "params": col("event_params"),
        "item_categories": _item_categories(schema),
        "transaction_id": _optional_column(schema, "ecommerce.transaction_id"),
        "value_usd": _optional_column(schema, "event_value_in_usd", kind="double"),
    }


def _flat_columns(schema: StructType) -> dict[str, Column]:
    event_micros = _epoch_micros(col("created_at"), schema["created_at"].dataType)
    login_id = _optional_column(schema, "user_id")
    in_session = ~is_missing("session_id")
    return {
        "event_date": utc_day(event_micros),
        "event_micros": event_micros,
        "event_name": col("event_type"),
        "event_id": _optional_column(schema, "id"),
        "login_id": login_id,
        "cookie_id": when(in_session, ""),
        "user_key": login_id,
        "first_touch_micros": lit(None).cast("bigint"),
        "session_id": col("session_id"),
        "in_session": in_session,
        "engaged": lit(False),
        "page": _optional_column(schema, "uri"),
        "source": _optional_column(schema, "traffic_source"),
        "device": _optional_column(schema, "device"),
        "browser": _optional_column(schema, "browser"),
        "country": _optional_column(schema, "country"),
        "state": _optional_column(schema, "state"),
        "platform": _optional_column(schema, "platform"),
        "params": lit(None).cast(PARAMS_TYPE),
        "item_categories": _item_categories(schema),
        "transaction_id": _optional_column(schema, "transaction_id"),
        "value_usd": _optional_column(schema, "value_usd", kind="double"),
    }


def _optional_column(schema: StructType, *paths: str, kind: str = "string") -> Column:
    """Return the column at the first path found in the schema, or a null of type `kind`."""
    for path in paths:
        if field_type(schema, path) is not None:
            return col(path)
    return lit(None).cast(kind)


def _item_categories(schema: StructType) -> Column:
    items_type = field_type(schema, "items")
    if not isinstance(items_type, ArrayType):
        return lit(None).cast("array<string>")
    if field_type(items_type.elementType, "item_category") is None:
        return array_repeat(lit(None).cast("string"), array_size("items"))
    return col("items.item_category")


def _epoch_micros(timestamp: Column, kind: DataType) -> Column:
    """Convert to epoch microseconds, treating dates and timezone-naive timestamps as UTC."""
    if isinstance(kind, TimestampType):
        return unix_micros(timestamp)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_diff("MICROSECOND", epoch, timestamp.cast("timestamp_ntz"))


def _midnight(day: Column, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return event_time(unix_date(day) * DAY)
    return day.cast("timestamp_ntz")
