"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_TIME = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAMS_TYPE = ArrayType(
    _struct(
        key=_TEXT,
        value=_struct(
            string_value=_TEXT,
            int_value=_INTEGER,
            float_value=_NUMBER,
            double_value=_NUMBER,
        ),
    )
)

EXPORT_SCHEMA = _struct(
    event_date=_TEXT,
    event_timestamp=_INTEGER,
    event_name=_TEXT,
    user_id=_TEXT,
    user_pseudo_id=_TEXT,
    user_first_touch_timestamp=_INTEGER,
    event_params=PARAMS_TYPE,
    items=ArrayType(_struct(item_id=_TEXT, item_category=_TEXT)),
    device=_struct(category=_TEXT, web_info=_struct(browser=_TEXT)),
    traffic_source=_struct(source=_TEXT),
    geo=_struct(country=_TEXT, state=_TEXT),
    platform=_TEXT,
    ecommerce=_struct(transaction_id=_TEXT),
    event_value_in_usd=_NUMBER,
)

FLAT_SCHEMA = _struct(
    id=_INTEGER,
    created_at=_TIME,
    user_id=_INTEGER,
    session_id=_TEXT,
    sequence_number=_INTEGER,
    event_type=_TEXT,
    uri=_TEXT,
    browser=_TEXT,
    traffic_source=_TEXT,
    state=_TEXT,
)

FIELD_DESCRIPTION = _struct(
    field=_TEXT, present=BooleanType(), data_type=_TEXT, ordinal=IntegerType()
)


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def field_type(schema: StructType, path: str) -> DataType | None:
    """Return the data type at a dotted struct path, or None if the schema has no such path."""
    data_type: DataType = schema
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def describe_field(
    schema: StructType, path: str
) -> tuple[str, bool, str | None, int | None]:
    """Return a `FIELD_DESCRIPTION` row: path, presence, type and 1-based column ordinal."""
    data_type = field_type(schema, path)
    if data_type is None:
        return path, False, None, None
    type_name = (
        "array" if isinstance(data_type, ArrayType) else data_type.simpleString()
    )
    return path, True, type_name, schema.names.index(path.partition(".")[0]) + 1


def missing_fields(schema: StructType, paths: Iterable[str]) -> list[str]:
    return [path for path in paths if field_type(schema, path) is None]


def require_fields(schema: StructType, paths: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any paths missing from the schema."""
    if missing := missing_fields(schema, paths):
        raise SchemaError(f"The table lacks these columns: {', '.join(missing)}")
