"""Parsing of export events delivered as JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from clickloom.functions.json_text import parse_json_object
from clickloom.functions.times import strict_date
from clickloom.functions.values import parse_integer
from clickloom.sources.schemas import EXPORT_SCHEMA, require_fields

LINE_COLUMNS = ("line_id", "file_name", "delivered_at", "payload")
LOADED = "loaded"


def parse_export_lines(
    lines: DataFrame, schema: StructType = EXPORT_SCHEMA
) -> DataFrame:
    """Parse each line, adding a `status` and, if the status is 'loaded', an `event` struct.

    Invalid lines get the first applicable status of 'malformed' (not a single complete JSON object
    with the export's nesting), 'bad_date' and 'bad_timestamp'. Quoted numbers are accepted and
    unknown fields are dropped. Any other missing field or invalid numeric value becomes null.
    """
    require_fields(lines.schema, LINE_COLUMNS)
    # Exploding a single-element array makes the parsed struct a plain column, so the optimizer
    # cannot duplicate the JSON parsing in each downstream filter and projection.
    parse_expr = explode(
        array(parse_json_object("payload", _with_string_leaves(schema)))
    )
    raw_event = col("text")
    parsed_df = lines.select(*LINE_COLUMNS, parse_expr.alias("text")).withColumn(
        "status", _parse_status(raw_event)
    )
    event = when(col("status") == LOADED, raw_event.try_cast(schema))
    return parsed_df.select(*LINE_COLUMNS, "status", event.alias("event"))


def _parse_status(raw_event: Column) -> Column:
    return (
        when(raw_event.isNull(), "malformed")
        .when(strict_date(raw_event["event_date"]).isNull(), "bad_date")
        .when(parse_integer(raw_event["event_timestamp"]).isNull(), "bad_timestamp")
        .otherwise(LOADED)
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with string, so both quoted and unquoted numbers parse."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()
