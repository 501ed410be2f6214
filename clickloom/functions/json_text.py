"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from clickloom.functions.values import ColumnLike

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_object(text: ColumnLike, schema: StructType | MapType) -> Column:
    """Parse `text`, returning null unless it is exactly one complete JSON object.

    `from_json` ignores trailing content and returns partial results for malformed input. To detect
    both, the text is wrapped in an envelope that ends with its checksum. The parser only reads that
    checksum without error after consuming the entire text. Input that closes the envelope's array
    and opens another is rejected by checking the envelope's key count.
    """
    checksum = xxhash64(text)
    parts = [
        lit('{"body":['),
        text,
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    ]
    envelope = concat(*parts)
    envelope_schema = (
        StructType()
        .add("body", ArrayType(schema))
        .add("seal", "long")
        .add("error", "string")
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (parsed["seal"] == checksum)
        is_valid &= array_size(json_object_keys(envelope)) == 2
        return when(
            is_valid & (array_size(parsed["body"]) == 1), get(parsed["body"], 0)
        )

    # Bind the parsed envelope to a lambda variable to avoid reparsing it on each field access.
    return get(
        transform(
            array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_json_map(text: ColumnLike) -> Column:
    """Parse a JSON object into a map of top-level keys to string values."""
    return parse_json_object(text, MapType(StringType(), StringType()))
