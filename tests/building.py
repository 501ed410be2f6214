"""Builders for small event tables. All users, sites and orders in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import EXPORT_SCHEMA, FLAT_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Test dates and timestamps are offsets from this Monday.
MONDAY = datetime(2026, 6, 1, tzinfo=UTC)

LINES_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("delivered_at", "timestamp")
    .add("payload", "string")
)


def on(day_offset: int) -> date:
    return (MONDAY + timedelta(days=day_offset)).date()


def micros(day: float = 0, second: float = 0) -> int:
    return (MONDAY + timedelta(days=day, seconds=second) - EPOCH) // timedelta(
        microseconds=1
    )


def make_param(key: str | None, value: str | int | float | None) -> dict:
    value_field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {value_field: value} if value_field else None}


def make_export_row(
    name: str | None,
    cookie: str | None = "c1",
    session: int | None = 1,
    day: int = 0,
    second: float | None = 0,
    *,
    page: str | None = None,
    source: str | None = None,
    params: dict | None = None,
    **overrides,
) -> dict:
    """Build a nested export row in the shard for `day`. `second=None` gives a null timestamp."""
    base_params = {"ga_session_id": session, "page_location": page}
    event_params = {
        key: value for key, value in base_params.items() if value is not None
    } | (params or {})
    return {
        "event_date": on(day).strftime("%Y%m%d"),
        "event_timestamp": None if second is None else micros(day, second),
        "event_name": name,
        "user_pseudo_id": cookie,
        "event_params": [make_param(key, value) for key, value in event_params.items()],
        "traffic_source": {"source": source},
        **overrides,
    }


def visit(
    event_names: Iterable[str],
    cookie: str = "c1",
    session: int = 1,
    day: int = 0,
    **kwargs,
) -> list:
    """Build the export rows for one session, with events one second apart."""
    return [
        make_export_row(name, cookie, session, day, second, **kwargs)
        for second, name in enumerate(event_names)
    ]


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_rows(
    path: Path, rows: Iterable[dict], schema: StructType = EXPORT_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return _create_dataframe(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    )


def export_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _create_dataframe(spark, rows, EXPORT_SCHEMA)


def flat_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _create_dataframe(spark, rows, FLAT_SCHEMA)


def lines_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _create_dataframe(spark, rows, LINES_SCHEMA)


def make_events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return canonical_events(export_table(spark, rows))


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each Parquet part file under `folder` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}


def _create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)
