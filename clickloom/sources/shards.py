"""Reading and writing nested exports as daily shards, with one directory per day."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.dates import DateWindow
from clickloom.relational import literal_rows
from clickloom.sources.files import Folder
from clickloom.sources.parquet import write_parquet
from clickloom.sources.schemas import EXPORT_SCHEMA

SHARD_COLUMN = "event_date"

# Matches a partition directory (event_date=20260601) or a daily table (events_20260601).
_SHARD_FOLDER_PATTERN = re.compile(rf"(?:{SHARD_COLUMN}=|events_)([0-9]{{8}})")


def shard_name(day: date) -> str:
    return day.isoformat().replace("-", "")


def in_window(shard: str, window: DateWindow | None) -> bool:
    return window is None or shard_name(window.start) <= shard <= shard_name(window.end)


def write_daily_shards(export_df: DataFrame, root: str) -> None:
    """Write an export to a new directory partitioned by day, preserving its nested schema."""
    write_parquet(export_df, root, partition_by=SHARD_COLUMN)


def shard_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the path of every shard under `root`, keyed by its `YYYYMMDD` name."""
    folder = Folder(spark, root)
    matches = map(_SHARD_FOLDER_PATTERN.fullmatch, folder.names("event*"))
    return {match[1]: f"{folder.path}/{match[0]}" for match in matches if match}


def scan_daily_shards(
    spark: SparkSession,
    root: str,
    window: DateWindow | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the shards within the date window, without listing or opening files in other shards.

    Days without a shard are skipped. If no schema is given, it comes from the latest shard read.
    """
    paths = [
        path
        for shard, path in shard_folders(spark, root).items()
        if in_window(shard, window)
    ]
    if not paths:
        return literal_rows(spark, [], schema or EXPORT_SCHEMA)
    schema = schema or _shard_schema(spark, paths[-1])
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(*schema.names)
    )


def _shard_schema(spark: SparkSession, path: str) -> StructType:
    file_schema = spark.read.parquet(path).schema
    if SHARD_COLUMN in file_schema.names:
        return file_schema
    return StructType([EXPORT_SCHEMA[SHARD_COLUMN], *file_schema.fields])
