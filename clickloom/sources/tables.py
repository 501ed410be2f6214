"""Readers for event tables in any supported location and storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.dates import DateWindow
from clickloom.sources.incremental import IncrementalTable
from clickloom.sources.layouts import filter_window
from clickloom.sources.shards import (
    SHARD_COLUMN,
    in_window,
    scan_daily_shards,
    shard_folders,
)


def scan_events(
    spark: SparkSession, source: str, window: DateWindow | None = None
) -> DataFrame:
    """Read an event table in its source schema, optionally filtered to a date window.

    `source` is a catalog table, a Parquet file, folder or glob, a folder of daily shards, or
    an export maintained by this library's delivery jobs.
    """
    df = _read_source(spark, source, window)
    return df if window is None else filter_window(df, window)


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as Parquet if it looks like a path, otherwise as a catalog table."""
    return spark.read.parquet(source) if _is_path(source) else spark.table(source)


def _is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet")


def _read_source(
    spark: SparkSession, source: str, window: DateWindow | None
) -> DataFrame:
    if _is_path(source):
        table = IncrementalTable(spark, source)
        if table.partition_by == SHARD_COLUMN:
            return table.read(day for day in table.folders if in_window(day, window))
        if table.exists:
            return table.read()
        if shard_folders(spark, source):
            return scan_daily_shards(spark, source, window)
    return read_table(spark, source)
