"""Parquet write helpers. Existing directories are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    prepartitioned_df: DataFrame | None = None,
) -> None:
    """Write `rows` to a new directory, partitioned by `partition_by` if given.

    Rebalancing writes a small partition as a single file and splits a large one across tasks.
    `prepartitioned_df` holds extra rows from identically partitioned files, which need no shuffle.

    Sets `MAX_OPEN_FILES_SETTING`, unless already configured, so that a task can write to several
    partitions at once. Spark would otherwise sort each task's rows first, which may spill to disk.
    """
    if partition_by is not None:
        rows = rows.hint("rebalance", partition_by)
        if rows.sparkSession.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
            rows.sparkSession.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    if prepartitioned_df is not None:
        rows = rows.unionByName(prepartitioned_df)
    rows.write.parquet(path, partitionBy=partition_by)


def write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a new directory and read them back."""
    write_parquet(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
