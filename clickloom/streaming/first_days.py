"""Tables with one row per key, partitioned by a first-seen date that late events can change.

The stream's keyed state tracks the dates on which each key was seen. The key's stored row must be
in one of those partitions, so lookups never need a full table scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, collect_set, explode

from clickloom.relational import key_columns, null_safe_anti_join
from clickloom.sources.incremental import IncrementalTable


def collect_distinct_days() -> Column:
    """Aggregate distinct event dates into `days`, whose size is bounded by the date range."""
    return collect_set("event_date").alias("days")


def upsert_by_first_day(table: IncrementalTable, updates: DataFrame, key: str) -> None:
    """Upsert each row into the partition of its earliest `days` entry, replacing its old row."""
    partition_col = table.partition_by
    df = updates.withColumn(partition_col, array_min("days"))
    partitions = table.partitions_of(df) if table.exists else set()
    if partitions:
        # Keys missing from their target partition are new or moved. Only they need a wider scan.
        unmatched = null_safe_anti_join(
            df, key_columns(table.read(partitions), [key]), [key]
        )
        partitions |= table.partitions_of(
            unmatched.select(explode("days").alias(partition_col))
        )
    table.upsert(df.drop("days"), [key], within=partitions)
