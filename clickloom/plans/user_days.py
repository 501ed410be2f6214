"""The per-user daily activity table, updated incrementally without rereading processed shards."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickloom.conventions import PURCHASE
from clickloom.functions.times import event_time, utc_day
from clickloom.functions.values import is_event
from clickloom.sources.incremental import IncrementalTable
from clickloom.sources.layouts import canonical_events
from clickloom.sources.shards import SHARD_COLUMN


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and UTC event date, regardless of shard."""
    valid_events = events.filter(
        col("user_key").isNotNull() & col("event_micros").isNotNull()
    )
    return _aggregate_user_days(
        valid_events.select(
            "user_key",
            utc_day("event_micros").alias("activity_date"),
            lit(1).alias("events"),
            is_event(PURCHASE).cast("int").alias("purchases"),
            event_time("event_micros").alias("first_at"),
            event_time("event_micros").alias("last_at"),
        )
    )


def monthly_batches(export: DataFrame) -> list[list[str]]:
    """Group an export's shard names into one batch per calendar month, oldest first."""
    rows = export.select(col(SHARD_COLUMN).cast("string")).distinct().collect()
    shards = sorted(shard for (shard,) in rows)
    return [list(batch) for _, batch in groupby(shards, key=lambda shard: shard[:-2])]


class UserDayTable:
    """The persisted `user_days` aggregate of all shards processed so far.

    Processed shard names are committed together with the rows, so no shard is double-counted,
    even if it is resubmitted or an earlier attempt failed partway.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = IncrementalTable(spark, root, "activity_date")

    @property
    def shards_done(self) -> list[str]:
        return self._table.progress.get("shards_done", [])

    def read(self) -> DataFrame:
        return self._table.read()

    def fold(self, export: DataFrame, shards: list[str]) -> None:
        """Merge the given shards, which must be complete. Rewrites only affected date partitions."""
        new_shards = sorted(set(shards) - set(self.shards_done))
        if new_shards or not self._table.exists:
            rows = user_days(
                canonical_events(export.filter(col(SHARD_COLUMN).isin(new_shards)))
            )
            progress = {"shards_done": sorted([*self.shards_done, *new_shards])}
            self._table.fold(rows, _aggregate_user_days, progress)

    def refresh(self, export: DataFrame) -> None:
        """Merge all unprocessed shards in monthly batches."""
        pending = export.filter(~col(SHARD_COLUMN).isin(self.shards_done))
        for shards in monthly_batches(pending) or [[]]:
            self.fold(export, shards)


def _aggregate_user_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_key", "activity_date").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
