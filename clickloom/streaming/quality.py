"""Streaming data quality jobs: the daily quality gate and event deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl

from clickloom.functions.times import utc_day
from clickloom.operators import quality
from clickloom.runtime import cached
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import EXPORT_SCHEMA, FLAT_SCHEMA
from clickloom.streaming.job import StreamingJob


class DailyQualityGate(StreamingJob):
    """Maintains daily `quality_gate` metrics for a flat event table."""

    schema = FLAT_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return canonical_events(stream_df).select(
            "event_date", "event_id", "session_id", "user_key"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        gate_table = self.table("gate")
        if batch_id > gate_table.progress.get("batch_id", -1):
            with cached(batch_df):
                counts = batch_df.groupBy("event_date").agg(
                    *quality.missing_key_counts()
                )
                updates = counts.unionByName(
                    self._recount_ids(batch_df), allowMissingColumns=True
                )
                gate_table.fold(
                    _merge_daily_counts(updates),
                    _merge_daily_counts,
                    {"batch_id": batch_id},
                )

    def read(self) -> DataFrame:
        return quality.with_duplicate_rate(self.stored("gate"))

    def _recount_ids(self, batch_df: DataFrame) -> DataFrame:
        """Insert the batch's new event IDs and return cumulative `distinct_ids` for its dates."""
        ids_table = self.table("ids", "event_date")
        ids = batch_df.select("event_date", "event_id").filter(
            col("event_id").isNotNull()
        )
        ids_table.insert_new(ids.distinct(), ids.columns)
        ids_by_date = ids_table.read(ids_table.partitions_of(ids)).groupBy("event_date")
        return ids_by_date.agg(count("*").alias("distinct_ids"))


def _merge_daily_counts(days: DataFrame) -> DataFrame:
    """Sum row counts per date. `distinct_ids` is cumulative, so its max is the latest value."""
    return days.groupBy("event_date").agg(
        *[
            F.sum(name).alias(name)
            for name in days.drop("event_date", "distinct_ids").columns
        ],
        nvl(F.max("distinct_ids"), lit(0)).alias("distinct_ids"),
    )


class Deduplicator(StreamingJob):
    """Deduplicates export events, no matter how often or how late they are redelivered."""

    schema = EXPORT_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Duplicates can arrive in different shards but share an event timestamp. Partitioning by
        # its date limits the search for earlier copies to the partitions that the batch touches.
        return stream_df.withColumn("happened_on", utc_day("event_timestamp"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events_table = self.table("events", "happened_on")
        events_table.insert_new(
            quality.deduplicate(batch_df), quality.event_key(self.schema)
        )

    def read(self) -> DataFrame:
        return self.stored("events").drop("happened_on")
