"""Streaming counts of an export's daily active users, new users and purchasers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, count, count_if, isnull

from clickloom.conventions import PURCHASE
from clickloom.functions.aggregates import count_distinct_where
from clickloom.functions.values import is_event
from clickloom.runtime import cached
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.streaming.first_days import collect_distinct_days, upsert_by_first_day
from clickloom.streaming.job import StreamingJob


class DailyActiveUsers(StreamingJob):
    """Maintains daily counts of distinct active users, new users and purchasers.

    Backed by two date-partitioned tables: user activity and first-seen dates. A user's first-seen
    date comes from the stream's keyed state, so each micro-batch reads and writes only the affected
    partitions.
    """

    schema = EXPORT_SCHEMA
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit each batch's activity rows, plus one row per user with all their `days` so far."""
        identified_events = canonical_events(stream_df).filter(
            col("user_key").isNotNull()
        )
        activity = identified_events.select(
            "event_date", "user_key", is_event(PURCHASE).alias("bought")
        )
        users = activity.groupBy("user_key").agg(collect_distinct_days())
        return activity.unionByName(users, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_table = self.table("user_days", "event_date")
        first_seen_table = self.table("first_days", "event_date")
        with cached(batch_df.distinct()) as deduped_df:
            activity = deduped_df.filter(isnull("days")).drop("days")
            activity_table.insert_new(activity, activity.columns)
            users = deduped_df.dropna(subset="days").withColumn(
                "event_date", array_min("days")
            )
            # A user's first-seen date can only have changed to a date present in this batch.
            first_seen_updates = users.join(
                activity, ["user_key", "event_date"], "left_semi"
            )
            upsert_by_first_day(
                first_seen_table,
                first_seen_updates.select("user_key", "days"),
                "user_key",
            )
        self.table("daily").follow(
            [activity_table, first_seen_table], _daily_user_metrics
        )

    def read(self) -> DataFrame:
        return self.stored("daily")


def _daily_user_metrics(seen: DataFrame, first: DataFrame) -> DataFrame:
    daily_counts = seen.groupBy("event_date").agg(
        count_distinct_where("user_key").alias("active_users"),
        count_if("bought").alias("purchasers"),
    )
    new_users = first.groupBy("event_date").agg(count("*").alias("new_users"))
    metrics = daily_counts.join(new_users, "event_date", "left").fillna(0)
    return metrics.select("event_date", "active_users", "new_users", "purchasers")
