"""Streaming session aggregation and daily funnel metrics over out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.functions.aggregates import earliest_value
from clickloom.operators.funnels import step_totals
from clickloom.operators.rollups import step_column, step_flag, step_label
from clickloom.runtime import cached
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import FLAT_SCHEMA
from clickloom.streaming.first_days import collect_distinct_days, upsert_by_first_day
from clickloom.streaming.job import StreamingJob


class SessionFunnel(StreamingJob):
    """Counts a flat event table's sessions containing each funnel step, by start date and segment.

    A late event can move a session's start earlier, changing both its start date and its segment.
    Sessions are held in keyed state, which emits those updated by each micro-batch. They are stored
    partitioned by start date, and the funnel is recomputed only for the affected dates.
    """

    schema = FLAT_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        steps: Sequence[str],
        dimension: str = "source",
    ):
        super().__init__(spark, root)
        self.steps, self.dimension = steps, dimension

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_events = canonical_events(stream_df).filter(
            col("event_micros").isNotNull()
        )
        return timestamped_events.groupBy("session_id").agg(
            collect_distinct_days(),
            earliest_value(self.dimension).alias("segment"),
            *[F.max(step_flag(step)).alias(step_column(step)) for step in self.steps],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_table = self.table("sessions", "start_date")
        with cached(batch_df):
            upsert_by_first_day(sessions_table, batch_df, "session_id")
        self.table("funnel").follow([sessions_table], self._funnel)

    def read(self) -> DataFrame:
        return self.stored("funnel")

    def _funnel(self, sessions: DataFrame) -> DataFrame:
        totals = step_totals(sessions, self.steps, ["start_date", "segment"])
        return totals.withColumnsRenamed(
            {step_column(step): f"{step_label(step)}_sessions" for step in self.steps}
        )
