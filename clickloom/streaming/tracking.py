"""Streaming jobs for an export's tracking health and parameter catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from clickloom.functions.params import param_keys
from clickloom.functions.values import list_size
from clickloom.operators.coverage import (
    has_expected_key,
    health_score,
    evaluate_coverage,
)
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.streaming.job import StreamingJob

EVENT_PARAM_KEY = ["event_name", "param_key"]


class DailyTrackingHealth(StreamingJob):
    """Maintains a daily `health_score`. State holds two counts per date and expected parameter."""

    schema = EXPORT_SCHEMA
    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str, expected_params: DataFrame):
        super().__init__(spark, root)
        self.expected_params = expected_params

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key = col("param_key")
        has_param = has_expected_key(
            key, param_keys(), list_size("item_categories") > 0
        )
        # Group events with no expected parameters under null keys so their date is still reported.
        group_cols = [when(key.isNotNull(), col("event_name")).alias("event_name"), key]
        return (
            canonical_events(stream_df)
            .join(self.expected_params, "event_name", "left")
            .groupBy("event_date", *group_cols)
            .agg(count("*").alias("events"), count_if(has_param).alias("carrying"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("health").replace(
            health_score(evaluate_coverage(batch_df), ["event_date"])
        )

    def read(self) -> DataFrame:
        return self.stored("health")


class ParamCatalogue(StreamingJob):
    """Tracks the event count and first and last dates seen per event name and parameter key."""

    schema = EXPORT_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, expected_params: DataFrame):
        super().__init__(spark, root)
        self.expected_params = expected_params

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        param_key = explode(array_distinct(param_keys())).alias("param_key")
        event_params = canonical_events(stream_df).select(
            "event_date", "event_name", param_key
        )
        return (
            event_params.dropna(subset=EVENT_PARAM_KEY)
            .groupBy(*EVENT_PARAM_KEY)
            .agg(
                count("*").alias("events"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("catalogue").upsert(batch_df, EVENT_PARAM_KEY)

    def read(self) -> DataFrame:
        """Return the catalogue, deriving `is_expected` from the current expected parameters."""
        expected = self.expected_params.select(
            *EVENT_PARAM_KEY, lit(True).alias("is_expected")
        )
        catalogue = self.stored("catalogue").join(expected, EVENT_PARAM_KEY, "left")
        return catalogue.fillna(False, ["is_expected"])
