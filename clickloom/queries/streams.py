"""Streaming queries. Each processes all of a table's files and writes to a new directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries.datasets import EXPORT_COLUMN_NAMES, FLAT, SHOP, Datasets
from clickloom.runtime import new_temp_path
from clickloom.sources.layouts import canonical_events
from clickloom.streaming.quality import DailyQualityGate, Deduplicator
from clickloom.streaming.sessions import SessionFunnel
from clickloom.streaming.tracking import DailyTrackingHealth, ParamCatalogue
from clickloom.streaming.users import DailyActiveUsers


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quality gate results for the flat table."""
    job = DailyQualityGate(spark, new_temp_path(spark, "stream"))
    return job.catch_up(Datasets(spark, data_dir).path(FLAT))


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shop's event stream and return the keys of the emitted events."""
    job = Deduplicator(spark, new_temp_path(spark, "stream"))
    events = canonical_events(job.catch_up(Datasets(spark, data_dir).path(SHOP)))
    keys = events.select("cookie_id", "event_micros", "event_name", "session_id")
    return keys.withColumnsRenamed(EXPORT_COLUMN_NAMES)


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's funnel by session start date and traffic source."""
    job = SessionFunnel(
        spark, new_temp_path(spark, "stream"), ["product", "cart", "purchase"]
    )
    return job.catch_up(Datasets(spark, data_dir).path(FLAT))


def stream_tracking_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's daily tracking health score."""
    datasets = Datasets(spark, data_dir)
    job = DailyTrackingHealth(
        spark, new_temp_path(spark, "stream"), datasets.expected_params()
    )
    return job.catch_up(datasets.path(SHOP))


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop's active, new and purchasing users per day."""
    job = DailyActiveUsers(spark, new_temp_path(spark, "stream"))
    return job.catch_up(Datasets(spark, data_dir).path(SHOP))


def stream_param_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of the shop's event names and parameter keys."""
    datasets = Datasets(spark, data_dir)
    job = ParamCatalogue(
        spark, new_temp_path(spark, "stream"), datasets.expected_params()
    )
    return job.catch_up(datasets.path(SHOP))
