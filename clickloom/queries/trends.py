"""Trend and anomaly detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.dates import DateWindow
from clickloom.operators import trends
from clickloom.operators.rollups import event_counts, event_param_counts
from clickloom.queries.datasets import Datasets
from clickloom.sources.history import parse_logged_metrics


def param_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges during which the shop stopped sending an expected parameter."""
    datasets = Datasets(spark, data_dir)
    return trends.param_regressions(
        event_param_counts(datasets.events()), datasets.expected_params()
    )


def volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's weekly event volume and growth."""
    events = Datasets(spark, data_dir).events()
    return trends.volume_growth(
        event_counts(events, ["event_date"]), DateWindow.spanning(events)
    )


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume of each shop event and flag spikes and drops."""
    events = Datasets(spark, data_dir).events()
    counts = event_counts(events, ["event_name", "event_date"])
    return trends.daily_anomalies(counts, DateWindow.spanning(events))


def run_over_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged metric with the previous run for the same site."""
    return trends.run_over_run(
        parse_logged_metrics(Datasets(spark, data_dir).table("run_log"))
    )
