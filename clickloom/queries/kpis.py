"""KPI queries for the shop dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.dates import DateWindow
from clickloom.operators import kpis, sketches
from clickloom.operators.rollups import daily_activity, session_table, user_table
from clickloom.queries.datasets import Datasets
from clickloom.runtime import new_temp_path
from clickloom.sources.parquet import write_and_reload


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user, session and engagement metrics."""
    events = Datasets(spark, data_dir).events()
    return kpis.daily_series(daily_activity(events), DateWindow.spanning(events))


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily user and session counts: minimum, maximum and weekday versus weekend."""
    return kpis.daily_profile(daily_series(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, rolling WAU and MAU, and stickiness for each day."""
    events = Datasets(spark, data_dir).events()
    return kpis.rolling_active_users(user_table(events), DateWindow.spanning(events))


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly session totals across counting methods."""
    return kpis.session_totals(daily_activity(Datasets(spark, data_dir).events()))


def top_pages_and_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten pages and top ten events by volume."""
    return kpis.top_pages_and_events(Datasets(spark, data_dir).events())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per day and device, then estimate active users from them."""
    daily = sketches.daily_user_sketches(Datasets(spark, data_dir).events(), "device")
    return sketches.approx_active_users(
        write_and_reload(daily, new_temp_path(spark, "sketches")), "device"
    )


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least 0.5% of all rows, using a fixed-size frequent-items sketch."""
    return sketches.approx_top_pages(Datasets(spark, data_dir).events())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session size and duration per device."""
    sessions = session_table(Datasets(spark, data_dir).events(), dimensions=["device"])
    return sketches.approx_session_quantiles(sessions, "device")
