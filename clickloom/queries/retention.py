"""Retention, activation, paid conversion and churn queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.dates import DateWindow
from clickloom.operators import lifecycle, retention
from clickloom.operators.identity import apply_stitched_identities, stitch_identities
from clickloom.operators.rollups import compact_events, user_table
from clickloom.queries.datasets import EXPORTS, PRODUCT, Datasets
from clickloom.relational import union_with_label
from clickloom.runtime import materialize


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shop users to daily and weekly first-touch cohorts, excluding stale cookies."""
    cohorts, _ = _shop_cohorts(spark, data_dir)
    return cohorts.drop("first_touch_micros", "active_dates")


def daily_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's full retention matrix by first-touch day."""
    matrix = retention.cohort_retention(*_shop_cohorts(spark, data_dir), unit="day")
    column_renames = {"cohort": "cohort_date", "offset": "day_offset"}
    return matrix.drop("observed").withColumnsRenamed(column_renames)


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's weekly retention by first-touch source."""
    cohorts, window = _shop_cohorts(spark, data_dir, ["source"])
    by_source = retention.retention_by_segment(cohorts, window, "source")
    return by_source.withColumnRenamed("offset", "week_offset")


def retention_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the subscription product's weekly retention by cookie, user and stitched identity."""
    key_cols = ["event_date", "login_id", "cookie_id", "user_key"]
    events = compact_events(Datasets(spark, data_dir).events(PRODUCT), key_cols)
    events = materialize(events.select(*key_cols, "first_touch_micros"))
    window = DateWindow.spanning(events)
    events_by_id_type = {
        "cookie": events.withColumn("user_key", col("cookie_id")),
        "user": events,
        "person": apply_stitched_identities(events, stitch_identities(events)),
    }
    users = union_with_label(
        "counting", {name: user_table(df) for name, df in events_by_id_type.items()}
    )
    cohorts = retention.assign_cohorts(users, window)
    by_id_type = retention.retention_by_segment(cohorts, window, "counting")
    return by_id_type.withColumnRenamed("offset", "week_offset")


def repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop's buyers and repeat buyers."""
    return retention.repeat_purchase(Datasets(spark, data_dir).events())


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from first touch to first purchase, by first-purchase month."""
    return retention.time_to_first_purchase(Datasets(spark, data_dir).events())


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of signed-up users who activate within a week, if activation is tracked."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EXPORTS, lambda name: lifecycle.activation_rate(_user_journeys(datasets, name))
    )


def trial_to_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial-to-paid conversion rate and time to convert, per plan."""
    return lifecycle.trial_to_paid(_user_journeys(Datasets(spark, data_dir), PRODUCT))


def churn_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber cancellation rate and most common reason, per plan."""
    return lifecycle.churn_proxy(_user_journeys(Datasets(spark, data_dir), PRODUCT))


def _user_journeys(datasets: Datasets, name: str) -> DataFrame:
    return lifecycle.user_journeys(datasets.events(name), datasets.roles())


def _shop_cohorts(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ()
) -> tuple[DataFrame, DateWindow]:
    events = Datasets(spark, data_dir).events()
    window = DateWindow.spanning(events)
    return retention.assign_cohorts(user_table(events, dimensions), window), window
