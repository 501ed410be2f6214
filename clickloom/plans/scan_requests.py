"""Compute the overall funnel for a batch of requested tables and date windows.

Each table is scanned once, regardless of how many requests use it or how their windows overlap.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, isnull, lag, when

from clickloom.dates import EMPTY_WINDOW, DateWindow
from clickloom.functions.aggregates import total
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.times import strict_date, time_bucket
from clickloom.operators.discovery import event_inventory
from clickloom.operators.rollups import event_counts
from clickloom.relational import union_with_label
from clickloom.sources.layouts import canonical_events
from clickloom.sources.parquet import write_and_reload
from clickloom.sources.tables import scan_events


def validate_requests(
    requests: DataFrame,
    datasets: Collection[str],
    default_dataset: str,
    default_window: DateWindow,
) -> DataFrame:
    """Apply defaults and validate each request, adding a `status` and, if rejected, a `reason`.

    A request has a `request_id` and raw `dataset`, `start_date` and `end_date` strings.
    """
    with_defaults = requests.fillna(
        {
            "dataset": default_dataset,
            "start_date": default_window.start.isoformat(),
            "end_date": default_window.end.isoformat(),
        }
    )
    start = strict_date("start_date", "-")
    end = strict_date("end_date", "-")
    is_known = col("dataset").isin(*datasets)
    reason = (
        when(~is_known, format_string("unknown dataset '%s'", "dataset"))
        .when(
            start.isNull(),
            format_string("start '%s' is no YYYY-MM-DD date", "start_date"),
        )
        .when(end.isNull(), format_string("end '%s' is no YYYY-MM-DD date", "end_date"))
    )
    return with_defaults.select(
        "request_id",
        "dataset",
        start.alias("start"),
        end.alias("end"),
        when(reason.isNull(), "done").otherwise("rejected").alias("status"),
        reason.alias("reason"),
    )


def session_counts_by_last_seen(events: DataFrame) -> DataFrame:
    """Count sessions by event, day and last-seen date, both for that event and for any event.

    A session's first occurrence in a window is the only one whose last-seen date is null or before
    the window start. Summing this small aggregate thus gives exact distinct counts for any window.
    """
    daily_counts = event_counts(events, ["session_id", "event_name", "event_date"])
    session_window = Window.partitionBy("session_id").orderBy(
        "event_date", "event_name"
    )
    session_event_window = Window.partitionBy("session_id", "event_name").orderBy(
        "event_date"
    )
    return (
        daily_counts.withColumn("session_seen", lag("event_date").over(session_window))
        .withColumn("event_seen", lag("event_date").over(session_event_window))
        .groupBy("event_name", "event_date", "session_seen", "event_seen")
        .agg(count("*").alias("sessions"), F.sum("events").alias("events"))
    )


def run_scan_requests(
    spark: SparkSession,
    requests: DataFrame,
    table_paths: Mapping[str, str],
    default_dataset: str,
    default_window: DateWindow,
    output: str,
) -> DataFrame:
    """Return the discovered steps for every request, with the share of sessions containing each.

    `table_paths` maps each allowed dataset to its location. A request that is rejected or has no
    steps produces one row with a null step. Under the new directory `output`, 'requests' holds the
    validation result for each request and 'results' is partitioned by request.
    """
    validated = validate_requests(
        requests, table_paths, default_dataset, default_window
    )
    validated = write_and_reload(validated, f"{output}/requests")
    accepted = validated.filter(col("status") == "done")

    date_ranges = (
        accepted.groupBy("dataset").agg(F.min("start"), F.max("end")).collect()
    )
    windows = {dataset: DateWindow(start, end) for dataset, start, end in date_ranges}
    session_counts = {
        dataset: session_counts_by_last_seen(
            canonical_events(scan_events(spark, table_paths[dataset], window))
        )
        for dataset, window in (windows or {default_dataset: EMPTY_WINDOW}).items()
    }
    steps = _requested_steps(union_with_label("dataset", session_counts), accepted)
    results = validated.join(steps, "request_id", "left").select(
        "request_id",
        "status",
        "step_no",
        col("event_name").alias("step"),
        "sessions",
        safe_ratio("reached", "sessions").alias("rate"),
    )
    return write_and_reload(results, f"{output}/results", partition_by="request_id")


def _requested_steps(session_counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Discover each request's steps, with per-step (`reached`) and total `sessions` counts."""
    months = expr("explode(sequence(trunc(start, 'month'), end, INTERVAL 1 MONTH))")
    in_window = (
        session_counts.withColumn("month", time_bucket("event_date", "month"))
        .join(
            requests.filter("start <= end").withColumn("month", months),
            ["dataset", "month"],
        )
        .filter("event_date BETWEEN start AND end")
    )

    def count_first_occurrences(last_seen_col: str) -> Column:
        return total(
            "sessions", isnull(last_seen_col) | (col(last_seen_col) < col("start"))
        )

    inventories = in_window.groupBy("request_id", "event_name").agg(
        F.sum("events").alias("events"),
        count_first_occurrences("event_seen").alias("reached"),
        count_first_occurrences("session_seen").alias("begun"),
    )
    return (
        event_inventory(inventories, by=["request_id"])
        .withColumn("sessions", F.sum("begun").over(Window.partitionBy("request_id")))
        .filter(col("step_no").isNotNull())
    )
