"""Trends in tracking quality and event volume, and run-over-run changes.

`span` is the date range that the data covers; see `DateWindow.spanning`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    min_by,
    nvl,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from clickloom.dates import DateWindow
from clickloom.functions.aggregates import count_distinct_where, total
from clickloom.functions.ratios import ExactRatio, change_pct
from clickloom.functions.times import bucket_end, time_bucket
from clickloom.functions.values import list_size
from clickloom.operators.coverage import health_score, param_coverage
from clickloom.operators.ordering import RangeBuckets, with_preceding_aggregates
from clickloom.operators.rollups import sum_events
from clickloom.relational import named_struct

BUCKET_KEY = ("unit", "bucket_start")
DEFECT_COUNTS = ("duplicates", "null_cookies", "null_sessions", "zero_params")


def quality_trend(
    param_counts: DataFrame,
    deliveries: DataFrame,
    span: DateWindow,
    units: Sequence[str] = ("week", "month"),
) -> DataFrame:
    """Count rows and defects per bucket from `event_param_counts` and `delivery_counts` by shards.

    A bucket `is_partial` if it extends outside the span.
    """
    counts = (
        param_counts.select("*", inline(_time_buckets(col("event_date"), units)))
        .groupBy(*BUCKET_KEY, "bucket_end")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("events", "null_cookies", "null_sessions")
            ],
            total("events", list_size("param_keys") == 0).alias("zero_params"),
            count_distinct_where("event_name").alias("event_names"),
        )
    )
    delivery_buckets = flatten(
        transform("shards", lambda day: _time_buckets(day, units))
    )
    distinct_counts = (
        deliveries.select("distinct_events", inline(array_distinct(delivery_buckets)))
        .groupBy(*BUCKET_KEY)
        .agg(F.sum("distinct_events").alias("distinct_events"))
    )
    is_complete = span.contains(col("bucket_start")) & span.contains(col("bucket_end"))
    return (
        counts.join(distinct_counts, list(BUCKET_KEY))
        .withColumn("duplicates", col("events") - col("distinct_events"))
        .withColumn("is_partial", ~is_complete)
        .select(*BUCKET_KEY, "is_partial", "events", *DEFECT_COUNTS, "event_names")
    )


def health_trend(
    param_counts: DataFrame,
    expected_params: DataFrame,
    units: Sequence[str] = ("week", "month"),
) -> DataFrame:
    """Compute the health score of each bucket that contains an event with expected parameters."""
    bucketed = param_counts.select("*", inline(_time_buckets(col("event_date"), units)))
    return health_score(
        param_coverage(bucketed, expected_params, BUCKET_KEY), BUCKET_KEY
    )


def flag_regressions(
    quality: DataFrame,
    health: DataFrame,
    max_health_drop: float = 0.05,
    max_defect_rise: float = 0.01,
) -> DataFrame:
    """Join the quality and health trends, and flag buckets that `regressed` from the previous one.

    A bucket regresses if its health falls by more than `max_health_drop` or any defect rate rises
    by more than `max_defect_rise`.
    """
    window = Window.partitionBy("unit").orderBy("bucket_start")

    def ratio_with_lag(
        numerator: str, denominator: str
    ) -> tuple[ExactRatio, ExactRatio]:
        previous = lag(numerator).over(window), lag(denominator).over(window)
        return ExactRatio.of(numerator, denominator), ExactRatio.of(*previous)

    score, prev_score = ratio_with_lag("healthy_pairs", "pairs")
    rates = [ratio_with_lag(name, "events") for name in DEFECT_COUNTS]
    conditions = [
        prev_score - score > max_health_drop,
        *[curr - prev > max_defect_rise for curr, prev in rates],
    ]
    return quality.join(health, list(BUCKET_KEY), "left").select(
        *quality.columns,
        "health_score",
        greatest(lit(False), *conditions).alias("regressed"),
    )


def volume_growth(
    daily_counts: DataFrame, span: DateWindow, unit: str = "week"
) -> DataFrame:
    """Compare each bucket's event count with the previous bucket and the first complete bucket.

    Empty buckets are included.
    """
    start_col = f"{unit}_start"
    days = span.calendar(daily_counts.sparkSession).withColumn("events", lit(0))
    days = days.unionByName(daily_counts.select("event_date", "events"))
    buckets = sum_events(
        days.withColumn(start_col, time_bucket("event_date", unit)), [start_col]
    )

    is_complete = span.contains(col(start_col)) & span.contains(
        bucket_end(start_col, unit)
    )
    baseline_count = min_by("events", when(is_complete, col(start_col))).over(
        Window.partitionBy()
    )
    return buckets.withColumns(
        {
            "is_partial": ~is_complete,
            "vs_previous_pct": change_pct(
                "events", lag("events").over(Window.orderBy(start_col))
            ),
            "vs_first_full_pct": change_pct("events", baseline_count),
        }
    )


def param_regressions(param_counts: DataFrame, expected_params: DataFrame) -> DataFrame:
    """Find the date ranges in which a previously present expected parameter was missing.

    Days without the event are skipped. A parameter that was missing from the start is not a
    regression. A range is marked `recovered` if the event occurs again afterwards.
    """
    param_window = Window.partitionBy("event_name", "param_key")
    daily_coverage = param_coverage(
        param_counts, expected_params, ["event_date"]
    ).withColumns(
        {
            # Gaps and islands: consecutive defect days share the same running count of good days.
            "good_days": count_if(~col("defect")).over(
                param_window.orderBy("event_date")
            ),
            "last_seen": F.max("event_date").over(param_window),
        }
    )
    return (
        daily_coverage.filter(col("defect") & (col("good_days") > 0))
        .groupBy("event_name", "param_key", "good_days")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("bad_days"),
            F.sum(col("events") - col("carrying")).alias("rows_lacking"),
            (F.max("event_date") < F.max("last_seen")).alias("recovered"),
        )
        .drop("good_days")
    )


def daily_anomalies(
    daily_counts: DataFrame,
    span: DateWindow,
    weeks: int = 4,
    min_expected: int = 10,
    spike_factor: float = 1.5,
    drop_factor: float = 0.5,
) -> DataFrame:
    """Flag daily volume spikes and drops per event against its same-weekday median in prior weeks."""
    named_counts = daily_counts.filter(col("event_name").isNotNull())
    named_counts = sum_events(named_counts, ["event_name", "event_date"])
    per_event = named_counts.groupBy("event_name").agg(
        map_from_entries(collect_list(struct("event_date", "events"))).alias("by_day")
    )
    all_dates = explode(sequence(lit(span.start), lit(span.end)))
    dense_counts = per_event.withColumn("event_date", all_dates).select(
        "event_name",
        "event_date",
        nvl(try_element_at("by_day", col("event_date")), lit(0)).alias("events"),
    )

    window = Window.partitionBy("event_name").orderBy("event_date")
    lagged_counts = [
        lag("events", 7 * week).over(window) for week in range(1, weeks + 1)
    ]
    sorted_counts = sort_array(array(*lagged_counts))
    median = (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2
    events = col("events")
    baseline = when(col("expected") >= min_expected, col("expected"))
    return dense_counts.withColumn(
        "expected", when(lagged_counts[-1].isNotNull(), median)
    ).withColumn(
        "anomaly",
        when(events > spike_factor * baseline, "spike").when(
            events < drop_factor * baseline, "drop"
        ),
    )


def run_over_run(history: DataFrame) -> DataFrame:
    """Compare each logged value with the previous value for the same dataset and metric."""
    timestamped = history.withColumn(
        "run_micros", unix_micros(col("run_date").cast("timestamp"))
    )
    runs = with_preceding_aggregates(
        timestamped.filter(col("value").isNotNull()),
        ["dataset", "metric"],
        RangeBuckets.of(timestamped, "run_micros"),
        ["run_id"],
        latest={"previous": struct("run_id", "value")},
    )
    return runs.select(
        "dataset",
        "run_id",
        "run_date",
        "metric",
        "value",
        col("previous.run_id").alias("previous_run_id"),
        col("previous.value").alias("previous_value"),
        (col("value") - col("previous.value")).alias("change"),
        change_pct("value", "previous.value").alias("change_pct"),
    )


def _time_buckets(day: Column, units: Sequence[str]) -> Column:
    """Return an array of the buckets that contain `day`, one per unit."""

    def bucket_struct(unit: str) -> Column:
        start = time_bucket(day, unit)
        return named_struct(
            unit=lit(unit), bucket_start=start, bucket_end=bucket_end(start, unit)
        )

    return array(*map(bucket_struct, units))
