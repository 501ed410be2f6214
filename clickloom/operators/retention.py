"""First-touch cohorts, retention and purchase behaviour.

`users` is the output of `rollups.user_table`, and `date_range` is the period the data covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnull,
    lit,
    median,
    sequence,
    size,
    transform,
    when,
)

from clickloom.conventions import PURCHASE
from clickloom.dates import DateWindow
from clickloom.functions.aggregates import total
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.times import buckets_between, time_bucket, utc_day
from clickloom.functions.values import is_event

DEFAULT_HORIZON = 4


def assign_cohorts(users: DataFrame, date_range: DateWindow) -> DataFrame:
    """Add each user's `cohort_date` and `cohort_week`, and drop users first seen outside the range.

    The cohort date is the day of the first touch or, if none was recorded, the first active day.
    """
    cohort_date = coalesce(utc_day("first_touch_micros"), get("active_dates", 0))
    cohorts = users.withColumn("cohort_date", cohort_date).filter(
        date_range.contains(col("cohort_date"))
    )
    return cohorts.withColumns(
        {
            "cohort_week": time_bucket("cohort_date", "week"),
            "from_first_touch": col("first_touch_micros").isNotNull(),
            "active_days": size("active_dates").cast("bigint"),
        }
    )


def cohort_retention(
    cohorts: DataFrame,
    date_range: DateWindow,
    unit: str = "week",
    horizon: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute retention per `cohort` and `offset`, counting users active exactly that many units later.

    Offsets run from 0 to `horizon`, or to the end of `date_range` if `horizon` is None. A period
    that starts after the range is not `observed`, and its `retention` is null rather than zero.
    """
    cohort_users = cohorts.withColumn("cohort", time_bucket("cohort_date", unit))
    offsets = transform(
        "active_dates", lambda day: buckets_between("cohort", day, unit)
    )
    # Append a null sentinel offset for every user, so that its count is the cohort size.
    offsets_with_sentinel = array_append(array_distinct(offsets), lit(None).cast("int"))
    counts = cohort_users.select(
        *by, "cohort", explode(offsets_with_sentinel).alias("offset")
    )
    counts = counts.groupBy(*by, "cohort", "offset").agg(count("*").alias("users"))

    last_observed = buckets_between("cohort", lit(date_range.end), unit)
    is_size_row = isnull("offset")
    all_offsets = sequence(lit(0), last_observed if horizon is None else lit(horizon))
    cells = counts.select(
        *by,
        "cohort",
        explode(when(is_size_row, all_offsets).otherwise(array("offset"))).alias(
            "offset"
        ),
        when(is_size_row, col("users")).alias("cohort_size"),
        when(~is_size_row, col("users")).alias("active"),
    )
    is_observed = col("offset") <= last_observed
    return (
        cells.groupBy(*by, "cohort", "offset")
        .agg(F.max("cohort_size").alias("cohort_size"), total("active").alias("active"))
        .filter(col("cohort_size").isNotNull())
        .withColumn("observed", is_observed)
        .withColumn("retention", when(is_observed, safe_ratio("active", "cohort_size")))
    )


def retention_matrix(
    retention: DataFrame, unit: str = "week", horizon: int | None = DEFAULT_HORIZON
) -> DataFrame:
    """Pivot `cohort_retention` to one row per cohort and one `<unit>_<offset>` column per offset."""
    if horizon is None:
        horizon = retention.agg(F.max("offset")).first()[0] or 0
    offset_columns = [
        F.max(when(col("offset") == offset, col("retention"))).alias(f"{unit}_{offset}")
        for offset in range(horizon + 1)
    ]
    return retention.groupBy("cohort").agg(
        F.max("cohort_size").alias("users"), *offset_columns
    )


def retention_by_segment(
    cohorts: DataFrame,
    date_range: DateWindow,
    dimension: str,
    unit: str = "week",
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Compute retention per segment and offset from 1, among users for whom that period has begun."""
    retention = cohort_retention(
        cohorts, date_range, unit, horizon, [dimension]
    ).filter(col("offset") > 0)
    is_observed = col("observed")
    counts = retention.groupBy(dimension, "offset").agg(
        total("cohort_size", is_observed).alias("eligible"),
        total("active", is_observed).alias("active"),
    )
    return counts.withColumn("retention", safe_ratio("active", "eligible"))


def returned_share(users: DataFrame, unit: str = "week") -> DataFrame:
    """Return one row with the share of users who were active in more than one period."""
    first_date = array_min("active_dates")
    last_date = array_max("active_dates")
    returning_count = count_if(
        time_bucket(first_date, unit) < time_bucket(last_date, unit)
    )
    return users.agg(safe_ratio(returning_count, count("*")).alias("returned_share"))


def repeat_purchase(events: DataFrame, goal: str | None = PURCHASE) -> DataFrame:
    """Return one row of buyer and repeat buyer metrics, deduplicating purchases by user and timestamp."""
    is_purchase = is_event(goal)
    purchase_times = events.filter(col("user_key").isNotNull()).select(
        "user_key",
        is_purchase.alias("bought"),
        when(is_purchase, col("event_micros")).alias("moment"),
    )
    users = (
        purchase_times.distinct()
        .groupBy("user_key")
        .agg(count_if("bought").alias("purchases"))
    )
    counts = users.agg(
        count("*").alias("users"),
        count_if(col("purchases") > 0).alias("buyers"),
        count_if(col("purchases") > 1).alias("repeat_buyers"),
        total("purchases").alias("purchases"),
    )
    return counts.withColumns(
        {
            "buyer_share": safe_ratio("buyers", "users"),
            "repeat_share": safe_ratio("repeat_buyers", "buyers"),
        }
    )


def time_to_first_purchase(events: DataFrame, goal: str | None = PURCHASE) -> DataFrame:
    """Summarize calendar days from first touch to first purchase, by month of first purchase.

    Falls back to the user's earliest event if no first touch was recorded. Excludes buyers whose
    first purchase is dated before the day of their first touch due to clock skew.
    """
    event_micros = col("event_micros")
    users = (
        events.filter(col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            utc_day(coalesce(F.min("first_touch_micros"), F.min(event_micros))).alias(
                "touched"
            ),
            utc_day(F.min(when(is_event(goal), event_micros))).alias("bought"),
        )
    )
    days_to_purchase = datediff("bought", "touched")
    return (
        users.filter(days_to_purchase >= 0)
        .groupBy(time_bucket("bought", "month").alias("purchase_month"))
        .agg(
            count("*").alias("buyers"),
            count_if(days_to_purchase == 0).alias("same_day_buyers"),
            avg(days_to_purchase).alias("mean_days"),
            # An exact median is cheap: it keeps one counter per distinct value, and cardinality is low.
            median(days_to_purchase).alias("median_days"),
        )
    )
