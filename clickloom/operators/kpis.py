"""KPIs for the recurring report: active users, sessions, engagement and top content.

`activity` is the output of `rollups.daily_activity`, and `date_range` is the range the data covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
)

from clickloom.dates import DateWindow
from clickloom.functions.aggregates import count_distinct_where, total
from clickloom.functions.ratios import change_pct, safe_ratio
from clickloom.functions.times import time_bucket
from clickloom.operators.rollups import event_counts
from clickloom.relational import (
    explode_structs,
    volume_sort_order,
    literal_rows,
    named_struct,
    top_k,
)
from clickloom.sources.layouts import SESSION_KEY

WEEK_DAYS, MONTH_DAYS = 7, 30
PERIODS = {"week": WEEK_DAYS, "month": MONTH_DAYS}
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": WEEK_DAYS, "mau": MONTH_DAYS}

# These metrics are ratios, so their change is reported in percentage points instead of percent.
RATE_METRICS = ("stickiness", "engagement_rate", "purchase_rate", "wau_mau")


def daily_series(activity: DataFrame, date_range: DateWindow) -> DataFrame:
    """Aggregate events, users, sessions and engagement per day, zero-filling missing days.

    A session that spans two date shards is counted on both days.
    """
    daily_counts = activity.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        count_distinct_where("user_key").alias("active_users"),
        _sessions().alias("sessions"),
        _sessions("engaged").alias("engaged_sessions"),
    )
    series = (
        date_range.calendar(activity.sparkSession)
        .join(daily_counts, "event_date", "left")
        .fillna(0)
    )
    return series.withColumn(
        "engagement_rate", safe_ratio("engaged_sessions", "sessions")
    )


def daily_profile(
    series: DataFrame, metrics: Sequence[str] = ("active_users", "sessions")
) -> DataFrame:
    """Return the min and max days and the weekday and weekend means per `daily_series` metric."""
    value, day = col("value"), col("event_date")
    min_date = min_by(day, struct(value, day))
    max_date = min_by(day, struct(-value, day))
    is_weekend = weekday(day) >= 5
    return (
        series.unpivot("event_date", list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            F.min(value).alias("min_value"),
            min_date.alias("min_date"),
            (weekday(min_date) + 1).alias("min_weekday"),
            F.max(value).alias("max_value"),
            max_date.alias("max_date"),
            (weekday(max_date) + 1).alias("max_weekday"),
            avg(when(~is_weekend, value)).alias("weekday_mean"),
            avg(when(is_weekend, value)).alias("weekend_mean"),
        )
    )


def rolling_active_users(users: DataFrame, date_range: DateWindow) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness as of each day in the date range.

    Each window counts a user once, by their latest active date on or before the window's end. It is
    therefore enough to count users per pair of consecutive active dates, which avoids exploding
    each user into one row per window.
    """
    user_days = users.select(
        "active_dates", posexplode("active_dates").alias("place", "day")
    )
    day_before_next = date_sub(get("active_dates", col("place") + 1), 1)
    interval_end = least(day_before_next, date_add("day", MONTH_DAYS - 1))
    intervals = user_days.groupBy("day", interval_end.alias("until")).agg(
        count("*").alias("users")
    )

    days_ago = datediff("as_of", "day")
    counts = (
        intervals.withColumn("as_of", explode(sequence("day", "until")))
        .groupBy("as_of")
        .agg(
            *[
                total("users", days_ago < n).alias(name)
                for name, n in ACTIVE_USER_WINDOWS.items()
            ]
        )
    )
    series = (
        date_range.calendar(users.sparkSession, "as_of")
        .join(counts, "as_of", "left")
        .fillna(0)
    )
    mean_dau = avg("dau").over(Window.orderBy("as_of").rowsBetween(1 - MONTH_DAYS, 0))
    return series.withColumn("mean_dau", mean_dau).withColumns(
        {"wau_mau": safe_ratio("wau", "mau"), "dau_mau": safe_ratio("mean_dau", "mau")}
    )


def kpi_window(as_of: date, periods: Mapping[str, int] = PERIODS) -> DateWindow:
    """Return the date range that `kpi_snapshot` reads."""
    return DateWindow.ending(as_of, 2 * max(periods.values()) - 1)


def kpi_snapshot(
    activity: DataFrame, as_of: date, periods: Mapping[str, int] = PERIODS
) -> DataFrame:
    """Compute each KPI and its period-over-period change for the periods ending on `as_of`.

    `periods` maps each period name to its length in days. `previous` is null if the prior period
    has no rows. `delta` is in percentage points for rates and in percent for counts.
    """
    days_ago = datediff(lit(as_of), "event_date")
    period_activity = activity.filter(
        kpi_window(as_of, periods).contains(col("event_date"))
    ).select(
        "*",
        explode_structs(
            named_struct(period=lit(p), ago=floor(days_ago / n))
            for p, n in periods.items()
        ),
    )
    counts = (
        period_activity.filter(col("ago") <= 1)
        .groupBy("period", "ago")
        .agg(
            count_distinct_where("user_key").alias("active_users"),
            expr("count(DISTINCT user_key) FILTER (WHERE purchases > 0)").alias(
                "purchasers"
            ),
            count_distinct("user_key", "event_date").alias("user_days"),
            _sessions().alias("sessions"),
            _sessions("engaged").alias("engaged_sessions"),
            _sessions("purchases > 0").alias("purchase_sessions"),
            *_new_and_returning_sessions(),
            lit(True).alias("has_rows"),
        )
    )
    period_spine = [
        (period, days, ago) for period, days in periods.items() for ago in (0, 1)
    ]
    period_spine = literal_rows(
        activity.sparkSession, period_spine, "period string, days int, ago bigint"
    )
    counts = (
        period_spine.join(counts, ["period", "ago"], "left")
        .filter("ago = 0 OR has_rows")
        .fillna(0)
    )

    mean_dau = col("user_days") / col("days")
    metrics = counts.select(
        "period",
        "ago",
        "active_users",
        "purchasers",
        mean_dau.alias("mean_dau"),
        safe_ratio(mean_dau, "active_users").alias("stickiness"),
        "sessions",
        safe_ratio("engaged_sessions", "sessions").alias("engagement_rate"),
        safe_ratio("purchase_sessions", "sessions").alias("purchase_rate"),
        "new_sessions",
        "returning_sessions",
    ).unpivot(["period", "ago"], None, "metric", "figure")
    current, previous = [
        F.max(when(col("ago") == ago, col("figure"))) for ago in (0, 1)
    ]
    return _with_delta(
        metrics.groupBy("period", "metric").agg(
            current.alias("value"), previous.alias("previous")
        )
    )


def with_wau_mau(snapshot: DataFrame, rolling: DataFrame, as_of: date) -> DataFrame:
    """Append the month's WAU/MAU stickiness from `rolling_active_users` to a `kpi_snapshot`."""
    days_ago = datediff(lit(as_of), "as_of")
    stickiness = rolling.agg(
        lit("month").alias("period"),
        lit("wau_mau").alias("metric"),
        F.max(when(days_ago == 0, col("wau_mau"))).alias("value"),
        F.max(when(days_ago == MONTH_DAYS, col("wau_mau"))).alias("previous"),
    )
    return snapshot.unionByName(_with_delta(stickiness))


def session_totals(activity: DataFrame, unit: str = "month") -> DataFrame:
    """Count sessions per period using several definitions, for comparison.

    Summing daily sessions double-counts those that cross midnight, and counting distinct session
    IDs alone conflates sessions from different cookies.
    """
    in_session = col("in_session")
    session_day = struct(*SESSION_KEY, "event_date")
    return activity.groupBy(time_bucket("event_date", unit).alias(f"{unit}_start")).agg(
        _sessions().alias("unique_sessions"),
        count_distinct_where(session_day, in_session).alias("summed_daily_sessions"),
        count_distinct_where("session_id", in_session).alias("distinct_session_ids"),
        *_new_and_returning_sessions(),
    )


def top_pages_and_events(
    events: DataFrame, k: int = 10, unit: str = "month"
) -> DataFrame:
    """Return the top `k` pages and event names per period, with their share of its rows."""
    period_col = f"{unit}_start"
    period_events = events.withColumn(period_col, time_bucket("event_date", unit))
    label_cols = {"page": "page", "event": "event_name"}
    labels = period_events.select(
        period_col,
        explode_structs(
            named_struct(kind=lit(k), label=c) for k, c in label_cols.items()
        ),
    )
    counts = event_counts(
        labels.filter(col("label").isNotNull()), [period_col, "kind", "label"]
    )
    top_labels = top_k(
        counts, k, volume_sort_order("events", "label"), [period_col, "kind"]
    )
    period_totals = event_counts(period_events, [period_col]).withColumnRenamed(
        "events", "rows"
    )
    return top_labels.join(period_totals, period_col).select(
        period_col,
        "kind",
        "place",
        "label",
        "events",
        safe_ratio("events", "rows").alias("share"),
    )


def _sessions(condition: str = "true") -> Column:
    # Distinct counts that differ only in their FILTER share one pass; the Column API has no FILTER.
    key = ", ".join(SESSION_KEY)
    return expr(f"count(DISTINCT {key}) FILTER (WHERE in_session AND {condition})")


def _new_and_returning_sessions() -> list[Column]:
    """Count first visits as new sessions and all other session starts as returning sessions."""
    new = F.sum("first_visits")
    return [
        new.alias("new_sessions"),
        (F.sum("session_starts") - new).alias("returning_sessions"),
    ]


def _with_delta(metrics: DataFrame) -> DataFrame:
    point_change = 100 * (col("value") - col("previous"))
    is_rate = col("metric").isin(*RATE_METRICS)
    return metrics.withColumn(
        "delta", when(is_rate, point_change).otherwise(change_pct("value", "previous"))
    )
