"""Approximate aggregations using bounded-size sketches, for exploring very large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nvl,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from clickloom.dates import DateWindow
from clickloom.operators.kpis import ACTIVE_USER_WINDOWS, MONTH_DAYS
from clickloom.relational import explode_structs, null_safe_join, named_struct
from clickloom.sources.layouts import SESSION_KEY

# 2**15 registers take 16 kB and have a standard error of 0.6%.
LOG_REGISTERS = 15

# Each scan task emits one sketch per group, which on a large table is too many for a single task
# to merge. Merge in two stages instead: within this many buckets first, then across buckets.
MERGE_BUCKETS = 1000


def distinct_sketches(
    events: DataFrame, by: Sequence[str], **values: Column
) -> DataFrame:
    """Return each group's `events` count and a HyperLogLog sketch of each named non-null value."""

    def build_sketch(value: Column) -> Column:
        # Hash first, because the sketch supports neither structs nor empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), LOG_REGISTERS)

    rows = events.select(*by, *[value.alias(name) for name, value in values.items()])
    partial_sketches = rows.groupBy(*by, _lane()).agg(
        count("*").alias("events"),
        *[build_sketch(col(name)).alias(name) for name in values],
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("events").alias("events"),
        *[hll_union_agg(name).alias(name) for name in values],
    )


def daily_user_sketches(events: DataFrame, dimension: str) -> DataFrame:
    """Build one `users` sketch per day and segment, mergeable over any date window."""
    return distinct_sketches(events, ["event_date", dimension], users=col("user_key"))


def approx_active_users(sketches: DataFrame, dimension: str) -> DataFrame:
    """Estimate daily, weekly and monthly users per segment and day from `daily_user_sketches`."""
    span = DateWindow.spanning(sketches)
    non_empty = sketches.filter(hll_sketch_estimate("users") > 0)
    as_of_dates = explode(
        sequence("event_date", date_add("event_date", MONTH_DAYS - 1))
    )

    def estimate_users(days: int) -> Column:
        recent = when(datediff("as_of", "event_date") < days, col("users"))
        return hll_sketch_estimate(hll_union_agg(recent))

    estimates = (
        non_empty.withColumn("as_of", as_of_dates)
        .groupBy(dimension, "as_of")
        .agg(
            *[
                estimate_users(days).alias(name)
                for name, days in ACTIVE_USER_WINDOWS.items()
            ]
        )
    )
    all_dates = explode(sequence(lit(span.start), lit(span.end)))
    date_spine = non_empty.select(dimension).distinct().withColumn("as_of", all_dates)
    return null_safe_join(date_spine, estimates, [dimension, "as_of"]).fillna(
        0, list(ACTIVE_USER_WINDOWS)
    )


def approx_event_reach(events: DataFrame) -> DataFrame:
    """Count rows and estimate users, sessions and pages per event. Only sketches are shuffled."""
    session = when(col("in_session"), struct(*SESSION_KEY))
    values = {"users": col("user_key"), "sessions": session, "pages": col("page")}
    sketches = distinct_sketches(events, ["event_name"], **values)
    return sketches.withColumns({name: hll_sketch_estimate(name) for name in values})


def approx_top_pages(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find pages with at least `min_share` of non-null page rows, using a frequent-items sketch.

    Every such page is returned, and none with a share below `min_share - tolerance`. Each count's
    error is less than `tolerance` times the number of non-null page rows.
    """
    # The sketch's error is under 3.5 / num_counters of its input, which is half the tolerance here.
    num_counters = lit(math.ceil(7 / tolerance))
    max_pages = lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketches = events.select("page").dropna().groupBy(_lane())
    partial_sketches = partial_sketches.agg(
        call_function("approx_top_k_accumulate", col("page"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top = call_function("approx_top_k_estimate", merged, max_pages)
    # Group by a constant so that empty input yields no row, as there is no sketch to estimate from.
    pages = partial_sketches.groupBy(lit("all")).agg(
        top.alias("top"), F.sum("rows").alias("rows")
    )
    return (
        pages.select("rows", inline("top"))
        .filter(col("count") >= (min_share - tolerance / 2) * col("rows"))
        .select(col("item").alias("page"), col("count").alias("events"))
    )


def approx_session_quantiles(
    sessions: DataFrame,
    dimension: str,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of session size and duration per segment, without interpolation."""
    duration = nvl(try_subtract("ended_micros", "started_micros"), lit(0))
    metrics = {"events": col("events"), "duration_micros": duration}
    fractions = [p / 100 for p in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = sessions.groupBy(dimension).agg(
        count("*").alias("sessions"),
        *[
            percentile_approx(v, fractions, accuracy).alias(name)
            for name, v in metrics.items()
        ],
    )
    estimates = explode_structs(
        named_struct(
            metric=lit(m),
            percentile=lit(p),
            sessions="sessions",
            estimate=col(m)[index],
        )
        for m in metrics
        for index, p in enumerate(percentiles)
    )
    return summaries.select(dimension, estimates)


def _lane() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
