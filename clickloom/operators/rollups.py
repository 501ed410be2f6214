"""Base rollups used by most analyses.

Each is a single aggregation of canonical events. Partial aggregation runs in each task before the
shuffle, so a hot session, user or event key does not cause skew. Spark prunes any measures that the
downstream query does not use.

`compact_events` returns canonical events in which each row represents several events. Counts made
with `count_rows` are the same on compacted events, so many analyses can share one scan.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)

from clickloom.conventions import FIRST_VISIT, PURCHASE, SESSION_START
from clickloom.functions.aggregates import earliest_value, total
from clickloom.functions.params import NUMERIC_VALUE_TYPES, param_keys
from clickloom.functions.values import is_event, list_size
from clickloom.relational import named_struct
from clickloom.sieves import build_duplicate_bloom_filter, split_by_bloom_filter
from clickloom.sources.layouts import EVENT_KEY, SESSION_KEY, session_rows

VISITOR = "visitor"


def step_label(step: str) -> str:
    """Sanitize an event name for use in a column name.

    Column names are case-insensitive and dots denote nested fields. Names changed by sanitizing get
    a checksum suffix to avoid collisions, such as between `Cart` and `cart`.
    """
    sanitized = re.sub(r"[^a-z0-9_]", "_", step.lower())
    return (
        sanitized
        if sanitized == step
        else f"{sanitized}_{zlib.crc32(step.encode()):08x}"
    )


def step_column(step: str) -> str:
    """Return the column name for a step's per-session flag or, once summed, its session count."""
    return f"s_{step_label(step)}"


def step_flag(step: str) -> Column:
    """Return 1 for rows of this event and 0 otherwise."""
    return is_event(step).cast("int")


def compact_events(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate events to one row per `by` group, with its event count and earliest timestamp."""
    return events.groupBy(*by).agg(
        count("*").alias("events"),
        F.min("event_micros").alias("event_micros"),
        F.min("first_touch_micros").alias("first_touch_micros"),
        bool_or("engaged").alias("engaged"),
    )


def count_rows(events: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate counting matching events, weighted by the `events` column if present."""
    if "events" in events.columns:
        return total("events", condition)
    return count("*") if condition is None else count_if(condition)


def session_table(
    events: DataFrame,
    steps: Iterable[str] | None = (),
    dimensions: Iterable[str] = (),
    by_id_alone: bool = False,
) -> DataFrame:
    """Return one row per session, with its event count, time range, visitor type and step flags.

    Each step gets a 0/1 column that ignores order and repeats. `event_names` lists the steps in the
    session or, if `steps` is None, all its distinct event names (bounded by the event inventory).
    Each of the `dimensions`, any column of `events`, takes the session's earliest non-null value.

    Rows with an incomplete session key are dropped. With `by_id_alone`, all rows are kept and
    grouped by `session_id` regardless of cookie; null and empty ids each form one session.
    """
    if by_id_alone:
        grouped = events.groupBy("session_id")
    else:
        grouped = session_rows(events).groupBy(*SESSION_KEY)
    flags = {step: F.max(step_flag(step)) for step in steps or ()}
    if steps is None:
        event_names = collect_set("event_name")
    else:
        event_names = array_compact(
            array(*[when(flag == 1, step) for step, flag in flags.items()])
        )
    is_new = bool_or(is_event(FIRST_VISIT))
    return grouped.agg(
        count_rows(events).alias("events"),
        F.min("event_date").alias("first_date"),
        F.min("event_micros").alias("started_micros"),
        F.max("event_micros").alias("ended_micros"),
        *[earliest_value(name).alias(name) for name in dimensions if name != VISITOR],
        is_new.alias("is_new"),
        when(is_new, "new").otherwise("returning").alias(VISITOR),
        bool_or("engaged").alias("engaged"),
        event_names.cast("array<string>").alias("event_names"),
        *[flag.alias(step_column(step)) for step, flag in flags.items()],
    )


def user_table(activity: DataFrame, dimensions: Iterable[str] = ()) -> DataFrame:
    """Return one row per user, with their first touch and sorted active dates.

    `activity` holds events or, if no `dimensions` are requested, may be their `daily_activity`.
    """
    return (
        activity.filter(col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            F.min("first_touch_micros").alias("first_touch_micros"),
            # One entry per distinct day, so the array size is bounded by the date range.
            sort_array(collect_set("event_date")).alias("active_dates"),
            *[earliest_value(name).alias(name) for name in dimensions],
        )
    )


def daily_activity(events: DataFrame, goal: str | None = PURCHASE) -> DataFrame:
    """Aggregate events by day, user and session, including rows that have no user or no session."""
    return events.groupBy("event_date", "user_key", *SESSION_KEY, "in_session").agg(
        count_rows(events).alias("events"),
        count_rows(events, is_event(goal)).alias("purchases"),
        count_rows(events, is_event(FIRST_VISIT)).alias("first_visits"),
        count_rows(events, is_event(SESSION_START)).alias("session_starts"),
        bool_or("engaged").alias("engaged"),
        F.min("first_touch_micros").alias("first_touch_micros"),
    )


def event_counts(events: DataFrame, by: Sequence[str] = ("event_name",)) -> DataFrame:
    """Count events per `by` group. The default grouping, by event name, gives the event inventory."""
    return events.groupBy(*by).agg(count_rows(events).alias("events"))


def sum_events(counts: DataFrame, by: Sequence[str] = ("event_name",)) -> DataFrame:
    """Compute `event_counts` from a finer-grained rollup by summing its `events` column."""
    return counts.groupBy(*by).agg(F.sum("events").alias("events"))


def event_param_counts(events: DataFrame) -> DataFrame:
    """Count events per day, event name, list of parameter keys and presence of items.

    A tracker sends few distinct key lists, so the result is small but still supports all volume
    and parameter coverage analyses.
    """
    return events.groupBy(
        "event_date",
        "event_name",
        param_keys().alias("param_keys"),
        (list_size("item_categories") > 0).alias("has_items"),
    ).agg(
        count("*").alias("events"),
        count_if(isnull("cookie_id")).alias("null_cookies"),
        count_if(isnull("session_id")).alias("null_sessions"),
    )


def param_patterns(events: DataFrame) -> DataFrame:
    """Compact events by name, parameter keys, populated value fields and item count."""

    def mask_param(param: Column) -> Column:
        value = param["value"]
        masked_string = when(value["string_value"] != "", "x").otherwise(
            value["string_value"]
        )
        masked_numbers = {
            f"{t}_value": when(value[f"{t}_value"].isNotNull(), 0)
            for t in NUMERIC_VALUE_TYPES
        }
        return named_struct(
            key=param["key"],
            value=named_struct(string_value=masked_string, **masked_numbers),
        )

    masked_items = array_repeat(lit(""), list_size("item_categories"))
    masked_columns = {
        "params": transform("params", mask_param),
        "item_categories": masked_items,
    }
    return event_counts(
        events.withColumns(masked_columns), ["event_name", *masked_columns]
    )


def delivery_counts(
    events: DataFrame, by_shards: bool = False, use_bloom_filter: bool = False
) -> DataFrame:
    """Count rows, distinct events, duplicated events and cross-shard duplicates per event name.

    With `by_shards`, counts are also grouped by the set of `shards` each event appears in, so
    distinct events can be counted for any week or month without rescanning the rows.
    With `use_bloom_filter`, only candidate duplicates are shuffled. Use it for stored events, which
    are cheap to rescan.
    """

    def aggregate_by_event_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_KEY).agg(
            count_rows(df).alias("copies"),
            (F.min("event_date") < F.max("event_date")).alias("is_spread"),
            sort_array(collect_set("event_date")).alias("shards"),
        )

    if use_bloom_filter:
        candidates, unique_rows = split_by_bloom_filter(
            events, build_duplicate_bloom_filter(events, EVENT_KEY), EVENT_KEY
        )
        copies = col("events") if "events" in events.columns else lit(1)
        shards = array_compact(array("event_date"))
        unique_rows = unique_rows.select(*EVENT_KEY, copies, lit(False), shards)
        deduplicated = aggregate_by_event_key(candidates).union(unique_rows)
    else:
        deduplicated = aggregate_by_event_key(events)
    return deduplicated.groupBy("event_name", *(["shards"] if by_shards else [])).agg(
        F.sum("copies").alias("events"),
        count("*").alias("distinct_events"),
        count_if(col("copies") > 1).alias("repeated_events"),
        count_if("is_spread").alias("across_shards"),
    )
