"""Session sequence analysis: common event sequences, page-load triggers and attribution changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from clickloom.conventions import PAGE_VIEW, PURCHASE
from clickloom.functions.aggregates import count_distinct_where, total
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.times import SECOND
from clickloom.functions.values import is_event
from clickloom.operators.medians import exact_median
from clickloom.operators.ordering import RangeBuckets, with_preceding_aggregates
from clickloom.operators.rollups import count_rows, sum_events
from clickloom.relational import null_safe_join, top_k
from clickloom.runtime import materialize, scratch_tables
from clickloom.sources.layouts import SESSION_KEY, session_rows

EVENT_ORDER = ("event_micros", "event_name")


def session_sequences(events: DataFrame) -> DataFrame:
    """Return each session's distinct events with their `position` and `previous` event.

    Events without a name or timestamp are excluded.
    """
    buckets = RangeBuckets.of_timed(events)
    return with_preceding_aggregates(
        buckets.grouped(_select_sequence_events(events), SESSION_KEY, "event_name")
        .count()
        .drop("count"),
        SESSION_KEY,
        buckets,
        ["event_name"],
        sums={"position": lit(1)},
        latest={"previous": struct(*EVENT_ORDER)},
    )


def sequence_fingerprint() -> Column:
    """Aggregate a session's `session_sequences` rows into a 128-bit hash of its event sequence."""
    hashes = [bit_xor(xxhash64(lit(salt), "position", "event_name")) for salt in (1, 2)]
    return array(*hashes)


def sequence_counts(events: DataFrame) -> DataFrame:
    """Count `sessions` and `cookies` per full event name sequence, with an `example` session."""
    sessions = session_sequences(events).groupBy(*SESSION_KEY)
    sessions = sessions.agg(
        count("*").alias("length"), sequence_fingerprint().alias("fingerprint")
    )
    return sessions.groupBy("length", "fingerprint").agg(
        count("*").alias("sessions"),
        count_distinct_where("cookie_id").alias("cookies"),
        F.min(struct(*SESSION_KEY)).alias("example"),
    )


def top_session_sequences(
    events: DataFrame,
    k: int = 20,
    min_sessions: int = 2,
    shapes: DataFrame | None = None,
) -> DataFrame:
    """Return the `k` most common full event name sequences, with session and cookie counts.

    Sessions are compared by fingerprint. Event names are collected for only one example of each
    top-k candidate, which avoids collecting unbounded sessions. Pass `shapes` to reuse precomputed
    `sequence_counts` for these events.
    """
    shapes = materialize(sequence_counts(events)) if shapes is None else shapes
    sort_order = [desc("sessions"), asc("length")]
    frequent = shapes.filter(col("sessions") >= min_sessions)
    # The sequence text only breaks ties, so any sequence tied with the top k is a candidate.
    candidates = frequent.join(
        top_k(frequent, k, sort_order), ["sessions", "length"], "left_semi"
    )
    candidates = candidates.select("example.*", "length", "sessions", "cookies")

    event_names = sort_array(collect_set(struct(*EVENT_ORDER)))["event_name"]
    # As a table, the candidates have a known size, so they are broadcast before events are shuffled.
    with scratch_tables(events.sparkSession, "shapes") as write_scratch:
        sequences = (
            null_safe_join(
                _select_sequence_events(events),
                write_scratch(candidates),
                SESSION_KEY,
                "inner",
            )
            .groupBy(*candidates.columns)
            .agg(array_join(event_names, " > ").alias("shape"))
        )
        top = materialize(top_k(sequences, k, [*sort_order, "shape"]))
    share = safe_ratio("sessions", shapes.agg(F.sum("sessions")).scalar())
    return top.select(
        "place", "shape", "length", "sessions", "cookies", share.alias("share")
    )


def page_load_triggers(
    events: DataFrame, roles: DataFrame, max_delay: int = SECOND
) -> DataFrame:
    """Summarise each funnel event's delay since the latest view of its page in the same session.

    An event that mostly fires within `max_delay` microseconds tracks page loads, not user actions.
    """
    is_view = col("event_name") == PAGE_VIEW
    micros = col("event_micros")
    has_stage = col("stage").isNotNull()
    page_events = session_rows(events, "page", "event_micros").join(
        roles, "event_name", "left"
    )
    buckets = RangeBuckets.of_timed(events)
    session_page_key = [*SESSION_KEY, "page"]
    grouped_events = buckets.grouped(
        page_events.filter(is_view | has_stage), session_page_key, "event_name", "stage"
    )
    with_last_view = with_preceding_aggregates(
        grouped_events.agg(count_rows(events).alias("events")),
        session_page_key,
        buckets,
        [~is_view, "event_name"],
        sums={"views": when(is_view, col("events"))},
        latest={"loaded": when(is_view, micros)},
    )
    delay = when(is_view, 0).when(col("views") > 0, try_subtract(micros, "loaded"))
    delays = with_last_view.filter(has_stage).withColumn("delay", delay)
    delays = materialize(sum_events(delays, ["event_name", "delay"]))

    counts = delays.groupBy("event_name").agg(
        F.sum("events").alias("events"),
        total("events", col("delay").isNotNull()).alias("matched"),
        total("events", col("delay") <= max_delay).alias("on_load"),
    )
    medians = exact_median(delays, ["event_name"], "delay", "events")
    return counts.join(medians, "event_name", "left").select(
        *counts.columns,
        safe_ratio("on_load", "matched").alias("on_load_share"),
        (col("median") / SECOND).alias("median_delay_seconds"),
    )


def source_consistency(events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """Count total, mixed-source and converted sessions by first and last traffic source."""
    source = when(col("event_micros").isNotNull(), col("source"))
    touchpoint = when(source.isNotNull(), struct("event_micros", "source"))
    sessions = (
        session_rows(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(touchpoint)["source"].alias("first_source"),
            F.max(touchpoint)["source"].alias("last_source"),
            (F.min(source) < F.max(source)).alias("mixed"),
            bool_or(is_event(goal)).alias("converted"),
        )
    )
    return sessions.groupBy("first_source", "last_source").agg(
        count("*").alias("sessions"),
        count_if("mixed").alias("mixed_sessions"),
        count_if("converted").alias("purchase_sessions"),
    )


def _select_sequence_events(events: DataFrame) -> DataFrame:
    return session_rows(events, *EVENT_ORDER).select(*SESSION_KEY, *EVENT_ORDER)
