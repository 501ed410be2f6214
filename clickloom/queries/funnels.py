"""Session-level and user-level funnel queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.conventions import PURCHASE, SESSION_START
from clickloom.operators import funnels, segments
from clickloom.operators.discovery import discover_steps, role_steps, step_names
from clickloom.operators.rollups import event_counts, session_table
from clickloom.queries.datasets import (
    FLAT,
    FLAT_STEPS,
    FLAT_WINDOW,
    PRODUCT,
    SHOP_STEPS,
    Datasets,
)
from clickloom.relational import volume_sort_order
from clickloom.runtime import materialize

CHANNELS = ("traffic_source", "browser")


def baseline_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions in the flat table that contain each step."""
    return funnels.baseline_funnel(_flat_sessions(spark, data_dir), FLAT_STEPS)


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's funnel by traffic source and by browser."""
    return segments.segment_funnel(_flat_totals(spark, data_dir, CHANNELS), FLAT_STEPS)


def segment_funnel_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's funnel by traffic source and by browser, using discovered steps.

    The result has one rate column per step, most frequent first.
    """
    inventory = event_counts(Datasets(spark, data_dir).events(FLAT, FLAT_WINDOW))
    sessions = segments.explode_segments(
        _flat_sessions(spark, data_dir, CHANNELS, steps=None), CHANNELS
    )
    session_counts = funnels.count_sessions_by_event(sessions, segments.SEGMENT_KEY)
    rates = funnels.pivoted_rates(
        session_counts, step_names(discover_steps(inventory)), segments.SEGMENT_KEY
    )
    return rates.orderBy("dimension", *volume_sort_order("sessions", "segment"))


def top_state_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's funnel for the top 15 states that meet the minimum session count."""
    state_totals = _flat_totals(spark, data_dir, ["state"])
    top_states = segments.largest_segments(state_totals, 15, segments.MIN_SESSIONS)
    return top_states.select(
        "place", "segment", "sessions", *funnels.step_rates(FLAT_STEPS)
    )


def segment_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's step conversion and drop-off by traffic source and by browser."""
    return segments.segment_dropoff(_flat_totals(spark, data_dir, CHANNELS), FLAT_STEPS)


def segment_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion for each traffic source and browser with the flat table's overall rate."""
    totals = _flat_totals(spark, data_dir, CHANNELS)
    return segments.segment_vs_baseline(totals, goal=PURCHASE, via="cart")


def pair_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion for each event pair in the flat table, overall and by traffic source."""
    sessions = _flat_sessions(spark, data_dir, ["traffic_source"], steps=None)
    segmented = segments.explode_segments(sessions, [segments.ALL, "traffic_source"])
    return funnels.pair_conversion(segmented, segments.SEGMENT_KEY)


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat table's user-level purchase rate by traffic source."""
    events = Datasets(spark, data_dir).events(FLAT, FLAT_WINDOW)
    conversion = funnels.user_conversion(events, "source", PURCHASE)
    return conversion.orderBy(volume_sort_order("users", "segment"))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription product's user-level funnel across sessions."""
    datasets = Datasets(spark, data_dir)
    return funnels.user_funnel(datasets.events(PRODUCT), datasets.roles())


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts for the shop's ordered and unordered funnels."""
    return funnels.ordered_funnel(
        Datasets(spark, data_dir).events(), [SESSION_START, *SHOP_STEPS]
    )


def macro_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's weekly funnel over its main stages."""
    datasets = Datasets(spark, data_dir)
    steps = materialize(
        role_steps(datasets.inventory(), datasets.roles(), funnels.MACRO_STAGES)
    )
    sessions = session_table(datasets.events(), step_names(steps))
    return funnels.funnel_by_period(sessions, steps).select(
        "week_start", "step_no", "event_name", "sessions", "share", "step_ratio"
    )


def _flat_sessions(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (),
    steps: Sequence[str] | None = FLAT_STEPS,
) -> DataFrame:
    events = Datasets(spark, data_dir).events(FLAT, FLAT_WINDOW)
    events = events.withColumnRenamed("source", "traffic_source")
    return session_table(events, steps, dimensions, by_id_alone=True)


def _flat_totals(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str],
    steps: Sequence[str] = FLAT_STEPS,
) -> DataFrame:
    sessions = _flat_sessions(spark, data_dir, dimensions, steps)
    totals = segments.segment_totals(sessions, dimensions, steps)
    return totals.orderBy("dimension", *volume_sort_order("sessions", "segment"))
