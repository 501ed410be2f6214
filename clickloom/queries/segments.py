"""Segment-level conversion, drop-off and attribution queries for the shop dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.conventions import PURCHASE, SESSION_START
from clickloom.dates import DateWindow
from clickloom.functions.ratios import safe_ratio
from clickloom.operators import segments
from clickloom.operators.rollups import session_table
from clickloom.queries.datasets import (
    SHOP_DIMENSIONS,
    SHOP_DOMAINS,
    SHOP_STEPS,
    Datasets,
)


def biggest_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step with the highest session drop-off rate for each traffic source."""
    steps = [SESSION_START, *SHOP_STEPS]
    dropoffs = segments.biggest_leak(_totals(spark, data_dir, ["source"], steps), steps)
    return dropoffs.drop("dimension").withColumnRenamed("segment", "source")


def new_returning_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates for new and returning visitors."""
    return segments.new_returning_conversion(Datasets(spark, data_dir).events())


def attribution_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder sources and self-referrals and compare their conversion to real channels."""
    sessions = session_table(Datasets(spark, data_dir).events(), [PURCHASE], ["source"])
    return segments.attribution_artifacts(sessions, SHOP_DOMAINS)


def best_worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dimension's best and worst segment, and flag dimensions with little variation."""
    totals = _totals(spark, data_dir, SHOP_DIMENSIONS, [PURCHASE])
    return segments.best_worst_segments(totals, own_domains=SHOP_DOMAINS)


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each segment against the rest for statistical significance, flagging small samples."""
    return segments.segment_significance(
        _totals(spark, data_dir, SHOP_DIMENSIONS, [PURCHASE])
    )


def conversion_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the conversion change for the last 30 days into mix and rate effects per source."""
    events = Datasets(spark, data_dir).events()
    sessions = session_table(events, [PURCHASE], ["source"])
    return segments.conversion_shift(
        sessions, "source", DateWindow.spanning(events).end, days=30
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by traffic source and device."""
    return segments.revenue_by_segment(Datasets(spark, data_dir).events())


def item_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, cart and purchase funnel for each product category."""
    steps = ["view_item", "add_to_cart", PURCHASE]
    totals = segments.item_category_totals(Datasets(spark, data_dir).events(), steps)
    counts = totals.drop("sessions").toDF(
        "item_category", "view_sessions", "cart_sessions", "purchase_sessions"
    )
    return counts.withColumns(
        {
            "view_to_cart": safe_ratio("cart_sessions", "view_sessions"),
            "cart_to_purchase": safe_ratio("purchase_sessions", "cart_sessions"),
        }
    )


def _totals(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    sessions = session_table(Datasets(spark, data_dir).events(), steps, dimensions)
    return segments.segment_totals(sessions, dimensions, steps)
