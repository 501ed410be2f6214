"""End-to-end reports. Each query writes to a new directory and reads back the main table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit, trunc

from clickloom.dates import DateWindow
from clickloom.operators.segments import ALL
from clickloom.plans import scan_requests
from clickloom.plans.funnel_report import funnel_report, history_trend
from clickloom.plans.site import SiteSettings
from clickloom.plans.site_report import site_report
from clickloom.queries.datasets import (
    ALL_EXPORTS,
    EVENT_TABLES,
    EXPORTS,
    FLAT,
    FLAT_WINDOW,
    PRODUCT,
    SHOP,
    SHOP_DIMENSIONS,
    SHOP_DOMAINS,
    SHOP_MONTH,
    SHOP_STEPS,
    STOREFRONTS,
    Datasets,
)
from clickloom.relational import union_all
from clickloom.runtime import new_temp_path
from clickloom.sources.parquet import write_and_reload
from clickloom.sources.snapshots import Snapshot

SHOP_SETTINGS = SiteSettings(
    own_domains=SHOP_DOMAINS, dimensions=SHOP_DIMENSIONS, segment_steps=SHOP_STEPS
)
USER_DIMENSIONS = ("source", "device", "country")
_FUNNEL_COLUMNS = (
    *("step_no", "event_name", "event_role"),
    *("sessions", "share", "step_ratio", "flag", "biggest_leak"),
)


def funnel_report_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flat table's discovered funnel overall, by segment and by user (last step only)."""
    return _funnel_overview(spark, Datasets(spark, data_dir).path(FLAT), FLAT_WINDOW)


def funnel_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel report on one month of the shop's nested export."""
    return _funnel_overview(spark, Datasets(spark, data_dir).path(SHOP), SHOP_MONTH)


def report_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flat table's report for each month and return the trend across the run history.

    The last run is repeated to simulate a scheduler retry, which adds no rows to the history.
    """
    datasets = Datasets(spark, data_dir)
    output_dir = new_temp_path(spark, "report")
    events = datasets.events(FLAT).dropna(subset="event_date")
    months = events.select(
        trunc("event_date", "month"), last_day("event_date")
    ).distinct()
    months = sorted(months.collect())
    for start, end in [*months, *months[-1:]]:
        funnel_report(
            spark, datasets.path(FLAT), start, end, output_dir, run_id=start.isoformat()
        )
    trend = write_and_reload(history_trend(spark, output_dir), f"{output_dir}/trend")
    return trend.withColumnRenamed("window_start", "month_start").drop(
        "window_end", "dataset"
    )


def tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the shop's tracking and return the ranked fix list with the health score."""
    return _run_site_report(spark, data_dir, SHOP, "audit").read("audit.fix_list")


def tracking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shop's weekly and monthly tracking defects and health, flagging regressions."""
    return _run_site_report(spark, data_dir, SHOP, "trend").read("trend.buckets")


def event_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shop's funnel in stage order, flagging suspicious steps and the largest drop-off.

    `select_item` is known to be under-tracked, so it is skipped when finding the largest drop-off.
    """
    report = _run_site_report(
        spark, data_dir, SHOP, "events", unreliable_steps=("select_item",)
    )
    return report.read("events.funnel").select(*_FUNNEL_COLUMNS)


def event_funnel_report_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flat table's event funnel, with steps ordered by stage rather than frequency."""
    funnel = _run_site_report(spark, data_dir, FLAT, "events").read("events.funnel")
    return funnel.select(*_FUNNEL_COLUMNS)


def under_tracked_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically detect each storefront's under-tracked steps and its largest true drop-off."""
    return _union_report_sections(
        spark, data_dir, STOREFRONTS, "steps.funnel", skip_gate=True
    )


def discovered_param_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly coverage of every parameter found in each export, flagging regressions."""
    return _union_report_sections(
        spark, data_dir, ALL_EXPORTS, "params.weekly", skip_gate=True
    )


def quirk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for data quirks that distort results and return the extent of each."""
    return _union_report_sections(spark, data_dir, ALL_EXPORTS, "quirks.reach").drop(
        "judged"
    )


def user_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscription product's user-level funnel by source, device and country."""
    report = _run_site_report(
        spark, data_dir, PRODUCT, "users", dimensions=USER_DIMENSIONS
    )
    return union_all(report.read(f"users.{name}") for name in (ALL, *USER_DIMENSIONS))


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shop's funnel by device, source, country and visitor type."""
    report = _run_site_report(spark, data_dir, SHOP, "segments")
    return union_all(
        report.read(f"segments.{name}") for name in (ALL, *SHOP_SETTINGS.dimensions)
    )


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention, activation, paid conversion and churn for each export's weekly cohorts."""
    cohorts = _union_report_sections(spark, data_dir, EXPORTS, "retention.cohorts")
    return cohorts.withColumnRenamed("cohort", "cohort_week")


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop's headline metrics for its latest week and month with the prior period."""
    headline = _run_site_report(spark, data_dir, SHOP, "kpis").read("kpis.headline")
    return headline.filter(col("metric") != "wau_mau")


def full_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and all analyses on each export and return the headline metrics."""
    return Datasets(spark, data_dir).each(
        EXPORTS,
        lambda name: _run_site_report(spark, data_dir, name).read("summary.headline"),
    )


def cross_analysis_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize the shop's tracking action items using the findings from all analyses."""
    return _run_site_report(spark, data_dir, SHOP, "summary").read("summary.priorities")


def run_scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the funnel for each requested table and date window, rejecting invalid requests."""
    datasets = Datasets(spark, data_dir)
    paths = {name: datasets.path(name) for name in EVENT_TABLES}
    return scan_requests.run_scan_requests(
        spark,
        datasets.table("scan_requests"),
        paths,
        FLAT,
        FLAT_WINDOW,
        new_temp_path(spark, "scans"),
    )


def _run_site_report(
    spark: SparkSession, data_dir: str, name: str, *parts: str, **options
) -> Snapshot:
    datasets = Datasets(spark, data_dir)
    output_dir = new_temp_path(spark, "report")
    settings = replace(
        SHOP_SETTINGS if name == SHOP else SiteSettings(), parts=parts, **options
    )
    return site_report(
        spark,
        datasets.path(name),
        None,
        None,
        output_dir,
        settings,
        datasets.vocabulary(),
    )


def _union_report_sections(
    spark: SparkSession, data_dir: str, names: Sequence[str], section: str, **options
) -> DataFrame:
    """Run the report part containing `section` on each table and union the resulting sections."""
    part = section.partition(".")[0]
    return Datasets(spark, data_dir).each(
        names,
        lambda name: _run_site_report(spark, data_dir, name, part, **options).read(
            section
        ),
    )


def _funnel_overview(
    spark: SparkSession, table_path: str, window: DateWindow
) -> DataFrame:
    report = funnel_report(
        spark, table_path, window.start, window.end, new_temp_path(spark, "report")
    )
    section_labels = {ALL: "baseline", "source": "traffic_source"}
    by_session = report.read("funnels").replace(section_labels, subset="dimension")
    by_user = report.read("user_conversion").filter(col("step_no").isNotNull())
    step_cols = ["segment", "step_no", "event_name"]
    return (
        by_session.select("dimension", *step_cols, "base", "sessions", "share")
        .union(
            by_user.select(lit("users"), *step_cols, "users", "converters", "conv_rate")
        )
        .toDF("section", "segment", "step_no", "step", "base", "reached", "rate")
    )
