"""Data quality and tracking coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import coverage, quality
from clickloom.operators.rollups import (
    delivery_counts,
    event_param_counts,
    session_table,
)
from clickloom.queries.datasets import (
    EVENT_TABLES,
    EXPORT_COLUMN_NAMES,
    EXPORTS,
    FLAT,
    FLAT_WINDOW,
    CONVERSION_EVENTS,
    PROPERTY_TYPE,
    SHOP,
    SHOP_DOMAINS,
    Datasets,
)
from clickloom.runtime import new_temp_path
from clickloom.sources.layouts import canonical_events
from clickloom.sources.parquet import write_parquet


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and fill rate of the expected columns in each table."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EVENT_TABLES, lambda name: quality.column_completeness(datasets.table(name))
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the flat table for missing keys and duplicate IDs."""
    return quality.quality_gate(Datasets(spark, data_dir).events(FLAT, FLAT_WINDOW))


def gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on each export and return a pass, fail or note for each check."""
    datasets = Datasets(spark, data_dir)

    def run_checks(name: str) -> DataFrame:
        events = datasets.events(name)
        return quality.run_quality_checks(
            events, delivery_counts(events), PROPERTY_TYPE[name]
        )

    return datasets.each(EXPORTS, run_checks)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated shop export to a new directory and return the duplicated events."""
    export = Datasets(spark, data_dir).table(SHOP)
    write_parquet(quality.deduplicate(export), new_temp_path(spark, "deduplicated"))
    duplicates = quality.duplicate_events(canonical_events(export))
    key_cols = ["cookie_id", "event_micros", "event_name", "session_id"]
    return duplicates.select(
        *key_cols, *duplicates.drop(*key_cols).columns
    ).withColumnsRenamed(EXPORT_COLUMN_NAMES)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery lag of each export's rows, in days."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EXPORTS, lambda name: quality.delivery_lag(datasets.events(name))
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shop events that have no session or whose session has no start event."""
    datasets = Datasets(spark, data_dir)
    return quality.orphan_events(datasets.events(), datasets.roles())


def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's session sizes are plausible."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EVENT_TABLES,
        lambda name: quality.session_integrity(session_table(datasets.events(name))),
    )


def session_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous sessions in the shop export."""
    anomalies = quality.session_anomalies(Datasets(spark, data_dir).events())
    reordered = anomalies.select("cookie_id", *anomalies.drop("cookie_id").columns)
    return reordered.withColumnsRenamed(EXPORT_COLUMN_NAMES)


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's login ID coverage is sufficient for user-level analysis."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EVENT_TABLES,
        lambda name: quality.identity_coverage(
            datasets.events(name), CONVERSION_EVENTS[name], PROPERTY_TYPE[name]
        ),
    )


def trusted_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how row and session quality filters affect the shop's funnel and revenue."""
    steps = {
        "view_sessions": "view_item",
        "cart_sessions": "add_to_cart",
        "purchase_sessions": "purchase",
    }
    return quality.trusted_funnel(
        Datasets(spark, data_dir).events(), steps, SHOP_DOMAINS
    )


def param_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each export's events include their expected parameters."""
    datasets = Datasets(spark, data_dir)
    expected = datasets.expected_params()
    return datasets.each(
        EXPORTS,
        lambda name: coverage.param_coverage(
            event_param_counts(datasets.events(name)), expected
        ),
    )


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of expected parameters that are reliably present in each export."""
    return coverage.health_score(param_coverage(spark, data_dir), ["dataset"])


def zero_param_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each event in the exports fires with no parameters."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EXPORTS,
        lambda name: coverage.zero_param_events(
            event_param_counts(datasets.events(name))
        ),
    )


def param_value_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key presence with usable-value coverage for the shop's expected parameters."""
    datasets = Datasets(spark, data_dir)
    return coverage.param_value_presence(datasets.events(), datasets.expected_params())


def placeholder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop events whose transaction ID is a constant placeholder."""
    return coverage.check_placeholders(Datasets(spark, data_dir).events())


def value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the shop's monetary amounts by the value field that stores them."""
    return coverage.value_coverage(Datasets(spark, data_dir).events())


def role_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles with far fewer rows than the next role, in the shop export and flat table."""
    datasets = Datasets(spark, data_dir)
    roles = datasets.roles()
    return datasets.each(
        [SHOP, FLAT],
        lambda name: coverage.check_role_volumes(datasets.inventory(name), roles),
    )


def item_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize item array sizes for each shop event."""
    return coverage.item_cardinality(Datasets(spark, data_dir).events())
