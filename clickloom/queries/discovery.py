"""Queries for discovering the events and parameters in each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.conventions import SAAS
from clickloom.operators import discovery, recommendations, role_suggestions, sketches
from clickloom.operators.coverage import param_coverage
from clickloom.operators.funnels import flag_suspicious_steps, step_funnel
from clickloom.operators.rollups import (
    event_counts,
    event_param_counts,
    session_table,
    sum_events,
)
from clickloom.queries.datasets import (
    EVENT_TABLES,
    EXPORTS,
    FLAT,
    FLAT_WINDOW,
    PROPERTY_TYPE,
    SHOP,
    Datasets,
)
from clickloom.relational import volume_sort_order, union_all
from clickloom.runtime import materialize


def event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flat table's events by frequency, with the inferred funnel steps."""
    counts = event_counts(Datasets(spark, data_dir).events(FLAT, FLAT_WINDOW))
    inventory = discovery.event_inventory(counts).orderBy(
        *volume_sort_order("events", "event_name")
    )
    return inventory.withColumnsRenamed({"event_name": "event_type", "events": "n"})


def event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and the row, user and page counts for each shop event."""
    datasets = Datasets(spark, data_dir)
    return discovery.event_reach(datasets.events(), datasets.roles())


def approx_event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, session and page counts for each shop event."""
    return sketches.approx_event_reach(Datasets(spark, data_dir).events())


def param_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's parameters and the typed value fields they use, for both exports."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        EXPORTS, lambda name: discovery.param_map(datasets.events(name))
    )


def event_page_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages on which each shop event fires."""
    return discovery.event_page_map(Datasets(spark, data_dir).events())


def discover_json_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events and their parameters for a table that stores parameters as JSON strings."""
    events = Datasets(spark, data_dir).table("events")
    return discovery.json_param_map(
        events, event="event_type", params="props", user="user_id"
    )


def infer_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's property type, then repeat for the shop with an overriding hint."""
    datasets = Datasets(spark, data_dir)
    roles = datasets.roles()
    inventories = {name: datasets.inventory(name) for name in EVENT_TABLES}
    cases = [*[(name, None) for name in EVENT_TABLES], (SHOP, SAAS)]
    return union_all(
        discovery.infer_property_type(inventories[name], roles, hint).select(
            lit(name).alias("dataset"), lit(hint).cast("string").alias("hint"), "*"
        )
        for name, hint in cases
    )


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table's events as indicative, noise or unmapped, and flag near-zero volumes."""
    datasets = Datasets(spark, data_dir)
    roles = datasets.roles()
    return datasets.each(
        EVENT_TABLES,
        lambda name: discovery.classify_events(datasets.inventory(name), roles),
    )


def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recommended events that are missing from each table."""
    datasets = Datasets(spark, data_dir)
    roles = datasets.roles()
    return datasets.each(
        EVENT_TABLES,
        lambda name: discovery.missing_events(
            datasets.inventory(name), roles, PROPERTY_TYPE[name]
        ),
    )


def event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend shop events to add, fix or remove."""
    datasets = Datasets(spark, data_dir)
    events = datasets.events()
    roles = datasets.roles()
    param_counts = materialize(event_param_counts(events))
    inventory = materialize(sum_events(param_counts))
    steps = materialize(discovery.role_steps(inventory, roles))
    funnel = step_funnel(session_table(events, discovery.step_names(steps)), steps)
    return recommendations.event_recommendations(
        discovery.classify_events(inventory, roles),
        discovery.missing_events(inventory, roles, PROPERTY_TYPE[SHOP]),
        param_coverage(param_counts, datasets.expected_params()),
        flag_suspicious_steps(funnel),
    )


def suggest_event_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a role for each event name in the exports that is missing from the vocabulary."""
    datasets = Datasets(spark, data_dir)
    roles = datasets.roles()
    return datasets.each(
        EXPORTS,
        lambda name: role_suggestions.suggest_event_roles(datasets.events(name), roles),
    )
