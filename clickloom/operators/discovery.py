"""Profiling of a table's events, parameters and pages, and inference of funnel steps.

An *inventory* has one row per `event_name` with its number of `events`; see `rollups.event_counts`.
A *steps* table has a 1-based `step_no` for each `event_name` in a funnel.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_and,
    bool_or,
    col,
    count,
    desc,
    explode_outer,
    greatest,
    lit,
    map_keys,
    nvl,
    posexplode_outer,
    row_number,
    when,
)

from clickloom.conventions import ECOMMERCE, NAVIGATION_EVENTS, PROPERTY_TYPES, SAAS
from clickloom.functions.aggregates import count_distinct_where
from clickloom.functions.json_text import parse_json_map
from clickloom.functions.params import PARAM_VALUE_TYPES, param_keys
from clickloom.functions.ratios import ExactRatio, safe_ratio
from clickloom.operators.rollups import count_rows, event_counts
from clickloom.relational import null_safe_join, share_of_total

UNMAPPED = "unmapped"
RARE_EVENT_SHARE = 0.001


def event_inventory(
    inventory: DataFrame,
    noise: Collection[str] = NAVIGATION_EVENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each event's percentage of all rows and, if it is a funnel step, its `step_no`.

    Steps are the non-null event names not in `noise`, by descending frequency. If all events are
    noise, every non-null event name is a step.
    """
    group_window = Window.partitionBy(*by)
    has_name = col("event_name").isNotNull()
    is_noise = col("event_name").isin(*noise)
    flagged = inventory.withColumns(
        {
            "pct": ExactRatio.of("events", F.sum("events").over(group_window)).percent(
                1
            ),
            "_is_step": has_name & (~is_noise | bool_and(is_noise).over(group_window)),
        }
    )
    rank_window = group_window.orderBy(desc("_is_step"), desc("events"), "event_name")
    step_no = when(col("_is_step"), row_number().over(rank_window))
    return flagged.withColumn("step_no", step_no).drop("_is_step")


def discover_steps(
    inventory: DataFrame, noise: Collection[str] = NAVIGATION_EVENTS
) -> DataFrame:
    """Infer funnel steps by descending event frequency, without a role mapping."""
    ranked = event_inventory(inventory, noise)
    return ranked.filter(col("step_no").isNotNull()).select("step_no", "event_name")


def role_steps(
    inventory: DataFrame, roles: DataFrame, stages: Sequence[int] | None = None
) -> DataFrame:
    """Return observed events with a stage as steps in stage order, limited to `stages` if given."""
    funnel_roles = roles.filter(
        col("stage").isin(*stages) if stages else col("stage").isNotNull()
    )
    step_no = row_number().over(Window.orderBy("stage", "event_name"))
    observed = funnel_roles.join(inventory, "event_name", "left_semi")
    return observed.select(
        step_no.alias("step_no"), "event_name", "event_role", "stage"
    )


def step_names(steps: DataFrame) -> list[str]:
    """Collect the step names in order, for use in wide-format funnels."""
    return [
        step.event_name
        for step in sorted(steps.select("step_no", "event_name").collect())
    ]


def assign_roles(inventory: DataFrame, roles: DataFrame) -> DataFrame:
    """Add `event_role` and `event_class`, defaulting to 'unmapped' for events not in `roles`."""
    label_cols = ["event_role", "event_class"]
    labeled = inventory.join(
        roles.select("event_name", *label_cols), "event_name", "left"
    )
    return labeled.fillna(UNMAPPED, label_cols)


def classify_events(
    inventory: DataFrame, roles: DataFrame, rare_event_share: float = RARE_EVENT_SHARE
) -> DataFrame:
    """Return each event's class and share of all rows, flagging rare events as `near_dead`."""
    shares = share_of_total(inventory.select("event_name", "events"), "events")
    is_rare = (col("share") < rare_event_share).alias("near_dead")
    return assign_roles(shares, roles).select(
        "event_name", "event_class", "events", "share", is_rare
    )


def event_reach(events: DataFrame, roles: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct pages per event, and add the event's role."""
    reach = events.groupBy("event_name").agg(
        count_rows(events).alias("events"),
        count_distinct_where("user_key").alias("users"),
        count_distinct_where("page").alias("pages"),
    )
    return assign_roles(reach, roles).drop("event_class")


def event_page_map(events: DataFrame) -> DataFrame:
    """Return the pages on which each event fires, with their share of the event's rows."""
    return share_of_total(
        event_counts(events, ["event_name", "page"]), "events", ["event_name"]
    )


def param_map(events: DataFrame) -> DataFrame:
    """Profile each event's parameter keys: their share of its rows and counts by value type.

    Duplicate keys within a row are counted once, using the first occurrence.
    """
    entries = events.select("*", param_keys().alias("keys"), posexplode_outer("params"))
    key = col("col.key")
    position = nvl("pos", lit(0))
    is_first_entry = array_position("keys", key) == position + 1
    has_value = {
        dtype: col(f"col.value.{dtype}_value").isNotNull()
        for dtype in PARAM_VALUE_TYPES
    }
    counts = entries.groupBy(
        "event_name", when(is_first_entry, key).alias("param_key")
    ).agg(
        count_rows(events).alias("events"),
        *[
            count_rows(events, cond).alias(f"{dtype}_rows")
            for dtype, cond in has_value.items()
        ],
        count_rows(events, ~greatest(*has_value.values())).alias("valueless_rows"),
    )
    totals = event_counts(events).withColumnRenamed("events", "all_events")
    return null_safe_join(
        counts.filter(col("param_key").isNotNull()), totals, ["event_name"]
    ).select(
        "event_name",
        "param_key",
        "events",
        safe_ratio("events", "all_events").alias("share"),
        *[f"{dtype}_rows" for dtype in (*PARAM_VALUE_TYPES, "valueless")],
    )


def json_param_map(df: DataFrame, event: str, params: str, user: str) -> DataFrame:
    """Count rows and users per event and key, where the `params` column holds JSON strings.

    Rows with a missing, invalid or empty JSON object are counted under a null key.
    """
    keys = explode_outer(array_distinct(map_keys(parse_json_map(params))))
    counts = (
        df.select(event, user, keys.alias("param_key"))
        .groupBy(event, "param_key")
        .agg(count("*").alias("events"), count_distinct_where(user).alias("users"))
    )
    totals = event_counts(df, [event]).withColumnRenamed("events", "all_events")
    return null_safe_join(counts, totals, [event]).select(
        event,
        "param_key",
        "events",
        safe_ratio("events", "all_events").alias("share"),
        "users",
    )


def infer_property_type(
    inventory: DataFrame, roles: DataFrame, hint: str | None = None
) -> DataFrame:
    """Classify a site as e-commerce or SaaS, based on which has more distinct roles observed.

    A tie is 'unknown'. `hint` overrides `property_type`; `inferred` always holds the inferred type.
    """
    if hint not in (None, *PROPERTY_TYPES):
        raise ValueError(f"The property type is one of {PROPERTY_TYPES}, not {hint!r}")
    counts = roles.join(inventory, "event_name", "left_semi").agg(
        *[
            count_distinct_where("event_role", col("property_type") == kind).alias(
                f"{kind}_roles"
            )
            for kind in PROPERTY_TYPES
        ]
    )
    count_diff = col(f"{ECOMMERCE}_roles") - col(f"{SAAS}_roles")
    inferred = (
        when(count_diff > 0, ECOMMERCE).when(count_diff < 0, SAAS).otherwise("unknown")
    )
    return counts.withColumns(
        {"inferred": inferred, "property_type": lit(hint) if hint else inferred}
    )


def missing_events(
    inventory: DataFrame, roles: DataFrame, property_type: str
) -> DataFrame:
    """Return the events recommended for `property_type` but never sent, and what each unblocks.

    `role_covered` is true if the site sends another event with the same role.
    """
    joined = roles.join(inventory.select("event_name", "events"), "event_name", "left")
    observed = col("events").isNotNull()
    recommended = col("unblocks").isNotNull() & col("property_type").isin(
        property_type, "any"
    )
    return (
        joined.withColumn(
            "role_covered", bool_or(observed).over(Window.partitionBy("event_role"))
        )
        .filter(recommended & ~observed)
        .select("event_name", "event_role", "unblocks", "role_covered")
    )
