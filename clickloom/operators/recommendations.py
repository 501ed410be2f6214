"""Recommendations derived from audit findings. Each one is tied to an observed gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    format_string,
    isnull,
    lit,
    row_number,
    when,
)

from clickloom.functions.aggregates import total
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.values import is_event
from clickloom.operators.coverage import MIN_UPSTREAM_RATIO, health_score
from clickloom.relational import (
    explode_structs,
    named_struct,
    union_with_label,
    union_all,
)

# (upstream, downstream) event pairs. Upstream should have at least 10% of the downstream row count.
VOLUME_PAIRS = (("view_item_list", "select_item"),)


def fix_list(
    coverage: DataFrame,
    verdicts: DataFrame,
    roles: DataFrame,
    absent_columns: Sequence[str] = (),
) -> DataFrame:
    """Rank and route the defects found by `param_coverage` and the login id quality check.

    Parameters that are never sent are routed to 'tag_manager', those sent only sometimes to
    'app_code', and missing login ids and `absent_columns` to 'schema'. Funnel events rank first,
    then defects that affect the most rows. Every row includes the overall health score.
    """
    param_defects = coverage.filter("defect").join(roles, "event_name", "left")
    param_defects = param_defects.select(
        "event_name",
        "param_key",
        when(F.col("carrying") == 0, "tag_manager")
        .otherwise("app_code")
        .alias("route"),
        (F.col("events") - F.col("carrying")).alias("rows_affected"),
        "stage",
    )
    count_cols = {"user_id": "failing", **dict.fromkeys(absent_columns, "total")}
    schema_defects = verdicts.filter(F.col("check_name") == "login_id").select(
        explode_structs(
            named_struct(param_key=lit(key), rows_affected=col)
            for key, col in count_cols.items()
        ),
        lit("schema").alias("route"),
    )
    schema_defects = schema_defects.filter(F.col("rows_affected") > 0)
    priority_window = Window.orderBy(
        isnull("stage"),
        desc("rows_affected"),
        asc_nulls_last("event_name"),
        "param_key",
    )
    return param_defects.unionByName(schema_defects, allowMissingColumns=True).select(
        row_number().over(priority_window).alias("priority"),
        "event_name",
        "param_key",
        "route",
        "rows_affected",
        health_score(coverage).select("health_score").scalar().alias("health_score"),
    )


def event_recommendations(
    event_classes: DataFrame,
    missing_events: DataFrame,
    coverage: DataFrame,
    funnel: DataFrame,
    volume_pairs: Sequence[tuple[str, str]] = VOLUME_PAIRS,
) -> DataFrame:
    """Recommend events to 'ADD', 'FIX' or 'REMOVE', with the reason in the `gap` column.

    The inputs are the results of `classify_events`, `missing_events`, `param_coverage` and
    `flag_suspicious_steps`.
    """

    def find_low_volume(upstream: str, downstream: str) -> DataFrame:
        volumes = [total("events", is_event(name)) for name in (upstream, downstream)]
        ratio = event_classes.agg(safe_ratio(*volumes).alias("ratio"))
        ratio = ratio.withColumn("event_name", lit(upstream))
        return ratio.filter(F.col("ratio") < MIN_UPSTREAM_RATIO)

    findings = [
        ("ADD", "never_seen", missing_events),
        (
            "FIX",
            "param_coverage",
            coverage.filter("defect").select("event_name").distinct(),
        ),
        *[("FIX", "low_volume", find_low_volume(*pair)) for pair in volume_pairs],
        ("FIX", "step_through", funnel.filter(F.col("flag").isNotNull())),
        (
            "REMOVE",
            "near_dead",
            event_classes.filter("near_dead AND event_class = 'noise'"),
        ),
    ]
    return union_all(
        df.select(lit(action).alias("action"), "event_name", lit(gap).alias("gap"))
        for action, gap, df in findings
    )


def step_fixes(funnel: DataFrame) -> DataFrame:
    """Recommend a 'FIX' for each step flagged by `under_tracked_steps`, with its missed session share."""
    expected_sessions = F.col("sessions") + F.col("skipped")
    evidence_template = "is under-tracked: %d sessions reach a later step without it, and only %d send it"
    return funnel.filter("under_tracked").select(
        lit("FIX").alias("action"),
        "event_name",
        safe_ratio("skipped", expected_sessions).alias("missed_share"),
        format_string(evidence_template, "skipped", "sessions").alias("evidence"),
    )


def describe_role_volume() -> Column:
    """Format a row of `check_role_volumes` as a readable message."""
    columns = ("upstream_events", "downstream_events", "downstream_role")
    return format_string("has %d rows against %d for %s", *columns)


def data_gaps(
    completeness: DataFrame,
    missing_events: DataFrame,
    role_volumes: DataFrame,
    min_fill_rate: float = 0.95,
) -> DataFrame:
    """List the gaps that limit analysis: absent or sparse columns, and absent or under-tracked events.

    The inputs are the results of `column_completeness`, `missing_events` and `check_role_volumes`.
    """
    missing_rate = safe_ratio(F.col("null_rows") + F.col("empty_rows"), "events")
    # Most events legitimately have no items, so array columns are exempt from the sparsity check.
    sparse_columns = completeness.filter(
        (F.col("data_type") != "array") & (missing_rate > 1 - min_fill_rate)
    )
    gaps = {
        "absent_column": completeness.filter("NOT present").select(
            "field", lit("the table has no such column")
        ),
        "sparse_column": sparse_columns.select(
            "field",
            format_string("null or empty on %.1f%% of the rows", 100 * missing_rate),
        ),
        "absent_event": missing_events.filter("NOT role_covered").select(
            "event_name",
            format_string("would make the %s stage measurable", "unblocks"),
        ),
        "under_tracked_role": role_volumes.filter("verdict = 'FAIL'").select(
            "upstream_role", describe_role_volume()
        ),
    }
    return union_with_label(
        "gap", {gap: df.toDF("subject", "detail") for gap, df in gaps.items()}
    )
