"""Combine the findings of all analyses into one prioritized action list.

Each function converts the result of one analysis into findings: an `action` on a `subject`, the
`evidence` text, a `concern`, and an `impact` from 0 to 1 that ranks findings of equal concern.
Findings with the same subject and `cause` are merged into a single action item.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    element_at,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    nvl,
    row_number,
    sort_array,
    struct,
    when,
)

from clickloom.functions.aggregates import total
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.values import ColumnLike, as_column
from clickloom.operators.funnels import PAGE_LOAD_RATIO
from clickloom.operators.recommendations import describe_role_volume, step_fixes
from clickloom.relational import union_with_label, union_all, with_group_aggregates


class Concern(IntEnum):
    """Severity of a finding. Incorrect data ranks first, then missing data, then insights."""

    DISTORTS_ALL_FIGURES = 1
    BREAKS_THE_FUNNEL = 2
    LEAVES_A_BLIND_SPOT = 3
    LOSES_CUSTOMERS = 4
    HOUSEKEEPING = 5


# A root cause reported by several analyses. Other findings are merged only if their actions match.
LOST_PARAMETERS = "lost parameters"


def rank_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the named analyses' findings by subject and cause, and assign each a `priority`.

    The most severe finding in each group sets the action and rank. Evidence is kept from all.
    """
    sort_keys = [col("concern"), nvl(-col("impact"), lit(1)).alias("rank")]
    finding = struct(*sort_keys, "analysis", "evidence", "action", "impact")
    merged = union_with_label("analysis", findings).groupBy("subject", "cause")
    merged = merged.agg(sort_array(collect_list(finding)).alias("findings"))
    top_finding = col("findings")[0]
    priority_window = Window.orderBy(
        top_finding["concern"], top_finding["rank"], "subject", "cause"
    )
    concern_names = lit([concern.name.lower() for concern in Concern])
    return merged.select(
        row_number().over(priority_window).alias("priority"),
        element_at(concern_names, top_finding["concern"]).alias("concern"),
        array_join(array_distinct("findings.analysis"), ", ").alias("analysis"),
        top_finding["action"].alias("action"),
        "subject",
        array_join("findings.evidence", "; ").alias("evidence"),
        top_finding["impact"].alias("impact"),
    )


def audit_findings(
    verdicts: DataFrame,
    coverage: DataFrame,
    role_volumes: DataFrame,
    missing_events: DataFrame,
    roles: DataFrame,
) -> DataFrame:
    """Report failed data quality checks, missing parameters, and low-volume or missing events."""
    failure_rate = safe_ratio("failing", "total")
    is_failure = col("verdict") == "FAIL"
    check_findings = _build_findings(
        verdicts.filter("verdict != 'PASS'"),
        _concern_when(
            is_failure, Concern.DISTORTS_ALL_FIGURES, Concern.LEAVES_A_BLIND_SPOT
        ),
        "FIX",
        "check_name",
        failure_rate,
        format_string(
            "%d of %d (%.1f%%) fail this check", "failing", "total", 100 * failure_rate
        ),
    )
    defects = coverage.filter("defect").groupBy("event_name")
    defects = defects.agg(
        _joined_param_keys(), (1 - F.sum("carrying") / F.sum("events")).alias("lacking")
    )
    param_findings = _build_findings(
        defects.join(roles, "event_name", "left"),
        _event_concern(),
        "FIX",
        "event_name",
        "lacking",
        format_string("lacks %s in %.1f%% of cases", "keys", 100 * col("lacking")),
        LOST_PARAMETERS,
    )
    volume_findings = _build_findings(
        role_volumes.filter("verdict = 'FAIL'"),
        Concern.LEAVES_A_BLIND_SPOT,
        "FIX",
        "upstream_role",
        1 - col("ratio"),
        describe_role_volume(),
    )
    missing_event_findings = _build_findings(
        missing_events.filter("NOT role_covered"),
        Concern.LEAVES_A_BLIND_SPOT,
        "ADD",
        "event_name",
        lit(None),
        format_string(
            "is never sent, and would make the %s stage measurable", "unblocks"
        ),
    )
    return union_all(
        [check_findings, param_findings, volume_findings, missing_event_findings]
    )


def param_regression_findings(
    regressions: DataFrame, roles: DataFrame, full_impact_days: int = 14
) -> DataFrame:
    """Report each parameter's ongoing outage in `param_regressions`, or else its longest one.

    A short outage ranks lower than a long one, but is reported from its first day.
    """
    outage = struct(~col("recovered"), "bad_days", "first_date", "recovered")
    worst_outages = regressions.groupBy("event_name", "param_key").agg(
        F.max(outage).alias("outage")
    )
    outages = worst_outages.groupBy("event_name", "outage").agg(_joined_param_keys())
    recovered = col("recovered")
    return _build_findings(
        outages.select("event_name", "keys", "outage.*").join(
            roles, "event_name", "left"
        ),
        when(recovered, Concern.HOUSEKEEPING.value).otherwise(_event_concern()),
        when(recovered, "ANNOTATE").otherwise("FIX"),
        "event_name",
        least(col("bad_days") / full_impact_days, lit(1)),
        format_string(
            "lost %s on %s for %d days, %s",
            "keys",
            col("first_date").cast("string"),
            "bad_days",
            when(recovered, "since mended").otherwise("and that still lasts"),
        ),
        LOST_PARAMETERS,
    )


def unexpected_param_findings(
    regressions: DataFrame, expected_params: DataFrame, minor_threshold: float = 0.2
) -> DataFrame:
    """Report ongoing regressions in `regressed_params` for parameters not listed as expected."""
    unexpected = regressions.filter("lasts").join(
        expected_params, ["event_name", "param_key"], "left_anti"
    )
    event_regressions = unexpected.groupBy("event_name").agg(
        _joined_param_keys(),
        F.min("first_week").cast("string").alias("since"),
        (1 - F.min("last_coverage")).alias("lacking"),
    )
    evidence = "has been losing %s since the week of %s, lately in %.1f%% of cases"
    return _build_findings(
        event_regressions,
        _concern_when(
            col("lacking") <= minor_threshold,
            Concern.HOUSEKEEPING,
            Concern.LEAVES_A_BLIND_SPOT,
        ),
        "FIX",
        "event_name",
        "lacking",
        format_string(evidence, "keys", "since", 100 * col("lacking")),
        LOST_PARAMETERS,
    )


def step_findings(funnel: DataFrame) -> DataFrame:
    """Report steps flagged by `under_tracked_steps`, and middle steps with almost no drop-off.

    Each step is compared with the last correctly tracked step before it, so upstream tracking gaps
    are not attributed to it.
    """
    fixes = step_fixes(funnel)
    under_tracked = _build_findings(
        fixes,
        Concern.BREAKS_THE_FUNNEL,
        "FIX",
        "event_name",
        "missed_share",
        "evidence",
    )
    pass_through = col("pass_through")
    is_middle = col("step_no") < col("last_step")
    steps = with_group_aggregates(funnel, last_step=F.max("step_no"))
    evidence = (
        "has %.0f%% of the sessions of %s, so it may not fire on what the visitor does"
    )
    trigger_findings = _build_findings(
        steps.filter(is_middle & (pass_through > PAGE_LOAD_RATIO)),
        Concern.BREAKS_THE_FUNNEL,
        "CHECK",
        "event_name",
        # Halve the impact so a suspected issue ranks below a confirmed one of the same size.
        least(pass_through, lit(1)) / 2,
        format_string(evidence, 100 * pass_through, "from_step"),
    )
    return under_tracked.unionByName(trigger_findings)


def leak_findings(funnel: DataFrame) -> DataFrame:
    """Report the funnel step flagged by `mark_biggest_drop_off`."""
    pass_through = col("pass_through")
    return _build_findings(
        funnel.filter("biggest_leak"),
        Concern.LOSES_CUSTOMERS,
        "INVESTIGATE",
        "event_name",
        greatest(1 - pass_through, lit(0)),
        format_string(
            "is the biggest leak, keeping %.1f%% of %s", 100 * pass_through, "from_step"
        ),
    )


def dead_event_findings(event_classes: DataFrame) -> DataFrame:
    """Report events that `classify_events` flags as noise with near-zero volume."""
    return _build_findings(
        event_classes.filter("near_dead AND event_class = 'noise'"),
        Concern.HOUSEKEEPING,
        "REMOVE",
        "event_name",
        "share",
        format_string("is noise with only %d rows", "events"),
    )


def segment_findings(best_worst: DataFrame, sources: DataFrame) -> DataFrame:
    """Report segments with clearly lower conversion, and sources that are attribution artifacts."""
    gap_findings = _build_findings(
        best_worst.filter("NOT is_flat AND worst_pct < best_pct"),
        Concern.LOSES_CUSTOMERS,
        "INVESTIGATE",
        concat_ws(" ", "dimension", "worst_segment"),
        1 - safe_ratio("worst_pct", "best_pct"),
        format_string(
            "converts %.1f%% against %.1f%% for %s",
            "worst_pct",
            "best_pct",
            "best_segment",
        ),
    )
    is_artifact = col("kind").isin("filler", "self_referral")
    share = safe_ratio(total("sessions", is_artifact), total("sessions"))
    artifact_findings = _build_findings(
        sources.agg(share.alias("share")).filter(col("share") > 0),
        Concern.HOUSEKEEPING,
        "IGNORE",
        lit("filler sources and self-referrals"),
        "share",
        format_string(
            "hold %.1f%% of the sessions but are no channels", 100 * col("share")
        ),
    )
    return gap_findings.unionByName(artifact_findings)


def retention_findings(
    retention: DataFrame, untracked_roles: DataFrame, min_retention: float = 0.2
) -> DataFrame:
    """Report low retention in the period after first touch, and untracked activation."""
    next_period = retention.filter("offset = 1 AND observed")
    next_period = next_period.agg(
        safe_ratio(F.sum("active"), F.sum("cohort_size")).alias("back")
    )
    low_retention = _build_findings(
        next_period.filter(col("back") < min_retention),
        Concern.LOSES_CUSTOMERS,
        "INVESTIGATE",
        lit("new users"),
        1 - col("back"),
        format_string("only %.1f%% come back in the next period", 100 * col("back")),
    )
    untracked_activation = _build_findings(
        untracked_roles.filter("event_role = 'activation'"),
        Concern.LEAVES_A_BLIND_SPOT,
        "ADD",
        "suggested_event",
        lit(None),
        lit("no event marks activation, the leading indicator of retention"),
    )
    return low_retention.unionByName(untracked_activation)


def kpi_findings(snapshot: DataFrame, min_decline: float = 0.1) -> DataFrame:
    """Report KPIs that dropped by at least `min_decline` as a fraction of their previous value."""
    decline = 1 - safe_ratio("value", "previous")
    return _build_findings(
        snapshot.filter((col("previous") > 0) & (decline >= min_decline)),
        Concern.LOSES_CUSTOMERS,
        "INVESTIGATE",
        "metric",
        least(decline, lit(1)),
        format_string("fell by %.1f%% against the %s before", 100 * decline, "period"),
    )


def _event_concern() -> Column:
    return _concern_when(
        isnotnull("stage"), Concern.BREAKS_THE_FUNNEL, Concern.LEAVES_A_BLIND_SPOT
    )


def _joined_param_keys() -> Column:
    return array_join(sort_array(collect_list("param_key")), ", ").alias("keys")


def _concern_when(condition: Column, concern: Concern, otherwise: Concern) -> Column:
    return when(condition, concern.value).otherwise(otherwise.value)


def _build_findings(
    df: DataFrame,
    concern: Concern | Column,
    action: str | Column,
    subject: ColumnLike,
    impact: ColumnLike,
    evidence: ColumnLike,
    cause: str | None = None,
) -> DataFrame:
    return df.select(
        lit(concern).alias("concern"),
        lit(action).alias("action"),
        as_column(subject).alias("subject"),
        lit(action if cause is None else cause).alias("cause"),
        as_column(evidence).alias("evidence"),
        F.round(as_column(impact).cast("double"), 6).alias("impact"),
    )
