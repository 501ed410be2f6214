"""Site report sections: the data quality gate, the individual analyses, and the overall summary.

Each function maps the section names of one analysis to their builders. Builders are lazy and run
only when their section is requested.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, count, count_if, lit

from clickloom.conventions import PURCHASE
from clickloom.dates import DateWindow
from clickloom.functions.ratios import safe_ratio
from clickloom.operators import (
    coverage,
    discovered_params,
    discovery,
    funnels,
    kpis,
    lifecycle,
    priorities,
    quality,
    quirks,
    recommendations,
    retention,
    segments,
    sequences,
    trends,
)
from clickloom.plans.sections import Builders
from clickloom.plans.site import Site
from clickloom.relational import (
    volume_sort_order,
    literal_rows,
    named_struct,
    union_with_label,
    union_all,
)
from clickloom.sources.layouts import Layout
from clickloom.sources.schemas import FIELD_DESCRIPTION, missing_fields, describe_field

CHECKOUT_PAIR = ("begin_checkout", PURCHASE)
# Maximum number of segments to report for each high-cardinality dimension.
MAX_SEGMENTS_SHOWN = {"country": 12, "state": 15}
# Optional columns that each quirk check requires. The check is skipped if any are missing.
QUIRK_COLUMNS = {
    "placeholder_ids": ["ecommerce.transaction_id"],
    "inflated_items": ["items"],
}


def quality_gate_sections(site: Site) -> Builders:
    """Return builders for the schema check, property type inference and data quality checks."""

    def build_quality_checks() -> DataFrame:
        visits, deliveries, tallies = site.rollups.all_of(
            "visits", "deliveries", "tallies"
        )
        checks = quality.run_quality_checks(
            visits, deliveries, site.property_type(), tallies=tallies
        )
        not_applicable = (
            () if site.layout is Layout.EXPORT else ("null_cookie", "zero_params")
        )
        return checks.filter(~col("check_name").isin(*not_applicable))

    def describe_required_fields() -> DataFrame:
        fields = [
            describe_field(site.table.schema, f)
            for f in quality.REQUIRED_FIELDS[site.layout]
        ]
        return literal_rows(site.table.sparkSession, fields, FIELD_DESCRIPTION)

    return {
        "gate.columns": describe_required_fields,
        "gate.property_type": lambda: discovery.infer_property_type(
            site.rollups["inventory"], site.roles, site.settings.property_type
        ),
        "gate.verdicts": build_quality_checks,
    }


def audit_sections(site: Site) -> Builders:
    """Return builders for the per-event tracking audit and its ranked list of fixes."""
    roles = site.roles
    report = site.report
    rollups = site.rollups

    def build_inventory() -> DataFrame:
        pages = rollups["contents"].select("event_name", "page")
        reach = discovery.event_reach(_union_rollups(rollups["visits"], pages), roles)
        return reach.withColumn("property_type", lit(site.property_type()))

    return {
        "audit.inventory": build_inventory,
        "audit.param_coverage": lambda: coverage.param_coverage(
            rollups["tallies"], site.expected_params
        ),
        "audit.placeholders": lambda: coverage.check_placeholders(rollups["contents"]),
        "audit.duplicates": lambda: quality.duplicates_by_event(rollups["deliveries"]),
        "audit.orphans": lambda: quality.orphan_events(rollups["visits"], roles),
        "audit.session_anomalies": lambda: quality.session_anomalies(
            rollups["moments"]
        ),
        "audit.missing_events": lambda: discovery.missing_events(
            rollups["inventory"], roles, site.property_type()
        ),
        "audit.role_volumes": lambda: coverage.check_role_volumes(
            rollups["inventory"], roles
        ),
        "audit.health_score": lambda: coverage.health_score(
            report["audit.param_coverage"]
        ),
        "audit.fix_list": lambda: recommendations.fix_list(
            report["audit.param_coverage"],
            report["gate.verdicts"],
            roles,
            site.absent_columns,
        ),
    }


def trend_sections(site: Site) -> Builders:
    """Return builders for data quality and health score trends, including regressions."""
    report = site.report
    rollups = site.rollups
    units = site.settings.trend_units
    return {
        "trend.buckets": lambda: trends.flag_regressions(
            trends.quality_trend(
                rollups["tallies"], rollups["deliveries"], site.span(), units
            ),
            trends.health_trend(rollups["tallies"], site.expected_params, units),
        ),
        "trend.param_regressions": lambda: trends.param_regressions(
            rollups["tallies"], site.expected_params
        ),
        "trend.volume_growth": lambda: trends.volume_growth(
            rollups["tallies"], site.span(), units[0]
        ),
        "trend.flagged": lambda: report["trend.buckets"].filter("regressed"),
    }


def param_sections(site: Site) -> Builders:
    """Return builders for discovered event parameters, their weekly trend and regressions."""
    report, rollups = site.report, site.rollups
    return {
        "params.map": lambda: discovered_params.discovered_params(rollups["tallies"]),
        "params.weekly": lambda: discovered_params.param_trend(
            rollups["tallies"], report["params.map"]
        ),
        "params.health": lambda: report["params.weekly"][
            "week_start", "health_score"
        ].distinct(),
        "params.regressed": lambda: discovered_params.regressed_params(
            report["params.weekly"]
        ),
    }


def event_sections(site: Site) -> Builders:
    """Return builders for the discovered funnel and the events to add, fix or remove."""
    roles = site.roles
    report = site.report
    rollups = site.rollups

    def build_session_funnel() -> DataFrame:
        steps = funnels.step_funnel(rollups["sessions"], report["events.steps"])
        flagged = funnels.flag_suspicious_steps(steps)
        return funnels.mark_biggest_drop_off(flagged, site.settings.unreliable_steps)

    def build_user_funnel() -> DataFrame | None:
        """Build the SaaS funnel per user, one step per stage, since subscribing takes days."""
        if not site.is_saas():
            return None
        label = F.min("event_name").alias("event_name")
        labels = report["events.steps"].groupBy("stage").agg(label)
        stages = funnels.user_funnel(rollups["visits"], roles).join(labels, "stage")
        return funnels.mark_biggest_drop_off(
            stages, site.settings.unreliable_steps, count="users"
        )

    return {
        "events.classes": lambda: discovery.classify_events(
            rollups["inventory"], roles
        ),
        "events.steps": lambda: discovery.role_steps(rollups["inventory"], roles),
        "events.funnel": build_session_funnel,
        "events.user_funnel": build_user_funnel,
        "events.data_gaps": lambda: recommendations.data_gaps(
            quality.column_completeness(
                site.table, quality.REQUIRED_FIELDS[site.layout]
            ),
            report["audit.missing_events"],
            report["audit.role_volumes"],
        ),
        "events.recommendations": lambda: recommendations.event_recommendations(
            report["events.classes"],
            report["audit.missing_events"],
            report["audit.param_coverage"],
            report["events.funnel"],
        ),
    }


def step_sections(site: Site) -> Builders:
    """Return builders for under-tracked steps, their fixes, and drop-off among the other steps."""
    report = site.report
    unreliable_steps = site.settings.unreliable_steps
    return {
        "steps.funnel": lambda: funnels.under_tracked_steps(
            site.rollups["sessions"], report["events.steps"], unreliable_steps
        ),
        "steps.fixes": lambda: recommendations.step_fixes(report["steps.funnel"]),
    }


def segment_sections(site: Site) -> Builders:
    """Return builders for per-segment funnels and the best and worst performing segments."""
    settings, rollups = site.settings, site.rollups

    def build_completeness() -> DataFrame:
        columns = site.user_dimensions() or ["source"]
        completeness = quality.column_completeness(
            rollups["visits"], columns, weight="events"
        )
        return completeness.select("field", "events", "null_rows", "empty_rows")

    def build_segment_funnel(dimension: str) -> DataFrame:
        totals = rollups["segment_totals"].filter(col("dimension") == dimension)
        if dimension in MAX_SEGMENTS_SHOWN:
            totals = segments.largest_segments(
                totals, MAX_SEGMENTS_SHOWN[dimension]
            ).drop("place")
        steps = site.segment_steps()
        ratios = (
            {"checkout_to_purchase": CHECKOUT_PAIR}
            if set(CHECKOUT_PAIR) <= set(steps)
            else {}
        )
        rates = segments.segment_funnel(totals, steps, **ratios)
        flagged = segments.mark_artifacts(rates, settings.own_domains)
        return flagged.orderBy(volume_sort_order("sessions", "segment"))

    return {
        "segments.fill": build_completeness,
        **{
            f"segments.{dimension}": partial(build_segment_funnel, dimension)
            for dimension in (segments.ALL, *settings.dimensions)
        },
        "segments.best_worst": lambda: segments.best_worst_segments(
            rollups["segment_totals"], site.conversion_event(), settings.own_domains
        ),
        "segments.attribution": lambda: segments.attribution_artifacts(
            rollups["sessions"], settings.own_domains, site.conversion_event()
        ),
    }


def user_sections(site: Site) -> Builders:
    """Return builders for user-level funnels by segment and for login ID coverage."""

    def build_user_funnel(dimension: str) -> DataFrame:
        return site.rollups["user_segments"].filter(col("dimension") == dimension)

    dimensions = (segments.ALL, *site.user_dimensions())
    return {
        "users.logins": partial(_login_coverage, site),
        "users.steps": lambda: discovery.role_steps(
            site.rollups["inventory"], site.roles
        ),
        **{
            f"users.{dimension}": partial(build_user_funnel, dimension)
            for dimension in dimensions
        },
    }


def retention_sections(site: Site) -> Builders:
    """Return builders for cohort retention and, where tracked, activation, payment and churn."""
    roles = site.roles
    rollups = site.rollups
    unit = site.settings.cohort_unit
    # Weekly cohorts use the conventional one-month horizon; others run to the end of the data.
    horizon = retention.DEFAULT_HORIZON if unit == "week" else None

    def build_cohorts() -> DataFrame:
        return retention.assign_cohorts(rollups["users"], site.span())

    def build_plan_rates(
        compute_rates: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        return compute_rates(rollups["journeys"]) if site.is_saas() else None

    def build_repeat_purchases() -> DataFrame | None:
        if site.is_saas():
            return None
        events = _union_rollups(
            rollups["milestones"], rollups["visits"].select("user_key")
        )
        return retention.repeat_purchase(events, site.conversion_event())

    def build_retention_matrix() -> DataFrame:
        matrix = retention.retention_matrix(
            site.report["retention.cells"], unit, horizon
        )
        return matrix.join(
            site.report["retention.lifecycle"], "cohort", "left"
        ).orderBy("cohort")

    return {
        "retention.logins": partial(_login_coverage, site),
        "retention.cells": lambda: retention.cohort_retention(
            build_cohorts(), site.span(), unit, horizon
        ),
        "retention.lifecycle": lambda: lifecycle.lifecycle_by_cohort(
            rollups["journeys"], build_cohorts(), unit
        ),
        "retention.suggested_events": lambda: lifecycle.untracked_lifecycle_roles(
            rollups["inventory"], roles
        ),
        "retention.trials": partial(build_plan_rates, lifecycle.trial_to_paid),
        "retention.churn": partial(build_plan_rates, lifecycle.churn_proxy),
        "retention.buyers": build_repeat_purchases,
        "retention.cohorts": build_retention_matrix,
    }


def kpi_sections(site: Site) -> Builders:
    """Return builders for the recurring KPI report, as of the last day with data."""
    report, rollups = site.report, site.rollups
    periods = {name: kpis.PERIODS[name] for name in site.settings.kpi_periods}

    def build_headline_kpis() -> DataFrame:
        snapshot = kpis.kpi_snapshot(rollups["activity"], site.span().end, periods)
        snapshot = kpis.with_wau_mau(
            snapshot, report["kpis.active_users"], site.span().end
        )
        return snapshot.orderBy("period", "metric")

    return {
        "kpis.active_users": lambda: kpis.rolling_active_users(
            rollups["users"], site.span()
        ),
        "kpis.daily": lambda: kpis.daily_series(rollups["activity"], site.span()),
        "kpis.top": lambda: kpis.top_pages_and_events(rollups["contents"]),
        "kpis.macro_funnel": lambda: funnels.funnel_by_period(
            rollups["sessions"],
            discovery.role_steps(
                rollups["inventory"], site.roles, funnels.MACRO_STAGES
            ),
        ),
        "kpis.headline": build_headline_kpis,
        "kpis.daily_profile": lambda: kpis.daily_profile(report["kpis.daily"]),
    }


def quirk_sections(site: Site) -> Builders:
    """Return builders for the prevalence of each known data quirk and its supporting evidence."""
    events = site.events
    roles = site.roles
    report = site.report
    rollups = site.rollups
    checks = {
        "value_slots": lambda: quirks.value_slots(rollups["patterns"]),
        "hollow_params": lambda: quirks.hollow_params(report["quirks.usable_values"]),
        "placeholder_ids": lambda: quirks.placeholder_ids(report["audit.placeholders"]),
        "inflated_items": lambda: quirks.inflated_items(rollups["patterns"]),
        "rigid_shapes": lambda: quirks.rigid_shapes(rollups["shapes"]),
        "page_load": lambda: quirks.page_load(rollups["moments"], roles),
    }

    def run_check(quirk: str) -> DataFrame:
        if not missing_fields(site.table.schema, QUIRK_COLUMNS.get(quirk, ())):
            return checks[quirk]().withColumn("judged", lit(True))
        schema = "affected bigint, total bigint, judged boolean"
        return literal_rows(events.sparkSession, [(None, None, False)], schema)

    def build_segment_dropoffs() -> DataFrame | None:
        steps = discovery.step_names(report["steps.funnel"].filter("NOT under_tracked"))
        return (
            segments.biggest_leak(rollups["segment_totals"], steps)
            if len(steps) > 1
            else None
        )

    return {
        "quirks.reach": lambda: union_with_label(
            "quirk", {quirk: run_check(quirk) for quirk in checks}
        ),
        "quirks.triggers": lambda: sequences.page_load_triggers(
            rollups["moments"], roles
        ),
        "quirks.param_map": lambda: discovery.param_map(rollups["patterns"]),
        "quirks.page_map": lambda: discovery.event_page_map(rollups["contents"]),
        "quirks.value_coverage": lambda: coverage.value_coverage(events),
        "quirks.usable_values": lambda: quirks.usable_values(rollups["patterns"]),
        "quirks.item_lengths": lambda: coverage.item_cardinality(rollups["patterns"]),
        "quirks.shapes": lambda: sequences.top_session_sequences(
            rollups["moments"], shapes=rollups["shapes"]
        ),
        "quirks.returning_lift": lambda: segments.new_returning_conversion(
            rollups["visits"], site.conversion_event()
        ),
        "quirks.segment_leaks": build_segment_dropoffs,
    }


def summary_sections(site: Site) -> Builders:
    """Return builders for the headline metrics and the ranked findings across all analyses."""
    report = site.report

    def build_event_findings() -> DataFrame:
        dead_events = priorities.dead_event_findings(report["events.classes"])
        if site.is_saas():
            return dead_events.unionByName(
                priorities.leak_findings(report["events.user_funnel"])
            )
        funnel = report["steps.funnel"]
        return union_all(
            [
                dead_events,
                priorities.leak_findings(funnel),
                priorities.step_findings(funnel),
            ]
        )

    def build_ranked_findings() -> DataFrame:
        findings = {
            "audit": priorities.audit_findings(
                report["gate.verdicts"],
                report["audit.param_coverage"],
                report["audit.role_volumes"],
                report["audit.missing_events"],
                site.roles,
            ),
            "trend": priorities.param_regression_findings(
                report["trend.param_regressions"], site.roles
            ),
            "params": priorities.unexpected_param_findings(
                report["params.regressed"], site.expected_params
            ),
            "events": build_event_findings(),
            "segments": priorities.segment_findings(
                report["segments.best_worst"], report["segments.attribution"]
            ),
            "retention": priorities.retention_findings(
                report["retention.cells"], report["retention.suggested_events"]
            ),
            "kpis": priorities.kpi_findings(report["kpis.headline"]),
        }
        return priorities.rank_findings(findings)

    return {
        "summary.headline": lambda: _headline_metrics(site),
        "summary.priorities": build_ranked_findings,
    }


SECTIONS = {
    "audit": audit_sections,
    "trend": trend_sections,
    "params": param_sections,
    "events": event_sections,
    "steps": step_sections,
    "segments": segment_sections,
    "users": user_sections,
    "retention": retention_sections,
    "kpis": kpi_sections,
    "quirks": quirk_sections,
    "summary": summary_sections,
}


def _union_rollups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two rollups into one events table, for analyses that need columns from both."""
    return left.unionByName(right, allowMissingColumns=True)


def _login_coverage(site: Site) -> DataFrame:
    visits = site.rollups["visits"]
    return quality.identity_coverage(
        visits, site.conversion_event(), site.property_type()
    )


def _headline_metrics(site: Site) -> DataFrame:
    goal = lit(site.goal()).cast("string")
    is_converted = array_contains("event_names", goal)
    is_returning = ~col("is_new")
    session_metrics = named_struct(
        sessions=count("*"),
        conversion=safe_ratio(count_if(is_converted), count("*")),
        returning_conversion=safe_ratio(
            count_if(is_converted & is_returning), count_if(is_returning)
        ),
    )
    last_month = DateWindow.ending(site.span().end, kpis.MONTH_DAYS - 1)
    mau = count_if(last_month.contains(array_max("active_dates")))
    users = site.rollups["users"]
    metrics = site.report["gate.verdicts"].filter("check_name = 'duplicates'")
    metrics = metrics.withColumn(
        "session_figures", site.rollups["sessions"].agg(session_metrics).scalar()
    )
    return metrics.select(
        col("total").alias("events"),
        col("failing").alias("duplicates"),
        site.report["audit.health_score"]
        .select("health_score")
        .scalar()
        .alias("health_score"),
        goal.alias("goal"),
        "session_figures.*",
        retention.returned_share(users).scalar().alias("returned_share"),
        users.agg(mau).scalar().alias("mau"),
    )
