"""Boundary tests for data quality, coverage and trend thresholds."""

import pytest

from clickloom.dates import DateWindow
from clickloom.operators import coverage, discovery, quality, recommendations, trends
from clickloom.operators.rollups import (
    delivery_counts,
    event_counts,
    event_param_counts,
)
from tests.building import (
    make_events,
    export_table,
    make_export_row,
    micros,
    on,
    table,
    visit,
)
from tests.comparing import assert_rows_equal, assert_dataframes_equal


def make_search_events(day, n_with_term, n_without_term):
    terms = [{"search_term": "lamp"}] * n_with_term + [None] * n_without_term
    return [
        make_export_row("view_search_results", day=day, second=n, params=p)
        for n, p in enumerate(terms)
    ]


def make_inventory_df(spark, **counts):
    return table(spark, counts.items(), "event_name string, events long")


@pytest.mark.parametrize(
    "property_type, logins", [("ecommerce", "NOTE"), ("saas", "FAIL")]
)
def test_quality_checks_pass_at_one_percent_and_fail_above(
    spark, property_type, logins
):
    rows = visit(["page_view"] * 97)
    rows += [
        rows[0],
        make_export_row("page_view", cookie=None),
        make_export_row("scroll", cookie=None),
    ]
    events = make_events(spark, rows)
    assert_rows_equal(
        quality.run_quality_checks(events, delivery_counts(events), property_type),
        [
            ("duplicates", 1, 100, "PASS"),
            ("null_cookie", 2, 100, "FAIL"),
            ("null_session", 0, 100, "PASS"),
            ("zero_params", 0, 100, "PASS"),
            ("login_id", 100, 100, logins),
            ("single_event_sessions", 0, 1, "PASS"),
            ("long_sessions", 0, 1, "PASS"),
        ],
    )


def test_deduplication_keeps_one_unchanged_row_from_the_earliest_shard(spark):
    original = make_export_row("purchase", source="mail", items=[{"item_id": "lamp"}])
    null_key_row = make_export_row(None, cookie=None, session=None, second=None)
    unique_rows = [
        make_export_row("purchase", session=2),
        make_export_row("purchase", cookie=""),
        make_export_row("Purchase"),
    ]
    duplicates = [
        {**original, "event_date": "20260605", "platform": "APP"},
        original,
        null_key_row,
    ]
    export = export_table(spark, [*duplicates, original, null_key_row, *unique_rows])
    assert_dataframes_equal(
        quality.deduplicate(export),
        export_table(spark, [original, null_key_row, *unique_rows]),
    )


def test_session_gap_of_exactly_30_minutes_is_not_an_anomaly(spark):
    rows = [make_export_row("session_start", session=session) for session in (1, 2)]
    rows += [
        make_export_row("scroll", session=1, second=1800),
        make_export_row("scroll", session=2, second=1800.000001),
    ]
    rows.append(make_export_row("scroll", session=2, day=3, second=None))
    anomalies = quality.session_anomalies(make_events(spark, rows))
    assert_rows_equal(anomalies, [(2, "c1", 3, 1, 1_800_000_001, 2)])


@pytest.mark.parametrize(
    "logins, pattern",
    [(["", None], "empty"), (["ann", "ann"], "buyers_only"), (["ann", "bo"], "usable")],
)
def test_identity_coverage_classifies_login_id_patterns(spark, logins, pattern):
    rows = [
        make_export_row(name, user_id=login)
        for name, login in zip(["purchase", "scroll"], logins)
    ]
    coverage_df = quality.identity_coverage(
        make_events(spark, rows), "purchase", "saas"
    )
    assert coverage_df.first().pattern == pattern


def test_coverage_of_95_percent_is_healthy(spark, expected_params):
    rows = [
        *make_search_events(0, 19, 1),
        make_export_row("view_item", params={"items": "lamp"}, items=[]),
    ]
    coverage_df = coverage.param_coverage(
        event_param_counts(make_events(spark, rows)), expected_params
    )
    assert_rows_equal(
        coverage_df,
        [
            ("view_search_results", "search_term", 20, 19, 0.95, False),
            ("view_item", "items", 1, 0, 0.0, True),
        ],
    )
    assert_rows_equal(coverage.health_score(coverage_df), [(2, 1, 0.5, 2)])


def test_regressions_skip_empty_days_and_require_a_prior_healthy_day(
    spark, expected_params
):
    health_by_day = {0: False, 1: True, 2: False, 5: False, 6: True, 7: False}
    rows = [
        row
        for day, healthy in health_by_day.items()
        for row in make_search_events(day, 2 * healthy, 2 - 2 * healthy)
    ]
    regressions = trends.param_regressions(
        event_param_counts(make_events(spark, rows)), expected_params
    )
    assert_rows_equal(
        regressions.drop("event_name", "param_key"),
        [(on(2), on(5), 2, 4, True), (on(7), on(7), 1, 2, False)],
    )


def test_cross_week_duplicate_counts_only_in_monthly_bucket(spark, expected_params):
    rows = [
        *make_search_events(0, 1, 0),
        *make_search_events(7, 0, 1),
        make_export_row("scroll"),
    ]
    rows.append(make_export_row("scroll", day=8, event_timestamp=micros()))
    events = make_events(spark, rows)
    param_counts = event_param_counts(events)
    deliveries = delivery_counts(events, by_shards=True)
    trend = trends.flag_regressions(
        trends.quality_trend(param_counts, deliveries, DateWindow.spanning(events)),
        trends.health_trend(param_counts, expected_params),
    )
    assert_rows_equal(
        trend.select(
            *trends.BUCKET_KEY, "is_partial", "duplicates", "health_score", "regressed"
        ),
        [
            ("week", on(0), False, 0, 1.0, False),
            ("week", on(7), True, 0, 0.0, True),
            ("month", on(0), True, 1, 0.0, False),
        ],
    )
    duplicate_counts = quality.duplicates_by_event(deliveries)
    assert_rows_equal(
        duplicate_counts,
        [("scroll", 2, 1, 1, 1, 0.5), ("view_search_results", 2, 0, 0, 0, 0.0)],
    )


def test_empty_week_is_reported_but_not_used_as_growth_baseline(spark):
    events = make_events(
        spark, [make_export_row("scroll", day=day) for day in (-1, 0, 0, 14)]
    )
    growth = trends.volume_growth(
        event_counts(events, ["event_date"]), DateWindow.spanning(events)
    )
    assert_rows_equal(
        growth,
        [
            (on(-7), 1, True, None, -50.0),
            (on(0), 2, False, 100.0, 0.0),
            (on(7), 0, False, -100.0, -100.0),
            (on(14), 1, True, None, -50.0),
        ],
    )


def test_property_type_is_inferred_from_roles_not_row_counts(spark, roles):
    inventory = make_inventory_df(spark, view_item=900, product=900, login=1)
    assert_rows_equal(
        discovery.infer_property_type(inventory, roles), [(1, 1, "unknown", "unknown")]
    )
    result_with_hint = discovery.infer_property_type(inventory, roles, "saas")
    assert_rows_equal(result_with_hint, [(1, 1, "unknown", "saas")])
    with pytest.raises(ValueError, match="property type"):
        discovery.infer_property_type(inventory, roles, "blog")


def test_data_gaps(spark, roles):
    export = export_table(
        spark, [make_export_row("select_item", platform=name) for name in ("WEB", "")]
    )
    inventory = make_inventory_df(spark, select_item=11, department=1)
    gaps = recommendations.data_gaps(
        quality.column_completeness(
            export, ["event_name", "items", "platform", "session_id"]
        ),
        discovery.missing_events(
            inventory, roles.filter("event_role LIKE '%view'"), "ecommerce"
        ),
        coverage.check_role_volumes(inventory, roles),
    )
    assert_rows_equal(
        gaps.select("gap", "subject"),
        [
            ("absent_column", "session_id"),
            ("sparse_column", "platform"),
            ("absent_event", "view_item"),
            ("absent_event", "view_cart"),
            ("under_tracked_role", "list view"),
        ],
    )
