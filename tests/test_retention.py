"""Tests for cohort, lifecycle and KPI operators on small, hand-verifiable datasets."""

import pytest

from clickloom.dates import DateWindow
from clickloom.operators import kpis, lifecycle, retention
from clickloom.operators.rollups import daily_activity, event_counts, user_table
from tests.building import make_events, make_export_row, micros, on
from tests.comparing import assert_rows_equal


@pytest.fixture
def journeys(spark, roles):
    return lambda rows: lifecycle.user_journeys(make_events(spark, rows), roles)


def test_retention_is_zero_for_inactive_weeks_and_null_for_future_weeks(spark):
    events = make_events(
        spark,
        [
            *[make_export_row("scroll", "loyal", day=day) for day in (0, 14)],
            make_export_row(
                "scroll",
                "absent at first",
                day=14,
                user_first_touch_timestamp=micros(1),
            ),
            make_export_row("scroll", "stale", user_first_touch_timestamp=micros(-1)),
        ],
    )
    window = DateWindow.spanning(events)
    cohorts = retention.assign_cohorts(user_table(events), window)
    matrix = retention.retention_matrix(
        retention.cohort_retention(cohorts, window, horizon=4)
    )
    assert_rows_equal(matrix, [(on(0), 2, 0.5, 0.0, 1.0, None, None)])


def test_activation_window_is_168_hours_inclusive_from_first_signup(journeys):
    week_seconds = 7 * 86400
    activations = {
        "at once": [0],
        "just in time": [-5, week_seconds],
        "late": [-5, week_seconds + 0.000001],
    }
    rows = [make_export_row("sign_up", user) for user in activations] + [
        make_export_row("signup", "late", day=6)
    ]
    signups_only = lifecycle.activation_rate(journeys(rows))
    assert_rows_equal(signups_only, [(False, 3, 0, None)])

    for user, offsets in activations.items():
        rows += [
            make_export_row("tutorial_complete", user, second=second)
            for second in offsets
        ]
    assert_rows_equal(lifecycle.activation_rate(journeys(rows)), [(True, 3, 2, 2 / 3)])


def test_churn_is_null_until_cancellations_are_tracked(journeys):
    rows = [
        make_export_row("subscribe", user, day=1, params={"plan": "team"})
        for user in ("a", "b")
    ]
    rows += [
        make_export_row("subscribe", "a", day=1),
        make_export_row("subscribe", "a", day=9, params={"plan": "solo"}),
    ]
    assert_rows_equal(
        lifecycle.churn_proxy(journeys(rows)), [("team", 2, 0, None, None)]
    )

    cancellations = [("a", 2, "price"), ("a", 10, "bugs"), ("b", 0, "bugs")]
    for user, day, reason in cancellations:
        rows.append(
            make_export_row(
                "cancel_subscription", user, day=day, params={"reason": reason}
            )
        )
    churn = lifecycle.churn_proxy(journeys(rows))
    assert_rows_equal(churn, [("team", 2, 1, 0.5, "price")])


def test_recommends_event_for_each_untracked_role(spark, roles):
    inventory = event_counts(
        make_events(
            spark, [make_export_row("start_trial"), make_export_row("subscribe")]
        )
    )
    assert_rows_equal(
        lifecycle.untracked_lifecycle_roles(inventory, roles).drop("unblocks"),
        [
            ("signup", "sign_up"),
            ("activation", "tutorial_complete"),
            ("cancel", "cancel_subscription"),
        ],
    )


def test_wau_and_mau_use_7_and_30_day_rolling_windows(spark):
    events = make_events(
        spark,
        [
            make_export_row("scroll", "a"),
            make_export_row("scroll", "b"),
            make_export_row("scroll", "b", day=30),
        ],
    )
    active_users = kpis.rolling_active_users(
        user_table(events), DateWindow.spanning(events)
    )
    counts = {row.as_of: (row.dau, row.wau, row.mau) for row in active_users.collect()}
    assert len(counts) == 31
    assert [counts[on(day)] for day in (0, 6, 7, 29, 30)] == [
        (2, 2, 2),
        (0, 2, 2),
        (0, 0, 2),
        (0, 0, 2),
        (1, 1, 1),
    ]


def test_kpi_change_is_percent_for_counts_points_for_rates_and_null_without_prior_period(
    spark,
):
    rows = [
        make_export_row("purchase", "a", day=0),
        make_export_row("purchase", "a", 2, day=7),
        make_export_row("scroll", "b", day=1),
    ]
    events = make_events(spark, rows)
    active_users = kpis.rolling_active_users(
        user_table(events), DateWindow.spanning(events)
    )
    snapshot = kpis.with_wau_mau(
        kpis.kpi_snapshot(daily_activity(events), on(7)), active_users, on(7)
    )
    assert_rows_equal(
        snapshot.filter("metric IN ('active_users', 'purchase_rate', 'wau_mau')"),
        [
            ("week", "active_users", 2.0, 1.0, 100.0),
            ("week", "purchase_rate", 0.5, 1.0, -50.0),
            ("month", "active_users", 2.0, None, None),
            ("month", "purchase_rate", 2 / 3, None, None),
            ("month", "wau_mau", 1.0, None, None),
        ],
    )
