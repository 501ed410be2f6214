"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from clickloom.operators import sketches
from clickloom.operators.rollups import session_table
from tests.building import on, table

COLUMNS = (
    "event_date date, event_micros long, event_name string, user_key string, cookie_id string, "
    "session_id long, device string, page string"
)


@pytest.fixture(scope="module")
def events(spark):
    rng, rows = Random(9), []
    popular_pages = ["", None, *[f"/busy/{i}" for i in range(40)]]
    for i in range(60_000):
        visitor_id = int(rng.paretovariate(0.15)) % 40_000
        user = [None, ""][visitor_id] if visitor_id < 2 else f"u{visitor_id}"
        page = (
            rng.choices(popular_pages, range(42, 0, -1))[0] if i % 4 == 0 else f"/{i}"
        )
        device = ["desk", "phone", None][visitor_id % 3]
        name = rng.choices(["view", "rare", None], [200, 1, 5])[0]
        day = on(rng.choice([0, 1, 2, 9, 12]))
        rows.append(
            (day, rng.randrange(10**9), name, user, user, visitor_id % 7, device, page)
        )
    rows.append((on(3), None, "lonely", "", "", 1, "watch", None))
    rows.append((on(45), None, "nobody", None, None, None, "unused", None))
    in_session = col("cookie_id").isNotNull() & col("session_id").isNotNull()
    flags = {"in_session": in_session, "engaged": lit(False)}
    return table(spark, rows, COLUMNS).withColumns(flags)


@pytest.fixture(scope="module")
def rows(events):
    return events.collect()


def assert_close(estimate, values):
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


def test_event_reach(events, rows):
    estimates = sketches.approx_event_reach(events).collect()
    exact_counts = Counter(row.event_name for row in rows)
    assert {result.event_name: result.events for result in estimates} == exact_counts
    for result in estimates:
        group = [row for row in rows if row.event_name == result.event_name]
        assert_close(result.users, [row.user_key for row in group])
        assert_close(result.pages, [row.page for row in group])
        assert_close(
            result.sessions,
            [(r.cookie_id, r.session_id) for r in group if r.in_session],
        )


def test_active_users(events, rows):
    users_by_device_day = defaultdict(set)
    for row in rows:
        users_by_device_day[row.device, row.event_date].add(row.user_key)
    sketches_df = sketches.daily_user_sketches(events, "device")
    estimates = sketches.approx_active_users(sketches_df, "device").collect()
    days_per_device = Counter(result.device for result in estimates)
    assert days_per_device == dict.fromkeys(["desk", "phone", "watch", None], 46)
    for result in estimates:
        for estimate, window_days in [
            (result.dau, 1),
            (result.wau, 7),
            (result.mau, 30),
        ]:
            user_sets_in_window = [
                user_keys
                for (device, day), user_keys in users_by_device_day.items()
                if device == result.device
                and 0 <= (result.as_of - day).days < window_days
            ]
            assert_close(estimate, set().union(*user_sets_in_window))


def test_top_pages_when_cardinality_exceeds_sketch_capacity(events, rows):
    exact_counts = Counter(row.page for row in rows if row.page is not None)
    total_count = exact_counts.total()
    estimates = dict(sketches.approx_top_pages(events).collect())
    assert {
        page for page, n in exact_counts.items() if n >= 0.005 * total_count
    } <= set(estimates)
    assert "" in estimates
    for page, estimate in estimates.items():
        assert exact_counts[page] >= 0.004 * total_count
        assert abs(estimate - exact_counts[page]) <= 0.001 * total_count


def test_session_quantiles(events):
    sessions_df = session_table(events, dimensions=["device"])
    metric_values = defaultdict(list)
    for session in sessions_df.collect():
        metric_values[session.device, "events"].append(session.events)
        duration = (session.ended_micros or 0) - (session.started_micros or 0)
        metric_values[session.device, "duration_micros"].append(duration)
    estimates = sketches.approx_session_quantiles(sessions_df, "device").collect()
    assert len(estimates) == 3 * len(metric_values)
    for result in estimates:
        values = sorted(metric_values[result.device, result.metric])
        assert result.sessions == len(values) and result.estimate in values
        assert (
            100 * bisect_left(values, result.estimate) / len(values)
            <= result.percentile + 0.2
        )
        assert (
            100 * bisect_right(values, result.estimate) / len(values)
            >= result.percentile - 0.2
        )
