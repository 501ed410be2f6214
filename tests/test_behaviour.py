"""Tests for sequences, templates, identity stitching and role suggestions on handcrafted data."""

from random import Random

from clickloom.operators import identity, sequences
from clickloom.operators.role_suggestions import suggest_event_roles
from tests.building import make_events, make_export_row
from tests.comparing import assert_rows_equal

SCRIPTED_EVENTS = [
    "session_start",
    *["page_view", "view_item", "scroll"] * 4,
    "user_engagement",
]


def make_timed_events(event_names, cookie, session, delays):
    rows, second = [], 590.0
    for name, delay in zip(event_names, delays):
        second += delay
        rows.append(make_export_row(name, cookie, session, second=second))
    return rows


def test_session_sequences_are_untruncated_and_order_sensitive(spark):
    long_sequence = ["a", "b"] * 150
    sessions = [
        long_sequence,
        long_sequence,
        [*long_sequence[:-2], "b", "a"],
        ["a", "b"],
        ["a", "b"],
        ["b", "a"],
        ["b", "a"],
    ]
    rows = [
        row
        for n, names in enumerate(sessions)
        for row in make_timed_events(names, "c", n, [7 + n] * 300)
    ]
    rows += [
        rows[0],
        make_export_row(None, "c", 0),
        make_export_row("a", "c", 0, second=None),
    ]
    top_sequences = sequences.top_session_sequences(make_events(spark, rows))
    assert_rows_equal(
        top_sequences.select("place", "shape", "sessions"),
        [(1, "a > b", 2), (2, "b > a", 2), (3, " > ".join(long_sequence), 2)],
    )
    assert_rows_equal(
        sequences.top_session_sequences(make_events(spark, rows), k=1).select("shape"),
        [("a > b",)],
    )


def test_trigger_delay_is_measured_from_latest_view_of_same_page(spark, roles):
    timeline = [
        ("view_item", -1, "/a"),
        ("page_view", 0, "/a"),
        ("add_to_cart", 0, "/a"),
        ("view_item", 1, "/a"),
        ("page_view", 5000, "/b"),
        ("view_item", 5001, "/a"),
    ]
    events = make_events(
        spark,
        [make_export_row(name, second=s, page=page) for name, s, page in timeline],
    )
    assert_rows_equal(
        sequences.page_load_triggers(events, roles),
        [("add_to_cart", 1, 1, 1, 1.0, 0.0), ("view_item", 3, 2, 1, 0.5, 2501.0)],
    )


def test_identities_are_stitched_transitively_through_shared_cookies(spark):
    edges = [("cy", "k1"), ("bo", "k1"), ("bo", "k2"), ("al", "k2")]
    edges += [("di", None), ("", "al"), (None, "")]
    events = make_events(
        spark,
        [make_export_row("login", cookie, user_id=login) for login, cookie in edges],
    )
    identities = identity.stitch_identities(events)
    component = [
        ("login", "al"),
        ("login", "bo"),
        ("login", "cy"),
        ("cookie", "k1"),
        ("cookie", "k2"),
    ]
    assert_rows_equal(
        identities,
        [
            *[(*node, "login:al", 3, 2) for node in component],
            ("login", "di", "login:di", 1, 0),
            ("cookie", "al", "cookie:al", 0, 1),
        ],
    )
    assert_rows_equal(
        identity.apply_stitched_identities(events, identities)
        .groupBy("user_key")
        .count(),
        [("login:al", 4), ("login:di", 1), ("cookie:al", 1), (None, 1)],
    )


def test_suggests_roles_for_unmapped_events_by_behaviour_or_name_similarity(
    spark, roles
):
    event_attrs = {
        "view_search_results": {"page": "/find", "params": {"search_term": "lamp"}},
        "view_item": {"page": "/p/lamp", "items": [{"item_id": "lamp"}]},
        "add_to_cart": {"page": "/p/lamp", "params": {"currency": "USD", "value": 3}},
        "purchase": {
            "page": "/pay",
            "params": {"currency": "USD", "transaction_id": "T"},
        },
    }
    aliases = dict(zip(event_attrs, ["検索", "q1", "q2", "q3"]))
    rows = [
        make_export_row("Remove-From-Cart"),
        make_export_row("?", session=None),
        make_export_row(None),
    ]
    for session, aliased_event in enumerate([*event_attrs, None, None] * 3):
        rows += [
            make_export_row(
                aliases[name] if name == aliased_event else name,
                session=session,
                second=n,
                **attrs
            )
            for n, (name, attrs) in enumerate(event_attrs.items(), 1)
        ]
    suggestions = suggest_event_roles(make_events(spark, rows), roles)
    assert_rows_equal(
        suggestions.select("event_name", "closest_event", "confidence"),
        [
            *[(alias, name, "likely") for name, alias in aliases.items()],
            ("Remove-From-Cart", "remove_from_cart", "misspelling"),
            ("?", None, "weak"),
        ],
    )
