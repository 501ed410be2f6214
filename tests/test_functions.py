from datetime import date

import pytest
from pyspark.sql.functions import col, lit, map_keys

from clickloom.functions.aggregates import (
    count_distinct_where,
    earliest_value,
    most_frequent,
    total,
)
from clickloom.functions.json_text import parse_json_map
from clickloom.functions.params import event_param, has_param, event_amount
from clickloom.functions.ratios import ExactRatio, change_pct, safe_ratio
from clickloom.functions.times import (
    DAY,
    buckets_between,
    strict_date,
    time_bucket,
    utc_day,
)
from clickloom.functions.values import (
    parse_decimal,
    is_missing,
    site_section,
    parse_integer,
)
from tests.building import make_events, make_export_row, make_param, table
from tests.comparing import assert_rows_equal


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against `(*inputs, expected)` cases."""

    def assert_expression(schema, expression, cases):
        input_df = table(spark, [case[:-1] for case in cases], schema)
        assert_rows_equal(input_df.select("*", expression), cases)

    return assert_expression


def test_ratios_are_null_on_a_zero_divisor(check):
    check(
        "a long, b long",
        safe_ratio("a", "b"),
        [(1, 4, 0.25), (1, 0, None), (None, 2, None)],
    )
    check("a long, b long", change_pct("a", "b"), [(3, 2, 50.0), (1, 0, None)])


def test_percentages_round_half_away_from_zero(check):
    # The floating-point representation of 1.005 is slightly smaller and would round to 1.00.
    cases = [
        (201, 20_000, 1.01),
        (-201, 20_000, -1.01),
        (1, 3, 33.33),
        (3, 2, 150.0),
        (1, 0, None),
    ]
    check("a long, b long", ExactRatio.of("a", "b").percent(2), cases)


def test_ratio_differences_are_compared_exactly(check):
    exceeds_threshold = ExactRatio.of("a", "b") - ExactRatio.of("c", "d") > 0.05
    scale = 10**15
    just_above_threshold = (4 * scale + 1, 5 * scale, 3 * scale, 4 * scale, True)
    cases = [(4, 5, 3, 4, False), just_above_threshold, (1, 0, 1, 2, None)]
    check("a long, b long, c long, d long", exceeds_threshold, cases)


def test_utc_day_changes_at_midnight_before_and_after_epoch(check):
    cases = [
        (DAY - 1, date(1970, 1, 1)),
        (DAY, date(1970, 1, 2)),
        (-1, date(1969, 12, 31)),
    ]
    check(
        "micros long",
        utc_day("micros"),
        [*cases, (-DAY, date(1969, 12, 31)), (None, None)],
    )


def test_strict_date_rejects_invalid_and_malformed_dates(check):
    invalid_dates = ["2026-02-29", "0000-01-01"]
    invalid_dates += ["2026-6-01", " 2026-06-01", "2026-06-01\n", "20260601", ""]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        *[(text, None) for text in invalid_dates],
    ]
    check("text string", strict_date("text", "-"), cases)


def test_weeks_start_on_monday(check):
    sunday = date(2026, 6, 7)
    monday = date(2026, 6, 8)
    check(
        "day date",
        time_bucket("day", "week"),
        [(sunday, date(2026, 6, 1)), (monday, monday)],
    )
    with pytest.raises(ValueError, match="unit"):
        time_bucket("day", "fortnight")


@pytest.mark.parametrize(
    "unit, before, after", [("day", -1, 30), ("week", -1, 4), ("month", -1, 1)]
)
def test_buckets_between_returns_signed_offsets(check, unit, before, after):
    offset = buckets_between(lit(date(2026, 6, 1)), "day", unit)
    check("day date", offset, [(date(2026, 5, 31), before), (date(2026, 7, 1), after)])


def test_parses_numeric_strings(check):
    integer_cases = [
        ("-12", -12),
        ("1.0", None),
        (" 1", None),
        (str(2**63), None),
        ("", None),
    ]
    check("text string", parse_integer(col("text")), integer_cases)
    decimal_cases = [
        ("1e3", 1000.0),
        (".5", 0.5),
        ("1e999", None),
        ("NaN", None),
        ("1d", None),
    ]
    check("text string", parse_decimal(col("text")), decimal_cases)


def test_whitespace_is_not_missing(check):
    check("text string", is_missing("text"), [(None, True), ("", True), (" ", False)])


def test_site_section(check):
    cases = [
        ("https://s.example/p/lamp?x=/y", "p"),
        ("https://s.example", ""),
        ("/bag#top", "bag"),
    ]
    check("page string", site_section("page"), cases)


def test_parse_json_map_requires_a_single_complete_object(check):
    # Intentionally malformed JSON.
    malformed = ['{"a":1} x', '{"a":1}]}', '{"a":1},{"b":2}']
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":{"b":x},"c":1}']
    non_objects = ['{"a":"x', "[]", '[{"a":1}]', "null", '""', "", None]
    cases = [(' {"a": "é", "b": null}\n', ["a", "b"]), ("{}", [])]
    cases += [(text, None) for text in malformed + non_objects]
    check("text string", map_keys(parse_json_map("text")), cases)


def test_event_param_uses_first_matching_key_even_if_value_is_null(spark):
    params_by_case = {
        "first wins": [None, make_param("k", "one"), make_param("k", "two")],
        "valueless": [make_param("k", None), make_param("k", "two")],
        "other slot": [make_param("k", 5)],
        "other case": [make_param("K", "one"), make_param(None, "two")],
        "no list": None,
    }
    events = make_events(
        spark,
        [
            make_export_row(name, event_params=params)
            for name, params in params_by_case.items()
        ],
    )
    assert_rows_equal(
        events.select("event_name", event_param("k"), has_param("k")),
        [
            ("first wins", "one", True),
            ("valueless", None, True),
            ("other slot", None, True),
            ("other case", None, False),
            ("no list", None, False),
        ],
    )


def test_event_amount_uses_first_finite_value(spark):
    rows = [
        make_export_row("int", params={"value": 3}, event_value_in_usd=9.0),
        make_export_row(
            "not finite", params={"value": float("nan")}, event_value_in_usd=9.0
        ),
        make_export_row("text", params={"value": "3"}),
    ]
    assert_rows_equal(
        make_events(spark, rows).select("event_name", event_amount()),
        [("int", 3.0), ("not finite", 9.0), ("text", None)],
    )


def test_earliest_value_skips_nulls_sorts_null_timestamps_last_and_breaks_ties_by_value(
    spark,
):
    rows = [
        (1, None, 1),
        (1, "z", 2),
        (1, "y", 2),
        (1, "a", None),
        (2, "u", None),
        (3, None, 1),
    ]
    df = table(spark, rows, "key int, value string, event_micros long")
    assert_rows_equal(
        df.groupBy("key").agg(earliest_value("value")), [(1, "y"), (2, "u"), (3, None)]
    )


def test_conditional_aggregates(spark):
    df = table(spark, [("b", 2), ("a", 2), (None, 9), ("c", 1)], "value string, n long")
    n = col("n")
    result = df.agg(
        most_frequent("value", "n"),
        count_distinct_where("value", n > 1),
        total(n, n > 9),
    )
    assert_rows_equal(result, [("a", 2, 0)])
