"""Tests for funnel and segment operators on small, hand-verifiable datasets."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, when

from clickloom.dates import DateWindow
from clickloom.operators import discovery, funnels, segments
from clickloom.operators.quality import quality_gate
from clickloom.operators.rollups import event_counts, session_table
from clickloom.queries import expected_sql
from clickloom.queries.funnels import segment_funnel_discovered
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import FLAT_SCHEMA
from tests.building import (
    make_events,
    flat_table,
    make_export_row,
    table,
    visit,
    write_rows,
)
from tests.comparing import (
    assert_rows_equal,
    assert_dataframes_equal,
    create_duckdb_connection,
)

STEPS = ["product", "cart", "purchase"]
CLICKS = [
    (1, "01 00:00:00", 1, "s1", "home", "Email"),
    (2, "01 00:01:00", 1, "s1", "product", "Email"),
    (3, "01 00:02:00", 1, "s1", "cart", "Email"),
    (4, "01 00:03:00", 1, "s1", "purchase", "Ads"),
    (5, "01 10:00:00", None, "s2", "cart", "Email"),
    (6, "01 23:59:00", 2, "s3", "product", "Ads"),
    (6, "01 23:59:00", 2, "s3", "product", "Ads"),
    (7, "02 00:01:00", 2, "s3", "product", "Ads"),
    (None, "02 08:00:00", None, None, "home", "Organic"),
    (8, "02 23:59:59.999999", 3, "", "home", "Organic"),
    (9, "03 00:00:00", 3, "s4", "purchase", "Organic"),
]


@pytest.fixture(scope="module")
def events(spark):
    columns = (
        "id",
        "created_at",
        "user_id",
        "session_id",
        "event_type",
        "traffic_source",
    )
    rows = [dict(zip(columns, click)) for click in CLICKS]
    for row in rows:
        row["created_at"] = datetime.fromisoformat(f"2024-01-{row['created_at']}Z")
    return canonical_events(
        flat_table(spark, rows), DateWindow(date(2024, 1, 1), date(2024, 1, 2))
    )


def build_sessions(events):
    return session_table(events, STEPS, ["source"], by_id_alone=True)


def compute_segment_totals(events):
    return segments.segment_totals(build_sessions(events), ["source"], STEPS)


def make_funnel(spark, session_count, step_counts):
    """Build a funnel of `session_count` sessions, with per-step counts from `step_counts`."""
    event_names = array(
        *[when(col("id") < count, name) for name, count in step_counts.items()]
    )
    steps = table(spark, enumerate(step_counts, 1), "step_no int, event_name string")
    return funnels.step_funnel(
        spark.range(session_count).select(
            array_compact(event_names).alias("event_names")
        ),
        steps,
    )


def test_event_inventory_counts_events_and_numbers_steps(events):
    assert_rows_equal(
        discovery.event_inventory(event_counts(events)),
        [
            ("product", 4, 40.0, 1),
            ("home", 3, 30.0, None),
            ("cart", 2, 20.0, 2),
            ("purchase", 1, 10.0, 3),
        ],
    )


def test_step_discovery_falls_back_to_noise_events(spark):
    counts = [("page_view", 2), ("home", 2), (None, 9)]
    inventory = table(spark, counts, "event_name string, events long")
    assert_rows_equal(
        discovery.discover_steps(inventory), [(1, "home"), (2, "page_view")]
    )


def test_quality_gate(events):
    assert_rows_equal(quality_gate(events), [(10, 1, 2, 2, 8, 0.2)])


def test_null_and_empty_ids_each_count_as_one_session(events):
    assert_rows_equal(
        funnels.baseline_funnel(build_sessions(events), STEPS), [(5, 0.4, 0.4, 0.2)]
    )
    assert session_table(events).count() == 3


def test_conversion_can_exceed_100_percent_and_is_null_for_zero_denominator(events):
    assert_rows_equal(
        segments.segment_dropoff(compute_segment_totals(events), STEPS).drop(
            "dimension"
        ),
        [
            ("Email", 2, 200.0, -100.0, 50.0, 50.0),
            ("Organic", 2, None, None, None, None),
            ("Ads", 1, 0.0, 100.0, None, None),
        ],
    )


def test_segment_totals_ignore_duplicates_and_row_order(events):
    shuffled_df = events.union(events).orderBy(desc("event_micros")).repartition(5)
    assert_dataframes_equal(
        compute_segment_totals(shuffled_df), compute_segment_totals(events)
    )


def test_user_conversion_uses_event_level_source(events):
    assert_rows_equal(
        funnels.user_conversion(events, "source", "purchase"),
        [("Ads", 2, 1, 0.5), ("Email", 1, 0, 0.0), ("Organic", 1, 0, 0.0)],
    )


def test_step_names_with_case_variants_or_special_characters_get_distinct_columns(
    spark,
):
    steps = ["cart", "Cart", "gift.wrap", "today's `deal`"]
    rows = [row for n in range(4) for row in visit(steps[: n + 1], session=n)]
    funnel = funnels.baseline_funnel(
        session_table(make_events(spark, rows), steps), steps
    )
    assert_rows_equal(funnel.select(*funnel.columns), [(4, 1.0, 0.75, 0.5, 0.25)])


def test_wide_funnel_rates_match_long_format_report(spark, odd_dir):
    wide_df = segment_funnel_discovered(spark, str(odd_dir))
    unpivoted_rows = [
        (dimension, segment, step_no, rate)
        for dimension, segment, _, *rates in wide_df.collect()
        for step_no, rate in enumerate(rates, 1)
    ]
    with create_duckdb_connection(odd_dir) as connection:
        expected = connection.sql(
            f"SELECT section, segment, step_no, rate FROM ({expected_sql('funnel_report_flat')}) "
            "WHERE section IN ('traffic_source', 'browser')"
        )
        assert_rows_equal(unpivoted_rows, expected.fetchall())


def test_funnel_supports_hundreds_of_discovered_steps(spark, tmp_path):
    created_at = datetime(2026, 6, 1)
    rows = [
        {"created_at": created_at, "event_type": f"e{n}", "session_id": str(n % 4)}
        for n in range(600)
    ]
    write_rows(tmp_path / "flat_events.parquet", rows, FLAT_SCHEMA)
    assert_rows_equal(
        segment_funnel_discovered(spark, str(tmp_path)),
        [
            (dimension, None, 4, *[0.25] * 600)
            for dimension in ("browser", "traffic_source")
        ],
    )


def test_flags_suspicious_steps_and_biggest_drop_off(spark):
    step_counts = dict(
        visit=980, view=250, select=12, cart=20, pay=19, confirm=10, buy=10
    )
    funnel = funnels.flag_suspicious_steps(make_funnel(spark, 1000, step_counts))
    assert_rows_equal(
        funnel.dropna(subset="flag").select("event_name", "flag"),
        [("cart", "out_of_sequence"), ("pay", "page_load")],
    )
    for skipped_steps, expected in [([], ("cart", 0.08)), (["pay"], ("select", 0.048))]:
        biggest_drop_off = funnels.mark_biggest_drop_off(funnel, skipped_steps).filter(
            "biggest_leak"
        )
        assert_rows_equal(
            biggest_drop_off.select("event_name", "pass_through"), [expected]
        )


def test_step_ratio_of_exactly_90_percent_is_not_flagged(spark):
    funnel = funnels.flag_suspicious_steps(
        make_funnel(spark, 10, {"a": 10, "b": 9, "c": 0})
    )
    assert_rows_equal(
        funnel.select("sessions", "flag"), [(10, None), (9, None), (0, None)]
    )


def test_largest_segments_applies_min_sessions_and_breaks_ties_nulls_last(spark):
    rows = [
        ("state", "small", 99),
        ("state", None, 100),
        ("state", "b", 100),
        ("state", "a", 100),
    ]
    totals = table(spark, rows, "dimension string, segment string, sessions long")
    assert_rows_equal(
        segments.largest_segments(totals, 9, min_sessions=100).select(
            "segment", "place"
        ),
        [("a", 1), ("b", 2), (None, 3)],
    )


def test_baseline_differences_are_computed_before_rounding(spark):
    totals = table(
        spark,
        [("source", "a", 3, 3, 2), ("source", "b", 3, 0, 0)],
        "dimension string, segment string, sessions long, s_cart long, s_purchase long",
    )
    assert_rows_equal(
        segments.segment_vs_baseline(totals, "purchase", "cart").drop(
            "dimension", "sessions"
        ),
        [("a", 66.67, 66.67, 33.33, 0.0), ("b", 0.0, None, -33.33, None)],
    )


def test_best_worst_segments_exclude_artifacts_and_two_point_gap_is_not_flat(spark):
    sources = [("mail", 100, 11), ("ads", 200, 22)]
    sources += [("(not set)", 100, 20), ("m.own.example", 100, 2)]
    rows = [("source", *source) for source in sources]
    rows += [("device", "desk", 100, 9), ("device", "phone", 100, 5)]
    totals = table(
        spark, rows, "dimension string, segment string, sessions long, s_purchase long"
    )
    assert_rows_equal(
        segments.best_worst_segments(totals, own_domains=["own.example"]),
        [
            ("source", 2, "ads", 11.0, "ads", 11.0, 0.0, True),
            ("device", 2, "desk", 9.0, "phone", 5.0, 2.0, False),
        ],
    )


def test_revenue_deduplicates_orders(spark):
    def make_purchase_row(transaction_id, second, amount):
        ecommerce = {"transaction_id": transaction_id}
        return make_export_row(
            "purchase", second=second, params={"value": amount}, ecommerce=ecommerce
        )

    orders = [
        ("T1", 0, 5),
        ("T1", 60, 7.5),
        ("(not set)", 1, 2),
        ("", 1, 2),
        (None, 2, None),
    ]
    rows = [make_purchase_row(*order) for order in orders]
    assert_rows_equal(
        segments.revenue_by_segment(make_events(spark, rows), []), [(3, 2, 9.5, 4.75)]
    )


def test_event_order_affects_only_ordered_funnel_counts(spark):
    rows = [
        *visit(["a", "x", "b", "c"], session=1),
        *visit(["c", "b", "a", "b"], session=2),
    ]
    assert_rows_equal(
        funnels.ordered_funnel(make_events(spark, rows), ["a", "b", "c"]),
        [(1, "a", 2, 2, None), (2, "b", 2, 2, 1.5), (3, "c", 2, 1, 1.0)],
    )


def test_mix_and_rate_effects_sum_to_conversion_change(spark):
    previous = [("mail", 1), ("mail", 0), ("gone", 1), ("ads", 0)]
    current = [("mail", 1), ("ads", 0), ("ads", 0), ("ads", 0), (None, 0)]
    rows = [
        (*s, date(2026, 6, day))
        for day, period in [(7, previous), (8, current)]
        for s in period
    ]
    sessions = table(spark, rows, "source string, s_purchase int, first_date date")
    shift = segments.conversion_shift(sessions, "source", date(2026, 6, 14), days=7)
    assert_rows_equal(shift.agg(F.sum(col("mix_pp") + col("rate_pp"))), [(-30.0,)])
    assert_rows_equal(
        shift.filter("rate_pp != 0").select("source", "rate_pp"), [("mail", 17.5)]
    )


def test_extreme_rate_in_small_sample_is_not_significant(spark):
    counts = [
        ("tiny", 4, 4),
        ("good", 2000, 300),
        ("usual", 2000, 205),
        ("bad", 2000, 100),
    ]
    schema = "dimension string, segment string, sessions long, s_purchase long"
    result = segments.segment_significance(
        table(spark, [("d", *row) for row in counts], schema)
    )
    assert_rows_equal(
        result.select("segment", "verdict"),
        [
            ("tiny", "too_small"),
            ("good", "above"),
            ("usual", "in_line"),
            ("bad", "below"),
        ],
    )
