"""Regression tests that reproduce two shops' known metrics from their underlying counts."""

import pytest
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from clickloom.operators import coverage, funnels
from clickloom.operators.rollups import event_param_counts
from clickloom.plans.funnel_report import funnel_report, history_trend
from clickloom.sources.vocabulary import DEFAULT_EXPECTED_PARAMS
from tests.building import MONDAY, make_events, make_export_row, on, table
from tests.comparing import assert_rows_equal

# Total and per-step session counts for each shop.
FLAT_SESSION_COUNT = 75_506
FLAT_STEP_COUNTS = dict(
    product=75_295, department=59_035, cart=58_955, purchase=42_234, cancel=8_082
)
EXPORT_SESSION_COUNT = 105_380
EXPORT_STEP_COUNTS = {
    "session_start": 103_648,
    "view_item": 25_717,
    "select_item": 1_304,
    "add_to_cart": 2_178,
    "begin_checkout": 4_575,
    "add_shipping_info": 4_573,
    "add_payment_info": 2_389,
    "purchase": 1_616,
}
# Number of rows, out of 1,000 per event, in which each expected parameter is populated.
POPULATED_FIELD_COUNTS = {
    "view_item": [547],
    "view_item_list": [655],
    "select_item": [1000],
    "add_to_cart": [1000, 0, 0],
    "begin_checkout": [291, 0, 0],
    "add_shipping_info": [0, 1000, 0],
    "add_payment_info": [0, 1000, 0],
    "purchase": [973, 1000, 973],
    "view_search_results": [1000],
    "view_promotion": [0, 0, 684],
    "select_promotion": [0, 0, 920],
}


def make_sessions_df(spark, session_count, step_counts):
    event_names = array_compact(
        array(*[when(col("id") < n, step) for step, n in step_counts.items()])
    )
    return spark.range(session_count).select("id", event_names.alias("event_names"))


def test_history_records_known_rates_and_ratios(spark, tmp_path):
    make_sessions_df(
        spark, FLAT_SESSION_COUNT, {"home": FLAT_SESSION_COUNT, **FLAT_STEP_COUNTS}
    ).select(
        col("id").cast("string").alias("session_id"),
        lit(MONDAY).alias("created_at"),
        explode("event_names").alias("event_type"),
    ).write.parquet(
        str(tmp_path / "events")
    )
    funnel_report(spark, str(tmp_path / "events"), None, on(0), str(tmp_path / "out"))
    trend = history_trend(spark, str(tmp_path / "out")).collect()
    actual = {(row.from_step, row.to_step): row.value for row in trend}
    expected = {
        (None, None): 75_506,
        (None, "product"): 0.997206,
        (None, "cart"): 0.780799,
        (None, "purchase"): 0.559346,
        (None, "cancel"): 0.107038,
        ("cart", "purchase"): 0.716377,
        ("product", "purchase"): 0.560914,
    }
    assert {key: actual[key] for key in expected} == pytest.approx(expected, abs=1e-6)


def test_detects_known_drop_off_without_skip_list(spark):
    steps = table(
        spark, enumerate(EXPORT_STEP_COUNTS, 1), "step_no int, event_name string"
    )
    funnel = funnels.step_funnel(
        make_sessions_df(spark, EXPORT_SESSION_COUNT, EXPORT_STEP_COUNTS), steps
    )
    rows = funnels.mark_biggest_drop_off(funnel).orderBy("step_no").collect()
    assert [round(100 * row.share, 1) for row in rows] == [
        98.4,
        24.4,
        1.2,
        2.1,
        4.3,
        4.3,
        2.3,
        1.5,
    ]
    assert [round(100 * row.step_ratio) for row in rows[1:]] == [
        25,
        5,
        167,
        210,
        100,
        52,
        68,
    ]
    assert [row.event_name for row in rows if row.under_tracked] == ["select_item"]
    (biggest_drop_off,) = [row for row in rows if row.biggest_leak]
    assert (biggest_drop_off.from_step, biggest_drop_off.event_name) == (
        "view_item",
        "add_to_cart",
    )
    assert round(100 * biggest_drop_off.pass_through, 1) == 8.5


def test_health_score_matches_known_coverage(spark, expected_params):
    rows = []
    for event_name, counts in POPULATED_FIELD_COUNTS.items():
        for i in range(1000):
            keys = {
                key
                for key, n in zip(DEFAULT_EXPECTED_PARAMS[event_name], counts)
                if i < n
            }
            items = [{"item_id": "lamp"}] if "items" in keys else []
            rows.append(
                make_export_row(
                    event_name, params=dict.fromkeys(keys - {"items"}, "x"), items=items
                )
            )
    coverage_df = coverage.param_coverage(
        event_param_counts(make_events(spark, rows)), expected_params
    )
    assert_rows_equal(
        coverage.health_score(coverage_df).drop("missing_params"), [(25, 8, 0.32)]
    )
