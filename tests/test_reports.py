"""Tests for report job outputs and failure handling."""

import os
from unittest.mock import patch

import pytest

from clickloom.dates import DateWindow
from clickloom.plans import funnel_report as funnel_job
from clickloom.plans.funnel_report import funnel_report, history_trend
from clickloom.plans.scan_requests import run_scan_requests
from clickloom.sources.history import MetricHistory
from clickloom.sources.layouts import normalize_events
from clickloom.sources.schemas import SchemaError
from clickloom.sources.snapshots import SnapshotStore
from tests.building import parquet_file_mtimes, on, table, visit, write_rows
from tests.comparing import assert_rows_equal, assert_dataframes_equal

FUNNEL = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write three weeks of shop events, omitting the currency parameter after the second week."""
    rows = []
    for day in range(21):
        for i, depth in enumerate([1, 2, 2, 2, 2, 2, 4, 5]):
            params = {"value": 5, "transaction_id": "T"} | (
                {"currency": "USD"} if day < 14 else {}
            )
            source = "(not set)" if i == 0 else "mail"
            event_fields = {
                "source": source,
                "params": params,
                "items": [{"item_id": "lamp"}],
            }
            rows += visit(
                FUNNEL[:depth], f"c{day}-{i}", 8 * day + i, day, **event_fields
            )
    return write_rows(tmp_path_factory.mktemp("shop") / "export.parquet", rows)


@pytest.fixture(scope="module")
def flat_shop(spark, shop, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shop") / "flat")
    normalize_events(spark.read.parquet(shop)).write.parquet(path)
    return path


def test_nested_and_flat_reports_match_and_all_runs_are_retained(
    spark, shop, flat_shop, tmp_path
):
    nested_run = funnel_report(spark, shop, on(0), on(6), str(tmp_path))
    original_mtimes = parquet_file_mtimes(tmp_path)
    flat_run = funnel_report(spark, flat_shop, None, on(6), str(tmp_path))

    assert flat_run.sections == [
        "dropoffs",
        "funnels",
        "inventory",
        "steps",
        "user_conversion",
    ]
    for section in flat_run.sections:
        assert_dataframes_equal(flat_run.read(section), nested_run.read(section))
    assert_rows_equal(
        flat_run.read("dropoffs")
        .filter("segment = 'mail'")
        .select("to_step", "conv_pct", "drop_pct"),
        [
            ("add_to_cart", 28.57, 71.43),
            ("begin_checkout", 100.0, 0.0),
            ("purchase", 50.0, 50.0),
        ],
    )
    assert SnapshotStore(spark, str(tmp_path)).latest().run_id == flat_run.run_id
    assert original_mtimes.items() <= parquet_file_mtimes(tmp_path).items()
    history = MetricHistory(spark, str(tmp_path / "history")).read()
    assert_rows_equal(
        history.filter("metric = 'rate' AND to_step = 'purchase'").select(
            "dataset", "value"
        ),
        [(shop, 0.125), (flat_shop, 0.125)],
    )


def test_nothing_is_written_if_discovery_fails(spark, odd_dir, tmp_path):
    with pytest.raises(SchemaError):
        funnel_report(
            spark, str(odd_dir / "run_log.parquet"), on(0), on(6), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_failed_section_is_recorded_and_retried_on_resume(spark, shop, tmp_path):
    def run_report():
        steps = ["purchase", "view_item"]
        return funnel_report(
            spark, shop, on(0), on(6), str(tmp_path), steps, run_id="r"
        )

    with patch.object(
        funnel_job, "step_dropoff", side_effect=RuntimeError("out of luck")
    ):
        assert run_report().failures == {"dropoffs": "RuntimeError: out of luck"}
    latest_run = SnapshotStore(spark, str(tmp_path)).latest()
    original_mtimes = parquet_file_mtimes(tmp_path)
    assert_rows_equal(latest_run.read("steps"), [(1, "purchase"), (2, "view_item")])
    with pytest.raises(LookupError, match="out of luck"):
        latest_run.read("dropoffs")

    assert run_report().failures == {}
    new_files = parquet_file_mtimes(tmp_path).items() - original_mtimes.items()
    assert {path.parent.name for path, _ in new_files} == {"dropoffs"}


def test_history_trend_uses_latest_run_per_window(spark, tmp_path):
    sessions_by_day = {
        0: [["cart", "purchase"], ["cart"]],
        7: [["home"]],
        14: [["cart"] * 2 + ["purchase"]],
    }
    sessions = [
        (names, "c", n, day)
        for day in sessions_by_day
        for n, names in enumerate(sessions_by_day[day])
    ]
    rows = [row for session in sessions for row in visit(*session)]
    export_path = write_rows(tmp_path / "export.parquet", rows)
    output_path = str(tmp_path / "out")
    for day in (14, 0, 7, 14):
        funnel_report(spark, export_path, on(day), on(day + 6), output_path)
    trend = history_trend(spark, output_path).filter(f"window_start = '{on(14)}'")
    assert_rows_equal(
        trend.select(
            "metric", "from_step", "to_step", "value", "previous_value", "change"
        ),
        [
            ("sessions", None, None, 1.0, 1.0, 0.0),
            ("rate", None, "cart", 1.0, 1.0, 0.0),
            ("rate", None, "purchase", 1.0, 0.5, 0.5),
            ("ratio", "cart", "purchase", 1.0, 0.5, 0.5),
        ],
    )


def test_scan_partitions_results_by_request_and_records_rejection_reasons(
    spark, shop, tmp_path
):
    requests = table(
        spark,
        [
            (1, None, "2026-06-02", None),
            (2, "blog", None, None),
            (3, "shop", None, "2026-06-31"),
        ],
        "request_id long, dataset string, start_date string, end_date string",
    )
    window = DateWindow(on(0), on(2))
    run_scan_requests(spark, requests, {"shop": shop}, "shop", window, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "requests")).select("request_id", "reason"),
        [
            (1, None),
            (2, "unknown dataset 'blog'"),
            (3, "end '2026-06-31' is no YYYY-MM-DD date"),
        ],
    )
    first_result = spark.read.parquet(str(tmp_path / "results" / "request_id=1"))
    assert_rows_equal(
        first_result.filter("step_no = 1"), [("done", 1, "view_item", 16, 0.875)]
    )
