"""Test that delivery and user-day tables are consistent across batching, retries and crashes."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from clickloom.dates import DateWindow
from clickloom.plans.deliveries import DeliveredExport
from clickloom.plans.user_days import UserDayTable, user_days
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.sources.tables import scan_events
from tests.building import (
    MONDAY,
    make_events,
    export_table,
    make_export_row,
    lines_table,
    micros,
    on,
)
from tests.comparing import assert_rows_equal, assert_dataframes_equal
from tests.faults import SimulatedCrash, crash_at_commit
from tests.watching import track_partition_reads

PURCHASE_EVENT = make_export_row("purchase", day=1, event_value_in_usd=1.0)
STORED_EVENTS = [
    make_export_row("scroll"),
    PURCHASE_EVENT,
    {**PURCHASE_EVENT, "event_date": "20260603"},
    *[make_export_row("scroll", day=2)] * 2,
]
# This JSON payload is intentionally truncated.
MALFORMED_PAYLOAD = '{"event_date": "202606'


def line(line_id, event, hour=0):
    return {
        "line_id": line_id,
        "file_name": f"{hour}.json",
        "delivered_at": MONDAY + timedelta(hours=hour),
        "payload": event if isinstance(event, str) else json.dumps(event),
    }


RAW_LINES = [
    line(
        1,
        {**PURCHASE_EVENT, "event_date": "20260605", "event_value_in_usd": 3.0},
        hour=2,
    ),
    line(2, {**PURCHASE_EVENT, "event_value_in_usd": 2.0}, hour=1),
    line(3, make_export_row("click", day=4, event_value_in_usd=5.0), hour=1),
    line(4, make_export_row("click", day=4, event_value_in_usd=6.0), hour=1),
    line(5, MALFORMED_PAYLOAD),
]
EXPECTED_MERGED_ROWS = [
    ("20260601", "scroll", None, None, False),
    *[("20260603", "scroll", None, None, False)] * 2,
    ("20260605", "purchase", 3.0, 1, True),
    ("20260605", "click", 6.0, 4, False),
]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: DeliveredExport(spark, str(tmp_path))


def assert_merged(export):
    columns = [
        "event_date",
        "event_name",
        "event_value_in_usd",
        "delivery.line_id",
        "replaced",
    ]
    assert_rows_equal(export.events.read().select(*columns), EXPECTED_MERGED_ROWS)
    assert_rows_equal(
        export.quarantine.read().select("payload", "reason"),
        [(MALFORMED_PAYLOAD, "malformed")],
    )


def test_load_preserves_all_fields_and_is_idempotent(spark, reopen):
    event = make_export_row(
        'say "é"',
        params={"value": 2.5},
        user_id="ann",
        user_first_touch_timestamp=5,
        items=[{"item_id": "lamp", "item_category": "light"}, None],
        device={"category": "desk", "web_info": {"browser": "B"}},
        geo={"country": "X", "state": "Y"},
        ecommerce={"transaction_id": "T"},
    )
    string_ts_event = {
        **event,
        "event_timestamp": str(event["event_timestamp"]),
        "unknown": [1],
    }
    bad_date_event = {**event, "event_date": "x"}
    lines_df = lines_table(
        spark, [line(1, event), line(2, string_ts_event), line(3, bad_date_event)]
    )
    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        reopen().load(lines_df)
    for _ in range(2):
        reopen().load(lines_df)
    loaded_df = reopen().events.read().select(*EXPORT_SCHEMA.names)
    assert_dataframes_equal(loaded_df, export_table(spark, [event] * 2))
    assert_rows_equal(
        reopen().quarantine.read().select("line_id", "reason"), [(3, "bad_date")]
    )


def test_merge_is_crash_safe_idempotent_and_skips_unaffected_shards(
    spark, reopen, tmp_path
):
    reopen().start_from(export_table(spark, STORED_EVENTS))
    folders_before = reopen().events.folders
    for commit in (2, 3):
        with crash_at_commit(commit), pytest.raises(SimulatedCrash):
            reopen().merge(lines_table(spark, RAW_LINES))
        assert reopen().events.folders == folders_before

    reopen().merge(lines_table(spark, RAW_LINES))
    assert_merged(reopen())
    folders_after = reopen().events.folders
    assert folders_after["20260601"] == folders_before["20260601"]

    reopen().start_from(export_table(spark, STORED_EVENTS))
    reopen().merge(lines_table(spark, RAW_LINES))
    assert reopen().events.folders == folders_after
    assert (
        scan_events(spark, str(tmp_path / "events"), DateWindow(on(3), on(9))).count()
        == 2
    )


def test_merge_reads_only_shards_with_matching_event_days(spark, reopen, tmp_path):
    reopen().start_from(
        export_table(spark, [*STORED_EVENTS, make_export_row("scroll", day=7)])
    )
    with track_partition_reads() as partitions_read:
        reopen().merge(lines_table(spark, [RAW_LINES[1]]))
    assert partitions_read == {"20260602", "20260603"}
    assert reopen().events.read().count() == 5
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "events"))


def test_quarantines_json_injection_payloads(spark, reopen):
    # These payloads are intentionally malformed: they try to close the enclosing JSON early.
    payloads = [
        json.dumps(PURCHASE_EVENT) + suffix
        for suffix in ('],"x":[1', '],"body":[' + json.dumps(PURCHASE_EVENT))
    ]
    reopen().load(
        lines_table(spark, [line(i, payload) for i, payload in enumerate(payloads)])
    )
    assert_rows_equal(reopen().quarantine.read().select("reason"), [("malformed",)] * 2)


def test_out_of_order_merge_keeps_latest_delivery(spark, reopen):
    reopen().start_from(export_table(spark, STORED_EVENTS))
    for batch in (RAW_LINES[0::2], RAW_LINES[1::2]):
        reopen().merge(lines_table(spark, batch))
    assert_merged(reopen())


def test_incremental_user_days_match_full_recompute_with_late_events(spark, tmp_path):
    late_event = make_export_row("purchase", day=31, event_timestamp=micros(0, 5))
    ignored_events = [
        make_export_row("scroll", cookie=None),
        make_export_row("scroll", second=None),
    ]
    rows = [
        make_export_row("scroll"),
        make_export_row("scroll", day=1),
        late_event,
        late_event,
        *ignored_events,
    ]
    export_df = export_table(spark, rows)
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        UserDayTable(spark, str(tmp_path)).refresh(export_df)
    assert UserDayTable(spark, str(tmp_path)).shards_done == ["20260601", "20260602"]

    for _ in range(2):
        UserDayTable(spark, str(tmp_path)).refresh(export_df)
    assert_dataframes_equal(
        UserDayTable(spark, str(tmp_path)).read(), user_days(make_events(spark, rows))
    )
    assert len(list(tmp_path.glob(f"*/*/activity_date={on(1)}"))) == 1


def test_lines_with_type_mismatches_are_loaded_or_quarantined(spark, reopen):
    # Each event intentionally has a field of the wrong type.
    bad_type_events = [
        {**PURCHASE_EVENT, "user_first_touch_timestamp": "long ago"},
        {**PURCHASE_EVENT, "items": "lamp"},
    ]
    reopen().load(
        lines_table(spark, [line(i, event) for i, event in enumerate(bad_type_events)])
    )
    loaded_df = (
        reopen().events.read().select("delivery.line_id", "user_first_touch_timestamp")
    )
    assert_rows_equal(loaded_df, [(0, None)])
    assert_rows_equal(
        reopen().quarantine.read().select("line_id", "reason"), [(1, "malformed")]
    )
