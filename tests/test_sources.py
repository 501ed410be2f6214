from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, col, lit, struct

from clickloom.dates import DateWindow
from clickloom.sources.layouts import (
    Layout,
    canonical_events,
    detect_layout,
    filter_window,
    normalize_events,
    project_fields,
)
from clickloom.sources.schemas import EXPORT_SCHEMA, FLAT_SCHEMA, SchemaError
from clickloom.sources.shards import scan_daily_shards, write_daily_shards
from clickloom.sources.tables import scan_events
from clickloom.sources.vocabulary import load_expected_params
from tests.building import (
    export_table,
    flat_table,
    make_export_row,
    on,
    table,
    write_rows,
)
from tests.comparing import assert_rows_equal, assert_dataframes_equal

DAILY_EVENTS = [
    make_export_row("view_item", day=day, page="/p", items=[{"item_id": "i"}])
    for day in (0, 1, 3, 4)
]
WINDOW = DateWindow(on(1), on(3))


def test_detects_layout_from_schema(spark):
    assert detect_layout(EXPORT_SCHEMA) is Layout.EXPORT
    assert detect_layout(FLAT_SCHEMA) is Layout.FLAT
    with pytest.raises(SchemaError, match="flat table it lacks session_id"):
        canonical_events(flat_table(spark, []).drop("session_id"))


def test_both_layouts_have_the_same_canonical_columns(spark):
    flat_df = flat_table(spark, [])
    export_df = export_table(spark, [])
    assert canonical_events(flat_df).columns == canonical_events(export_df).columns


def test_normalization_flattens_export_and_is_idempotent(spark):
    normalized_df = normalize_events(export_table(spark, DAILY_EVENTS))
    assert detect_layout(normalized_df.schema) is Layout.FLAT
    assert_dataframes_equal(normalize_events(normalized_df), normalized_df)


def test_optional_columns_can_be_missing_or_use_alternate_names(spark):
    minimal_df = export_table(spark, DAILY_EVENTS[:1]).select(
        *Layout.EXPORT.value,
        struct(lit("north").alias("region")).alias("geo"),
        array(struct(lit("i").alias("item_id"))).alias("items"),
    )
    assert_rows_equal(
        canonical_events(minimal_df).select(
            "user_key", "state", "country", "item_categories"
        ),
        [("c1", "north", None, [None])],
    )


def test_maps_custom_schema_to_flat_layout(spark):
    click = (datetime(2026, 6, 1, 23), "tap", 5)
    clicks_df = table(spark, [click], "ts timestamp_ntz, what string, visit int")
    column_mapping = {"created_at": "ts", "event_type": "what", "session_id": "visit"}
    mapped_df = project_fields(clicks_df, column_mapping)
    events_df = canonical_events(mapped_df, DateWindow(on(0), on(0)))
    assert_rows_equal(
        events_df.select("event_date", "event_name", "in_session"),
        [(on(0), "tap", True)],
    )


def test_window_includes_full_utc_start_and_end_days(spark):
    timestamps = [
        datetime(2026, 6, 1, 23, 59, 59, 999999, UTC),
        datetime(2026, 6, 2, tzinfo=UTC),
        datetime(2026, 6, 4, 23, 59, 59, 999999, UTC),
        datetime(2026, 6, 5, tzinfo=UTC),
        None,
    ]
    df = flat_table(
        spark, [{"id": i, "created_at": ts} for i, ts in enumerate(timestamps)]
    )
    assert_rows_equal(filter_window(df, WINDOW).select("id"), [(1,), (2,)])
    assert filter_window(df, DateWindow(on(3), on(1))).isEmpty()
    assert filter_window(df, DateWindow(date.min, date.max)).count() == 4


def test_default_lookback_window_is_180_days():
    assert DateWindow.ending(date(2026, 8, 16)).start == date(2026, 2, 17)


def test_shards_round_trip_and_are_pruned_by_date_window(spark, tmp_path):
    root = tmp_path / "shards"
    write_daily_shards(export_table(spark, DAILY_EVENTS), str(root))
    assert_dataframes_equal(
        scan_daily_shards(spark, str(root)), export_table(spark, DAILY_EVENTS)
    )

    # These files are intentionally corrupt: reading either would fail the scan.
    for shard in ("20260601", "20260605"):
        (root / f"event_date={shard}" / "a.parquet").write_text("not parquet")
    assert_dataframes_equal(
        scan_events(spark, str(root), WINDOW), export_table(spark, DAILY_EVENTS[1:3])
    )
    assert scan_events(spark, str(root), DateWindow(on(2), on(2))).isEmpty()


def test_existing_shards_are_never_overwritten(spark, tmp_path):
    write_daily_shards(export_table(spark, DAILY_EVENTS), str(tmp_path / "shards"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_daily_shards(export_table(spark, []), str(tmp_path / "shards"))


def test_discovers_daily_tables_by_suffix_or_wildcard(spark, tmp_path):
    for row in DAILY_EVENTS:
        write_rows(tmp_path / f"events_{row['event_date']}" / "part.parquet", [row])
    for source in (str(tmp_path), f"{tmp_path}/events_2026*"):
        assert_dataframes_equal(
            scan_events(spark, source, WINDOW), export_table(spark, DAILY_EVENTS[1:3])
        )


def test_reads_catalog_table_with_integer_event_date(spark):
    int_date_df = export_table(spark, DAILY_EVENTS).withColumn(
        "event_date", col("event_date").cast("int")
    )
    int_date_df.createOrReplaceTempView("numeric_shards")
    events_df = canonical_events(scan_events(spark, "numeric_shards", WINDOW))
    assert DateWindow.spanning(events_df) == WINDOW


def test_deduplicates_expected_params(spark):
    params_df = table(
        spark, [("purchase", "value")] * 2, "event_name string, param_key string"
    )
    params_df.createOrReplaceTempView("listed_twice")
    assert_rows_equal(
        load_expected_params(spark, "listed_twice"), [("purchase", "value")]
    )
