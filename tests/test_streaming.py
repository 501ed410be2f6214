"""Test that streaming results match batch despite out-of-order input and a crash at each commit."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.queries import expected_sql
from clickloom.queries.datasets import EXPORT_COLUMN_NAMES
from clickloom.sources.layouts import canonical_events
from clickloom.sources.schemas import FLAT_SCHEMA
from clickloom.sources.shards import write_daily_shards
from clickloom.streaming.quality import DailyQualityGate, Deduplicator
from clickloom.streaming.sessions import SessionFunnel
from clickloom.streaming.tracking import DailyTrackingHealth, ParamCatalogue
from clickloom.streaming.users import DailyActiveUsers
from tests.building import MONDAY, export_table, make_export_row, on, write_rows
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.faults import crash_at_commit
from tests.watching import track_partition_reads


@pytest.fixture
def feed(odd_dir, tmp_path):
    """Stream a table's rows in random order, injecting a crash at each commit point in turn."""

    def run_job(job, table_name, commits_per_batch):
        rows = pq.read_table(odd_dir / f"{table_name}.parquet")
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        indices = Random(1).sample(range(len(rows)), len(rows))
        num_files = commits_per_batch + 1
        for i in range(num_files):
            pq.write_table(rows.take(indices[i::num_files]), input_dir / f"{i}.parquet")
            if i:
                expect_crash = pytest.raises(StreamingQueryException, match="stopped")
                with crash_at_commit(i), expect_crash:
                    job.catch_up(str(input_dir))
            job.catch_up(str(input_dir))

        # Delete the last checkpoint commit so that Spark replays the final micro-batch.
        for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob(
            f"*{num_files - 1}*"
        ):
            commit_file.unlink()
        return job.catch_up(str(input_dir))

    return run_job


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_quality_gate(spark, feed, root, odd_dir):
    quality_df = feed(DailyQualityGate(spark, root), "flat_events", commits_per_batch=2)
    assert_matches_sql(
        quality_df.toArrow(), expected_sql("stream_quality_gate"), odd_dir
    )


def test_deduplicates_without_modifying_rows(spark, feed, root, odd_dir):
    events = feed(Deduplicator(spark, root), "shop_export", commits_per_batch=1)
    keys = canonical_events(events).select(
        "cookie_id", "event_micros", "event_name", "session_id"
    )
    keys = keys.withColumnsRenamed(EXPORT_COLUMN_NAMES)
    assert_matches_sql(keys.toArrow(), expected_sql("stream_deduplicate"), odd_dir)
    assert not events.exceptAll(
        spark.read.parquet(str(odd_dir / "shop_export.parquet"))
    ).collect()


def test_session_funnel(spark, feed, root, odd_dir):
    job = SessionFunnel(spark, root, ["product", "cart", "purchase"])
    funnel_df = feed(job, "flat_events", commits_per_batch=2)
    assert_matches_sql(
        funnel_df.toArrow(), expected_sql("stream_session_funnel"), odd_dir
    )


def test_tracking_health(spark, feed, root, odd_dir, expected_params):
    job = DailyTrackingHealth(spark, root, expected_params)
    health_df = feed(job, "shop_export", commits_per_batch=1)
    assert_matches_sql(
        health_df.toArrow(), expected_sql("stream_tracking_health"), odd_dir
    )


def test_active_users(spark, feed, root, odd_dir):
    daily_users_df = feed(
        DailyActiveUsers(spark, root), "shop_export", commits_per_batch=3
    )
    assert_matches_sql(
        daily_users_df.toArrow(), expected_sql("stream_active_users"), odd_dir
    )


def test_param_catalogue(spark, feed, root, odd_dir, expected_params):
    job = ParamCatalogue(spark, root, expected_params)
    catalogue_df = feed(job, "shop_export", commits_per_batch=1)
    assert_matches_sql(
        catalogue_df.toArrow(), expected_sql("stream_param_discovery"), odd_dir
    )


def test_streams_daily_shards_in_size_limited_batches(spark, root, tmp_path):
    rows = [
        make_export_row("scroll", "a"),
        make_export_row("purchase", "a", day=1),
        make_export_row("scroll", "b", day=1),
    ]
    write_daily_shards(export_table(spark, rows), str(tmp_path / "shards"))
    daily_users_df = DailyActiveUsers(spark, root).catch_up(
        str(tmp_path / "shards"), max_batch_bytes=1
    )
    assert_rows_equal(daily_users_df, [(on(0), 1, 1, 0), (on(1), 2, 1, 1)])
    assert (tmp_path / "job" / "checkpoint" / "commits" / "1").exists()


def test_active_users_batch_reads_only_affected_partitions(spark, root, tmp_path):
    input_dir = tmp_path / "arrivals"
    job = DailyActiveUsers(spark, root)
    write_rows(
        input_dir / "1.parquet",
        [make_export_row("scroll", f"user {day}", day=day) for day in range(1, 6)],
    )
    job.catch_up(str(input_dir))
    write_rows(
        input_dir / "2.parquet",
        [
            make_export_row("scroll", "user 1", day=9),
            make_export_row("scroll", "user 3"),
        ],
    )
    with track_partition_reads() as partitions_read:
        daily_users_df = job.catch_up(str(input_dir))
    assert partitions_read == {str(on(day)) for day in (0, 3, 9)}
    new_user_dates_df = daily_users_df.filter("new_users = 1").select("event_date")
    assert_rows_equal(new_user_dates_df, [(on(day),) for day in (0, 1, 2, 4, 5)])


def test_session_funnel_batch_reads_only_affected_partitions(spark, root, tmp_path):
    def make_row(session, day):
        return {
            "session_id": session,
            "created_at": MONDAY + timedelta(day),
            "event_type": "cart",
        }

    input_dir = tmp_path / "arrivals"
    job = SessionFunnel(spark, root, ["cart"])
    first_batch = [
        make_row(session, day) for day in range(1, 6) for session in (f"s{day}", None)
    ]
    write_rows(input_dir / "1.parquet", first_batch, FLAT_SCHEMA)
    job.catch_up(str(input_dir))
    write_rows(
        input_dir / "2.parquet", [make_row("s3", 0), make_row(None, 9)], FLAT_SCHEMA
    )
    with track_partition_reads() as partitions_read:
        funnel_df = job.catch_up(str(input_dir))
    assert partitions_read == {str(on(day)) for day in (0, 1, 3)}
    expected_rows = [(on(0), 1), (on(1), 2), (on(2), 1), (on(4), 1), (on(5), 1)]
    assert_rows_equal(funnel_df.select("start_date", "sessions"), expected_rows)


def test_running_query_processes_new_files(spark, root, tmp_path):
    input_dir = tmp_path / "arrivals"
    job = Deduplicator(spark, root)
    input_dir.mkdir()
    query = job.start(str(input_dir), every="1 second")
    try:
        for count in (1, 2):
            rows = [make_export_row("scroll", second=second) for second in range(count)]
            Path(write_rows(tmp_path / "upload", rows)).rename(
                input_dir / f"{count}.parquet"
            )
            query.processAllAvailable()
            assert job.read().count() == count
    finally:
        query.stop()
