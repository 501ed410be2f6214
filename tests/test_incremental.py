"""Tests for atomic writes to incremental tables and snapshots."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from clickloom.sources.history import MetricHistory
from clickloom.sources.incremental import IncrementalTable
from clickloom.sources.snapshots import SnapshotStore
from tests.building import parquet_file_mtimes, table
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, crash_at_commit

INITIAL_ROWS = [
    ("a", 1, 10),
    ("a", 2, 20),
    ("b", 3, 30),
    ("c/d", 4, 40),
    (None, None, 50),
]


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, values, "part string, key int, n long")


@pytest.fixture
def reopen(spark, tmp_path, rows):
    def open_table():
        return IncrementalTable(spark, str(tmp_path), "part")

    open_table().append(rows(*INITIAL_ROWS))
    return open_table


def sum_by_key(rows):
    return rows.groupBy("part", "key").agg(F.sum("n").alias("n"))


def test_read_filters_by_partition(reopen, rows):
    stored_table = reopen()
    assert_rows_equal(stored_table.read(), INITIAL_ROWS)
    assert_rows_equal(
        stored_table.read(stored_table.partitions_of(rows(*INITIAL_ROWS[3:]))),
        INITIAL_ROWS[3:],
    )
    assert stored_table.read(["nowhere"]).isEmpty()


def test_upsert_moves_rows_drops_empty_partitions_and_skips_unchanged_ones(
    reopen, rows
):
    original_folders = reopen().folders
    reopen().upsert(
        rows(("e", 3, 31), ("a", 1, 10), ("e", None, 51), ("e", 6, 60)), ["key"]
    )
    updated_table = reopen()
    assert_rows_equal(
        updated_table.read(),
        [
            *INITIAL_ROWS[:2],
            INITIAL_ROWS[3],
            ("e", 3, 31),
            ("e", None, 51),
            ("e", 6, 60),
        ],
    )
    assert sorted(updated_table.folders) == ["a", "c/d", "e"]
    assert all(
        updated_table.folders[partition] == original_folders[partition]
        for partition in ("a", "c/d")
    )


def test_upsert_replaces_all_rows_with_matching_key(reopen, rows):
    reopen().append(rows(("a", 1, 10), ("b", 1, 11)))
    reopen().upsert(rows(("a", 1, 10)), ["key"])
    assert_rows_equal(reopen().read(), INITIAL_ROWS)


def test_fold_aggregates_new_and_existing_rows(reopen, rows):
    reopen().fold(rows(("a", 1, 5), (None, None, 5)), sum_by_key, {"batch": 1})
    assert_rows_equal(
        reopen().read(), [("a", 1, 15), *INITIAL_ROWS[1:4], (None, None, 55)]
    )
    assert reopen().progress == {"batch": 1}


def test_insert_new_is_idempotent(reopen, rows):
    for _ in range(2):
        reopen().insert_new(rows(("a", 1, 99), ("a", 7, 70), (None, None, 99)), ["key"])
    assert_rows_equal(reopen().read(), [*INITIAL_ROWS, ("a", 7, 70)])


def test_failed_commit_leaves_rows_and_progress_unchanged(reopen, rows):
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        reopen().fold(rows(("a", 1, 5)), sum_by_key, {"batch": 1})
    assert_rows_equal(reopen().read(), INITIAL_ROWS)
    assert reopen().progress == {}
    assert len(reopen().unused_folders()) == 1


def test_rejects_concurrent_writer(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows(("a", 8, 80)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("a", 9, 90)))
    assert_rows_equal(reopen().read(), [*INITIAL_ROWS, ("a", 8, 80)])


def test_append_rejects_schema_mismatch(reopen, rows):
    with pytest.raises(ValueError, match="holds"):
        reopen().append(rows().drop("n"))


def test_compaction_preserves_rows_and_existing_files(reopen, rows, tmp_path):
    reopen().append(rows(("a", 7, 70)))
    original_mtimes = parquet_file_mtimes(tmp_path)
    reopen().compact()
    assert_rows_equal(reopen().read(), [*INITIAL_ROWS, ("a", 7, 70)])
    assert all(len(folders) == 1 for folders in reopen().folders.values())
    assert original_mtimes.items() <= parquet_file_mtimes(tmp_path).items()
    assert len(reopen().unused_folders()) == 2


def test_repeated_appends_stay_within_folder_limit(reopen, rows, monkeypatch):
    monkeypatch.setattr("clickloom.sources.incremental.MAX_FOLDERS", 2)
    new_rows = [("a", key, 0) for key in range(7, 11)]
    for row in new_rows:
        reopen().append(rows(row))
        assert len(reopen().folders["a"]) <= 2
    assert_rows_equal(reopen().read(), INITIAL_ROWS + new_rows)


def test_only_published_runs_become_latest(spark, tmp_path, rows):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.latest()
    first_run = store.open_run("first")
    second_run = store.open_run("second")
    first_run.write("numbers", rows(INITIAL_ROWS[0]))
    second_run.write("numbers", rows(INITIAL_ROWS[1]))
    store.publish(first_run)
    assert store.latest().run_id == "first"
    assert_rows_equal(store.history("numbers"), [("first", *INITIAL_ROWS[0])])

    store.publish(second_run)
    store.publish(first_run)
    assert store.latest().run_id == "second"
    assert_rows_equal(
        store.history("numbers"),
        [("first", *INITIAL_ROWS[0]), ("second", *INITIAL_ROWS[1])],
    )


def test_write_overwrites_partial_section_and_skips_committed_section(
    spark, tmp_path, rows
):
    run = SnapshotStore(spark, str(tmp_path)).open_run("run")
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        run.write("numbers", rows(INITIAL_ROWS[0]))
    assert run.sections == []
    run.write("numbers", rows(INITIAL_ROWS[1]))
    run.write("numbers", rows(INITIAL_ROWS[2]))
    assert_rows_equal(run.read("numbers"), [INITIAL_ROWS[1]])


def test_open_run_rejects_changed_arguments_and_path_traversal(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.open_run("run", {"table": "one"})
    with pytest.raises(ValueError, match="other arguments"):
        store.open_run("run", {"table": "two"})
    with pytest.raises(ValueError, match="named"):
        store.open_run("../elsewhere")


def test_metric_history_records_each_run_once(spark, tmp_path):
    run_date = datetime(2026, 6, 1, tzinfo=UTC)
    run_log = table(
        spark,
        [(1, "site", run_date, '{"rate": "0.5", "broken": "n/a"}')],
        "run_id long, dataset string, run_date timestamp, baseline string",
    )
    for value in (0.25, 0.75):
        history = MetricHistory(spark, str(tmp_path))
        history.import_log(run_log)
        metrics = table(spark, [("rate", value)], "metric string, value double")
        history.append_run(2, "site", run_date, metrics)
    assert_rows_equal(
        history.read().select("run_id", "metric", "value"),
        [(1, "rate", 0.5), (1, "broken", None), (2, "rate", 0.25)],
    )
