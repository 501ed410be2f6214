"""Test that deduplication shuffles only duplicated events rather than the full export."""

from random import Random

from clickloom.operators.quality import deduplicate
from tests.building import make_export_row, write_rows
from tests.comparing import assert_dataframes_equal
from tests.watching import track_shuffle_writes


def test_unique_events_are_not_shuffled(spark, tmp_path):
    # Use random text for the synthetic pages so compression cannot hide the shuffle size.
    pages = [Random(n).randbytes(250).hex() for n in range(2000)]
    rows = [
        make_export_row("view", second=n, page=page) for n, page in enumerate(pages)
    ]
    rows.append(make_export_row(None, None, None, second=None))
    late_duplicates = [row | {"event_date": "20260609"} for row in rows[-20:]]
    export = spark.read.parquet(
        write_rows(tmp_path / "export.parquet", [*late_duplicates, *rows])
    )
    with track_shuffle_writes(spark) as shuffle_metrics:
        deduplicate(export).write.parquet(str(tmp_path / "once"))
    expected = spark.read.parquet(write_rows(tmp_path / "expected.parquet", rows))
    assert_dataframes_equal(spark.read.parquet(str(tmp_path / "once")), expected)
    assert 0 < shuffle_metrics["bytes"] < sum(map(len, pages)) / 10
