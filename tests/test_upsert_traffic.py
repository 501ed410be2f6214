"""Test that upserts shuffle the changed rows rather than entire partitions."""

from pyspark.sql.functions import col, expr, lit, when

from clickloom import sieves
from clickloom.sources import incremental
from clickloom.sources.incremental import IncrementalTable
from tests.comparing import assert_dataframes_equal
from tests.watching import track_shuffle_writes, create_session_without_broadcasts


def make_sequential_rows(spark, num_rows):
    columns = (
        "nullif(id, 0) AS key",
        "string(id % 3) AS part",
        "sha2(string(id), 512) AS text",
    )
    return spark.range(num_rows).selectExpr(*columns)


def upsert_changed_rows(table, df, condition):
    """Upsert a new `text` value for rows matching `condition` and return the expected table."""
    table.upsert(df.filter(condition).withColumn("text", lit("new")), ["key"])
    return df.withColumn("text", when(condition, "new").otherwise(col("text")))


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    session = create_session_without_broadcasts(spark)
    df = make_sequential_rows(session, 20_000)
    table = IncrementalTable(session, str(tmp_path), "part")
    with track_shuffle_writes(spark) as append_metrics:
        table.append(df)
    with track_shuffle_writes(spark) as upsert_metrics:
        expected_df = upsert_changed_rows(table, df, expr("nvl(key, 0) < 100"))
    assert_dataframes_equal(table.read(), expected_df)
    assert 0 < upsert_metrics["bytes"] < append_metrics["bytes"] / 4


def test_saturated_bloom_filter_does_not_drop_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieves, "WORDS", 1)
    df = make_sequential_rows(spark, 300)
    table = IncrementalTable(spark, str(tmp_path), "part")
    table.append(df)
    expected_df = upsert_changed_rows(table, df, expr("nvl(key, 0) < 40"))
    assert_dataframes_equal(table.read(), expected_df)


def test_upsert_compacts_partitions_with_too_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_FILES", 1)
    df = make_sequential_rows(spark, 300)
    table = IncrementalTable(spark, str(tmp_path), "part")
    table.append(df)
    for key_limit in (10, 20):
        expected_df = upsert_changed_rows(table, df, col("key") < key_limit)
    assert_dataframes_equal(table.read(), expected_df)
    assert len(table.read().inputFiles()) == 3
