"""Tests for the query plan properties that keep operators fast on large, skewed tables."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from clickloom import runtime
from clickloom.functions.times import DAY
from clickloom.operators import lifecycle
from clickloom.operators.hot_keys import salted_join
from clickloom.operators.ordering import (
    BUCKET_COLUMN,
    RangeBuckets,
    with_preceding_aggregates,
)
from clickloom.queries import all_queries
from clickloom.queries.datasets import (
    FLAT,
    FLAT_WINDOW,
    PRODUCT,
    SHOP,
    SHOP_MONTH,
    Datasets,
)
from clickloom.sources.layouts import canonical_events
from tests.watching import with_row_counter

# Queries that scan a single event table and do most of their work in the returned plan.
SINGLE_PASS_REPORTS = [
    "attribution_artifacts",
    "baseline_funnel",
    "best_worst_segments",
    "event_page_map",
    "new_returning_conversion",
    "orphan_events",
    "segment_significance",
    "segment_vs_baseline",
    "session_anomalies",
    "trusted_funnel",
]


def get_query_plan(df, mode="simple"):
    """Return the query plan as text, excluding initial plans superseded by adaptive execution."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n)*", "", stdout.getvalue())


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Datasets(spark, str(odd_dir))


def test_date_filters_are_pushed_down_to_parquet(data):
    flat_df = data.events(FLAT, FLAT_WINDOW)
    export_df = data.events(SHOP, SHOP_MONTH)
    assert "LessThan(created_at," in get_query_plan(flat_df, "formatted")
    assert "LessThanOrEqual(event_date,20260630)" in get_query_plan(
        export_df, "formatted"
    )


def test_parameter_lookup_prunes_nested_schema_and_avoids_lambdas(data):
    plan = get_query_plan(data.events().select("session_id", "browser"), "formatted")
    assert re.search(r"ReadSchema: (.*)", plan)[1] == (
        "struct<event_params:array<struct<key:string,value:struct<int_value:bigint>>>,"
        "device:struct<web_info:struct<browser:string>>>"
    )
    assert "lambda" not in plan


def test_user_journeys_scan_events_once_across_all_jobs(data, roles):
    instrumented_df, rows_read = with_row_counter(data.table(PRODUCT))
    result = lifecycle.trial_to_paid(
        lifecycle.user_journeys(canonical_events(instrumented_df), roles)
    )
    assert result.collect() and rows_read.value == data.table(PRODUCT).count()
    assert not re.search("Cartesian|NestedLoop|Python", get_query_plan(result))


def test_sorting_single_hot_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    # Simulate the plan for a table too large to broadcast or coalesce into one partition.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Skew the timestamps: 90% of rows fall in a single burst, one microsecond apart.
    event_micros = when(col("id") < 45_000, col("id")).otherwise(col("id") * DAY)
    df = session.range(50_000).withColumns(
        {"key": lit("robot"), "event_micros": event_micros}
    )
    ordered_df = with_preceding_aggregates(
        df, ["key"], RangeBuckets.of(df), sums={"place": lit(1)}
    )
    partition_ids = ordered_df.filter("place = id").select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 15_000


def test_salted_join_distributes_hot_key_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(300_000, numPartitions=4).selectExpr(
        "id", "if(id < 900, id, NULL) AS key"
    )
    lookup_df = session.range(500).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"])
    assert joined_df.columns == ["id", "key", "value"]
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    _, partition_sizes, value_sums = zip(
        *by_partition.agg(count("*"), F.sum("value")).collect()
    )
    assert (sum(partition_sizes), sum(value_sums)) == (299_100 + 499, sum(range(500)))
    assert max(partition_sizes) < 100_000


@pytest.mark.parametrize("every_third, shuffles", [("id", 1), ("500", 2), ("NULL", 2)])
def test_only_heavily_duplicated_values_add_a_shuffle(spark, every_third, shuffles):
    df = spark.range(9000).selectExpr(
        "id % 2 AS key", f"if(id % 3 = 0, {every_third}, id) AS at"
    )
    distinct_df = RangeBuckets.of(df, "at").grouped(df, ["key"]).count()
    row_number = F.row_number().over(
        Window.partitionBy("key", BUCKET_COLUMN).orderBy("at")
    )
    assert get_query_plan(distinct_df.select(row_number)).count("Exchange") == shuffles
    assert distinct_df.count() == df.distinct().count()


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = runtime.shared_folder(spark)
    assert (
        spark.conf.get(runtime.CHECKPOINT_SETTING, checkpoint_dir).rstrip("/")
        == checkpoint_dir
    )
    assert runtime.materialize(spark.range(3)).agg(F.sum("id")).first()[0] == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_temp_path(mock_spark, "report")
