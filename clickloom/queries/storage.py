"""Table storage and maintenance. Queries write to a new directory and read the result back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_replace

from clickloom.functions.aggregates import total
from clickloom.functions.params import param_keys
from clickloom.functions.times import event_time, shard_date, time_bucket, utc_day
from clickloom.functions.values import finite_or_null, list_size
from clickloom.operators.funnels import baseline_metrics
from clickloom.operators.rollups import (
    event_counts,
    session_table,
    step_column,
    sum_events,
)
from clickloom.plans.deliveries import DeliveredExport
from clickloom.plans.user_days import UserDayTable, monthly_batches
from clickloom.queries.datasets import (
    FLAT,
    FLAT_STEPS,
    FLAT_WINDOW,
    SHOP,
    SHOP_MONTH,
    SHOP_STEPS,
    Datasets,
)
from clickloom.relational import literal_rows, share_of_total, union_with_label
from clickloom.runtime import materialize, new_temp_path
from clickloom.sources import layouts, shards
from clickloom.sources.history import MetricHistory
from clickloom.sources.lines import LOADED
from clickloom.sources.parquet import write_and_reload
from clickloom.sources.snapshots import SnapshotStore

RUN_DATE = datetime(2026, 8, 24, tzinfo=UTC)
LOGGED_RATES = {
    "product_view_rate": "product",
    "cart_rate": "cart",
    "purchase_rate": "purchase",
    "cancel_rate": "cancel",
}
LOGGED_RATIOS = {
    "cart_to_purchase_rate": ("cart", "purchase"),
    "product_to_purchase_rate": ("product", "purchase"),
}


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flat table and the shop export to a common eight-column schema."""
    datasets = Datasets(spark, data_dir)
    return datasets.each(
        [FLAT, SHOP], lambda name: layouts.normalize_events(datasets.table(name))
    )


def scan_daily_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop export as daily shards, read one month back, and summarize each shard."""
    export = Datasets(spark, data_dir).table(SHOP)
    output_dir = new_temp_path(spark, "shards")
    shards.write_daily_shards(export, output_dir)
    month_events = shards.scan_daily_shards(
        spark, output_dir, SHOP_MONTH, export.schema
    )
    return (
        layouts.canonical_events(month_events)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(utc_day("event_micros") < col("event_date")).alias("late_events"),
            event_time(F.min("event_micros")).alias("first_at"),
            event_time(F.max("event_micros")).alias("last_at"),
            F.sum(list_size(param_keys())).alias("param_entries"),
            F.sum(list_size("item_categories")).alias("item_entries"),
        )
    )


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop's session table, with each session's segments and funnel steps."""
    dimensions = ["source", "device", "country", "landing_page"]
    events = (
        Datasets(spark, data_dir).events().withColumnRenamed("page", "landing_page")
    )
    sessions = session_table(events, SHOP_STEPS, dimensions).select(
        col("cookie_id").alias("user_pseudo_id"),
        "session_id",
        "events",
        event_time("started_micros").alias("started_at"),
        event_time("ended_micros").alias("ended_at"),
        *dimensions,
        "is_new",
        "engaged",
        *map(step_column, SHOP_STEPS),
    )
    return write_and_reload(sessions, new_temp_path(spark, "sessions"))


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish month-end snapshots of the flat table's event inventory, then retry the last run.

    Returns the history of all runs and the latest report.
    """
    events = (
        Datasets(spark, data_dir).events(FLAT).filter(col("event_date").isNotNull())
    )
    month = regexp_replace(
        time_bucket("event_date", "month").cast("string"), "-01$", ""
    )
    monthly = events.select(month.alias("month"), col("event_name").alias("event_type"))
    monthly = materialize(event_counts(monthly, monthly.columns))
    months = sorted(row.month for row in monthly.select("month").distinct().collect())
    if not months:
        schema = "location string, run_id string, event_type string, events bigint, share double"
        return literal_rows(spark, [], schema)

    snapshots = SnapshotStore(spark, new_temp_path(spark, "snapshots"))
    for run_id in [*months, months[-1]]:
        inventory = sum_events(monthly.filter(col("month") <= run_id), ["event_type"])
        run = snapshots.open_run(run_id)
        run.write("inventory", share_of_total(inventory, "events"))
        snapshots.publish(run)
    latest = snapshots.latest()
    inventories = {
        "history": snapshots.history("inventory"),
        "latest": union_with_label("run_id", {latest.run_id: latest.read("inventory")}),
    }
    return union_with_label("location", inventories)


def append_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing run log, append a run for the flat table, and retry the append."""
    datasets = Datasets(spark, data_dir)
    run_log = datasets.table("run_log")
    history = MetricHistory(spark, new_temp_path(spark, "history"))
    history.import_log(run_log)

    run_id = (run_log.agg(F.max("run_id")).first()[0] or 0) + 1
    sessions = session_table(
        datasets.events(FLAT, FLAT_WINDOW), FLAT_STEPS, by_id_alone=True
    )
    metrics = baseline_metrics(sessions, LOGGED_RATES, LOGGED_RATIOS)
    for _attempt in range(2):
        history.append_run(run_id, FLAT, RUN_DATE, metrics)
    return history.read()


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered JSON lines into daily shards and return each line's load status."""
    export = DeliveredExport(spark, new_temp_path(spark, "deliveries"))
    export.load(Datasets(spark, data_dir).table("export_lines"))
    events = export.events.read()
    canonical_cols = layouts.canonical_columns(events.schema)
    loaded = events.select(
        "delivery.line_id",
        lit(LOADED).alias("status"),
        canonical_cols["event_date"],
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        canonical_cols["session_id"],
        canonical_cols["browser"],
        list_size(param_keys("event_params")).alias("param_count"),
        list_size(canonical_cols["item_categories"]).alias("item_count"),
        "event_value_in_usd",
    )
    rejected = export.quarantine.read().select("line_id", col("reason").alias("status"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def merge_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows into a stored copy of the shop export and summarize the result."""
    datasets = Datasets(spark, data_dir)
    export = DeliveredExport(spark, new_temp_path(spark, "deliveries"))
    export.start_from(datasets.table(SHOP))
    export.merge(datasets.table("export_lines"))
    return (
        export.events.read()
        .groupBy(shard_date("event_date").alias("event_date"), "geo.country")
        .agg(
            count("*").alias("events"),
            count_if(col("delivery").isNotNull() & ~col("replaced")).alias("inserted"),
            count_if("replaced").alias("replaced"),
            total(finite_or_null("event_value_in_usd")).alias("usd"),
        )
    )


def refresh_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop's user-day table in monthly batches, simulating a restart and batch replay."""
    export = Datasets(spark, data_dir).table(SHOP)
    output_dir = new_temp_path(spark, "user-days")
    batches = monthly_batches(export) or [[]]
    UserDayTable(spark, output_dir).fold(export, batches[0])

    resumed_table = UserDayTable(spark, output_dir)
    for shard_names in [*batches, batches[-1]]:
        resumed_table.fold(export, shard_names)
    return resumed_table.read()
