"""Baseline metric history, with one row per run and metric."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from clickloom.functions.json_text import parse_json_map
from clickloom.functions.values import parse_decimal
from clickloom.sources.incremental import IncrementalTable


def parse_logged_metrics(run_log: DataFrame) -> DataFrame:
    """Parse the JSON object in each run's `baseline` column into typed metric rows.

    Values that are not finite numbers become null. Malformed JSON produces no rows.
    """
    entries = explode(parse_json_map("baseline")).alias("metric", "value")
    metrics = run_log.select("run_id", "dataset", "run_date", entries)
    return metrics.withColumn("value", parse_decimal(col("value")))


class MetricHistory:
    """An append-only table of `run_id`, `dataset`, `run_date`, `metric` and `value`.

    Metrics may have additional columns, as long as all runs use the same schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = IncrementalTable(spark, root)

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(self) -> DataFrame:
        return self._table.read()

    def import_log(self, run_log: DataFrame) -> None:
        """Import runs from a JSON log, skipping those already in the history."""
        self._table.insert_new(parse_logged_metrics(run_log), ["run_id"])

    def append_run(
        self, run_id: int, dataset: str, run_date: datetime, metrics: DataFrame
    ) -> None:
        """Append one run's `metric` and `value` rows, unless the history already has that run."""
        if (
            self._table.exists
            and not self.read().filter(col("run_id") == run_id).isEmpty()
        ):
            return
        self._table.append(
            metrics.select(
                lit(run_id).cast("bigint").alias("run_id"),
                lit(dataset).alias("dataset"),
                lit(run_date).alias("run_date"),
                "*",
            )
        )
