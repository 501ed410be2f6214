"""Incremental ingestion of late-arriving, redelivered and corrected events into a stored export."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct

from clickloom.functions.times import utc_day
from clickloom.operators.quality import event_key
from clickloom.relational import null_safe_join
from clickloom.runtime import cached
from clickloom.sources.incremental import IncrementalTable
from clickloom.sources.lines import LINE_COLUMNS, LOADED, parse_export_lines
from clickloom.sources.schemas import EXPORT_SCHEMA
from clickloom.sources.shards import SHARD_COLUMN

# Identifies the source line of a stored event. Later deliveries sort higher.
_DELIVERY_TYPE = "struct<delivered_at: timestamp, line_id: bigint, file_name: string>"


class DeliveredExport:
    """A stored export, with daily shards in `events` and invalid lines in `quarantine`.

    Each event has two columns beyond the export schema: `delivery`, its source line if any, and
    `replaced`, whether that line overwrote an event from the initial export. Reports read the
    shards by passing `<root>/events` as their table. Every method is idempotent and safe to retry
    after a partial failure.

    The small `shard_days` index maps each event day to the shards that contain it. The event key
    includes the timestamp, so a delivery scans only those shards. Index entries are written before
    their events, since an extra entry is harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.events = IncrementalTable(spark, f"{root}/events", SHARD_COLUMN)
        self.quarantine = IncrementalTable(spark, f"{root}/quarantine")
        self.shard_days = IncrementalTable(spark, f"{root}/shard_days")

    def start_from(self, export: DataFrame) -> None:
        """Initialize the events table from an export, unless the table already exists."""
        if not self.events.exists:
            self._note_days(export)
            lineage_columns = {
                "delivery": lit(None).cast(_DELIVERY_TYPE),
                "replaced": lit(False),
            }
            self.events.append(
                export.select(*EXPORT_SCHEMA.names).withColumns(lineage_columns)
            )

    def load(self, lines: DataFrame) -> None:
        """Insert one event for each valid line that has not already been loaded."""
        with self._usable_events(lines) as events:
            self.events.insert_new(events, ["delivery.file_name", "delivery.line_id"])

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest line for each event, replacing all of its stored rows across shards."""
        with self._usable_events(lines) as events:
            matching_shard_days = null_safe_join(
                self.shard_days.read(),
                _distinct_day_shards(events),
                ["day"],
                "left_semi",
            )
            shards = self.events.partitions_of(matching_shard_days)
            self.events.upsert(
                _latest(events), event_key(EXPORT_SCHEMA), _latest, within=shards
            )

    def _note_days(self, events: DataFrame) -> None:
        self.shard_days.insert_new(_distinct_day_shards(events), ["day", SHARD_COLUMN])

    @contextmanager
    def _usable_events(self, lines: DataFrame) -> Iterator[DataFrame]:
        """Quarantine invalid lines with their rejection reason, and yield the valid events."""
        with cached(parse_export_lines(lines)) as parsed:
            is_valid = col("status") == LOADED
            rejected = parsed.filter(~is_valid).select(
                *LINE_COLUMNS, col("status").alias("reason")
            )
            self.quarantine.insert_new(rejected, ["file_name", "line_id"])
            self._note_days(parsed.filter(is_valid).select("event.*"))
            delivery = struct("delivered_at", "line_id", "file_name").cast(
                _DELIVERY_TYPE
            )
            yield parsed.filter(is_valid).select(
                "event.*", delivery.alias("delivery"), lit(False).alias("replaced")
            )


def _distinct_day_shards(events: DataFrame) -> DataFrame:
    shard = col(SHARD_COLUMN).cast("string")
    return events.select(utc_day("event_timestamp").alias("day"), shard).distinct()


def _latest(events: DataFrame) -> DataFrame:
    """Deduplicate by event key, keeping the latest delivery. Initial export rows rank lowest."""
    deduplicated = events.groupBy(*event_key(EXPORT_SCHEMA)).agg(
        max_by(struct(*EXPORT_SCHEMA.names, "delivery"), struct("delivery")).alias(
            "latest"
        ),
        bool_or(isnull("delivery") | col("replaced")).alias("replaced"),
    )
    return deduplicated.select("latest.*", "replaced")
