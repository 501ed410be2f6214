"""Test helpers for tracking partition reads, row counts and shuffle writes."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from clickloom.sources.incremental import IncrementalTable


@contextmanager
def track_partition_reads() -> Iterator[set[str]]:
    """Record the partitions read from any partitioned `IncrementalTable` within the block."""
    partitions_read = set()
    original_read = IncrementalTable.read

    def read_with_tracking(table, partitions=None):
        requested_partitions = set(table.folders if partitions is None else partitions)
        if table.partition_by:
            partitions_read.update(requested_partitions & set(table.folders))
        return original_read(table, requested_partitions)

    with patch.object(IncrementalTable, "read", read_with_tracking):
        yield partitions_read


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read from it by all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()()), counter


def create_session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled to simulate large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def track_shuffle_writes(spark: SparkSession) -> Iterator[Counter]:
    """Yield the shuffle write totals (`rows`, `bytes`) for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they have no shuffle writes.
        if sc.statusTracker().getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )
