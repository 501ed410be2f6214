"""Base class for streaming jobs: file source, checkpointing and micro-batch handling."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from clickloom.sources.files import Folder
from clickloom.sources.incremental import IncrementalTable

MAX_BATCH_BYTES = 64 * 2**30


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`.

    Restarting with the same `root` resumes after the last committed micro-batch. Spark replays an
    uncommitted batch, so `absorb` must be idempotent.
    """

    schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._tables: dict[str, IncrementalTable] = {}

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Called by `foreachBatch`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self,
        source: str,
        every: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Stream Parquet from `source` at trigger interval `every`, or `availableNow` if unset."""
        self._tables.clear()
        if Folder(self.spark, source).is_file:
            # The file source only accepts folders and globs, so express a single file as a glob.
            parent, separator, file_name = source.rpartition("/")
            source = f"{parent}{separator}{{{file_name}}}"
        reader = self.spark.readStream.schema(self.schema)
        stream_df = reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(source)
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self.absorb).start()

    def catch_up(
        self, source: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Process all files added since the last run and return the result."""
        self.start(source, max_batch_bytes=max_batch_bytes).awaitTermination()
        return self.read()

    def table(self, name: str, partition_by: str | None = None) -> IncrementalTable:
        """Return a table for `absorb` to write to. The handle is reused across micro-batches."""
        if name not in self._tables:
            self._tables[name] = IncrementalTable(
                self.spark, f"{self.root}/{name}", partition_by
            )
        return self._tables[name]

    def stored(self, name: str) -> DataFrame:
        """Read a table's latest committed version, even if the job runs in another process."""
        return IncrementalTable(self.spark, f"{self.root}/{name}").read()
