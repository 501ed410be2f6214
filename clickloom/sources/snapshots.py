"""Snapshot storage for report runs, with a pointer to the latest published run.

    root/runs/<run id>/<section>/          section data as Parquet
    root/runs/<run id>/_sections/          one commit record per completed section
    root/runs/<run id>/_outcome/           written when the run is published
    root/_latest/                          pointer to the latest run

A section becomes visible once its commit record exists, and a run once it is published. Readers
never see partial writes, and a resumed run can determine which sections are still missing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StructType

from clickloom.sources.files import Folder, Journal, Record
from clickloom.sources.parquet import write_parquet

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Snapshot:
    """The stored sections of a single report run."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.run_id = folder.path.rpartition("/")[2]
        self._records = folder.child("_sections")

    @property
    def started_at(self) -> datetime:
        return datetime.fromisoformat(self.folder.read_record("_run")["started_at"])

    @property
    def arguments(self) -> Record:
        return self.folder.read_record("_run")["arguments"]

    @property
    def sections(self) -> list[str]:
        return self._records.record_names()

    @property
    def is_published(self) -> bool:
        return self._outcome().current is not None

    @property
    def failures(self) -> dict[str, str]:
        """Error messages for the published run's failed sections, keyed by section name."""
        return (self._outcome().current or {}).get("failures", {})

    def has(self, section: str) -> bool:
        return self._records.has(f"{section}.json")

    def write(self, section: str, df: DataFrame) -> None:
        """Write and commit a section. Do nothing if it is already committed."""
        if self.has(_validate_name(section)):
            return
        has_partial_write = self.folder.has(section)
        folder_name = f"{section}-{uuid.uuid4().hex}" if has_partial_write else section
        write_parquet(df, f"{self.folder.path}/{folder_name}")
        self._records.create_record(
            section, {"folder": folder_name, "schema": df.schema.jsonValue()}
        )

    def read(self, section: str) -> DataFrame:
        path, schema = self.locate(section)
        return self.folder.spark.read.schema(schema).parquet(path)

    def locate(self, section: str) -> tuple[str, StructType]:
        """Return the path and schema of a committed section."""
        record = self._records.read_record(section)
        if record is None:
            reason = self.failures.get(section, "it was not written")
            raise LookupError(f"Run {self.run_id} has no section {section}: {reason}")
        return f"{self.folder.path}/{record['folder']}", StructType.fromJson(
            record["schema"]
        )

    def finish(self, failures: Mapping[str, str]) -> None:
        outcome = {"failures": dict(failures)}
        journal = self._outcome()
        if journal.current != outcome:
            journal.advance(outcome)

    def _outcome(self) -> Journal:
        return Journal(self.folder.child("_outcome"))


class SnapshotStore:
    """Manages the snapshots of all runs under one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = Folder(spark, root)
        self._runs = self._root.child("runs")

    def open_run(
        self, run_id: str | None = None, arguments: Record | None = None
    ) -> Snapshot:
        """Create or resume the run with the given ID, which defaults to the current timestamp.

        Resuming requires the original arguments, so that all sections of a run are consistent.
        """
        now = datetime.now(UTC)
        arguments = json.loads(json.dumps(arguments or {}))
        snapshot = self.run(run_id or now.strftime("%Y%m%d_%H%M%S_%f"))
        existing_run = snapshot.folder.read_record("_run")
        if existing_run is None:
            record = {"started_at": now.isoformat(), "arguments": arguments}
            snapshot.folder.create_record("_run", record)
        elif existing_run["arguments"] != arguments:
            raise ValueError(
                f"Run {run_id} began with other arguments: {existing_run['arguments']}"
            )
        return snapshot

    def publish(
        self, snapshot: Snapshot, failures: Mapping[str, str] | None = None
    ) -> None:
        """Mark a run as complete, and make it the latest if it started after the current latest."""
        snapshot.finish(failures or {})
        pointer = Journal(self._root.child("_latest"))
        latest = pointer.current and self.run(pointer.current["run_id"])
        if not latest or latest.started_at < snapshot.started_at:
            pointer.advance({"run_id": snapshot.run_id})

    def run(self, run_id: str) -> Snapshot:
        return Snapshot(self._runs.child(_validate_name(run_id)))

    def latest(self) -> Snapshot:
        pointer = Journal(self._root.child("_latest")).current
        if pointer is None:
            raise LookupError(f"No run has been published under {self._root.path}")
        return self.run(pointer["run_id"])

    def published(self) -> list[Snapshot]:
        runs = [
            self.run(name)
            for name in self._runs.names()
            if _NAME_PATTERN.fullmatch(name)
        ]
        return [run for run in runs if run.is_published]

    def history(self, section: str) -> DataFrame:
        """Read a section from all published runs that have it in one scan, adding `run_id`."""
        locations = [
            run.locate(section) for run in self.published() if run.has(section)
        ]
        if not locations:
            raise LookupError(f"No run under {self._root.path} has published {section}")
        paths, schemas = zip(*locations)
        df = self._root.spark.read.schema(schemas[-1]).parquet(*paths)
        run_id = split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        return df.select(run_id.alias("run_id"), *df.columns)


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Runs and sections are named with letters, digits, _, . and -: {name!r}"
        )
    return name
