"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


class Folder:
    """A directory of subdirectories and small JSON records. Records are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subdirectory and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._at(name), True)

    @property
    def is_file(self) -> bool:
        """Whether the path is a file rather than a directory."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        if not self._fs.exists(self._hadoop_path(self.path)):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._at(pattern))
        )

    def record_names(self) -> list[str]:
        return [name.removesuffix(".json") for name in self.names("*.json")]

    def read_record(self, name: str) -> Record | None:
        if not self.has(f"{name}.json"):
            return None
        with closing(self._fs.open(self._at(f"{name}.json"))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_record(self, name: str, record: Record) -> None:
        """Write the record to a temp file and rename it, so readers never see a partial write."""
        temp_path = self._at(f"_{name}-{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(record, indent=1).encode())
        if self.has(f"{name}.json") or not self._fs.rename(
            temp_path, self._at(f"{name}.json")
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"Another writer has created {self.path}/{name}.json")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """A commit log of versioned records, where the latest version is the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        versions = folder.record_names()
        self._number = int(versions[-1]) if versions else 0
        self.current = folder.read_record(versions[-1]) if versions else None

    def advance(self, record: Record) -> None:
        """Commit `record` as the next version. Fails if another writer has committed first."""
        self._folder.create_record(f"{self._number + 1:010d}", record)
        self._number += 1
        self.current = record
