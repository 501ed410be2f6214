"""Build and write each report section once, isolating failures between sections."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from clickloom.runtime import run_concurrently
from clickloom.sources.snapshots import Snapshot

Builders = Mapping[str, Callable[[], DataFrame | None]]
Result = TypeVar("Result")

log = logging.getLogger(__name__)


class LazyResult(Generic[Result]):
    """Thread-safe lazy value that calls a function once and caches its result or exception."""

    def __init__(self, compute: Callable[[], Result]):
        self._compute = compute
        self._lock = threading.Lock()
        self._outcome: list[Result | Exception] = []

    def __call__(self) -> Result:
        with self._lock:
            if not self._outcome:
                try:
                    self._outcome.append(self._compute())
                except Exception as error:
                    self._outcome.append(error)
        if isinstance(self._outcome[0], Exception):
            raise self._outcome[0]
        return self._outcome[0]


class Sections:
    """Named tables that are written to a snapshot on first access and read from it afterwards.

    A builder may depend on other sections, and returns None if its section does not apply.
    Sections already in the snapshot are not rebuilt, which makes runs resumable.
    """

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        self.failures: dict[str, str] = {}
        self._tables: dict[str, LazyResult[DataFrame]] = {}

    def define(self, builders: Builders) -> None:
        for name, build in builders.items():
            self._tables[name] = LazyResult(partial(self._stored, name, build))

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]()

    def all_of(self, *names: str) -> list[DataFrame]:
        """Return the named tables, concurrently building any that are not yet stored."""
        return run_concurrently(self.snapshot.folder.spark, self.__getitem__, names)

    def write(self, names: Iterable[str]) -> None:
        """Write the named sections concurrently, recording any errors in `failures`."""

        def write_section(name: str) -> None:
            with self.recording_failure(name):
                self[name]

        run_concurrently(self.snapshot.folder.spark, write_section, names)

    @contextmanager
    def recording_failure(self, name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.exception("Section %s of run %s failed", name, self.snapshot.run_id)
            self.failures[name] = f"{type(error).__name__}: {error}"

    def _stored(
        self, name: str, build: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        if not self.snapshot.has(name):
            if (df := build()) is None:
                return None
            self.snapshot.write(name, df)
        return self.snapshot.read(name)
