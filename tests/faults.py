"""Fault injection: crash a job after it writes its data files but before it commits them."""

from __future__ import annotations

from itertools import count
from unittest.mock import patch

from clickloom.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_at_commit(commit_number: int):
    """Return a context manager that fails the given commit (1-based) and all later ones."""
    commit_counter = count(1)
    original_create_record = Folder.create_record

    def create_record_or_crash(folder, name, record):
        if next(commit_counter) >= commit_number:
            raise SimulatedCrash(f"stopped before {folder.path}/{name}")
        original_create_record(folder, name, record)

    return patch.object(Folder, "create_record", create_record_or_crash)
