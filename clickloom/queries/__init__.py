"""Predefined queries over a directory of event tables, each a function of `(spark, data_dir)`.

They bind the operators and jobs to specific tables, windows and steps, and also serve as usage
examples. Where a query can be expressed in SQL, `sql/<name>.sql` holds the DuckDB equivalent.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "reports",
    "storage",
    "discovery",
    "quality",
    "trends",
    "funnels",
    "segments",
    "retention",
    "kpis",
    "streams",
)

_SQL_DIR = files(__name__) / "sql"
_SHARED_VIEWS = "shared_views"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the `TOPICS` modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def sql_names() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    names = {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_VIEWS})


def expected_sql(name: str) -> str:
    """Return a DuckDB statement for the query's expected result, over views named after the tables."""
    shared_views, query = (
        _SQL_DIR.joinpath(f"{file}.sql").read_text("utf-8")
        for file in (_SHARED_VIEWS, name)
    )
    return f"{shared_views}\nSELECT * FROM (\n{query})"
