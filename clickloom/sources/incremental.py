"""Parquet tables with atomic appends and upserts.

Overwriting Parquet in place loses rows if a job fails midway. Instead, each change writes the
affected partitions to a new directory, then adds a commit record listing the active directories:

    root/_data/write=3f9a.../event_date=20260601/part-....parquet
    root/_commits/0000000002.json

Readers use the latest commit, so they never see a partial write. Nothing is deleted;
`unused_folders` lists what a retention policy may remove. Spark treats `_data` as hidden, so
reading the root as plain Parquet fails instead of including superseded rows. Concurrent writers
are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl
from pyspark.sql.types import StructType

from clickloom.functions.values import ColumnLike, null_if_empty
from clickloom.relational import (
    null_safe_semi_join,
    key_columns,
    null_safe_anti_join,
    literal_rows,
)
from clickloom.runtime import cached
from clickloom.sieves import build_bloom_filter, split_by_bloom_filter
from clickloom.sources.files import Folder, Journal, Record
from clickloom.sources.parquet import write_parquet

COMMITS_FOLDER = "_commits"
DATA_FOLDER = "_data"
MAX_FOLDERS = 64
MAX_FILES = 32

# Spark's directory name for a null partition value. Also used for unpartitioned tables.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Combine = Callable[[DataFrame], DataFrame]


class IncrementalTable:
    """The table at `root`, as of its latest commit. It is created on first write.

    Non-idempotent writes accept `progress`, metadata that is committed atomically with the rows.
    Jobs use it to track processed input and avoid ingesting it twice.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self._folder = Folder(spark, root)
        self._journal = Journal(self._folder.child(COMMITS_FOLDER))
        self.partition_by = self._state.get("partition_by", partition_by)

    @property
    def exists(self) -> bool:
        return self._journal.current is not None

    @property
    def progress(self) -> Record:
        return self._state.get("progress", {})

    @property
    def folders(self) -> dict[str, list[str]]:
        """Active data directories relative to the root, keyed by partition value as a string."""
        return self._state.get("folders", {})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or scan only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        spark = self._folder.spark
        root = self._folder.path
        schema = StructType.fromJson(self._state["schema"])
        selected = self.folders if partitions is None else set(partitions)
        paths = [
            f"{root}/{path}"
            for value in selected
            for path in self.folders.get(value, ())
        ]
        if not paths:
            return literal_rows(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).select(*schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in `rows`."""
        return {
            value for (value,) in rows.select(self._partition()).distinct().collect()
        }

    def append(self, rows: DataFrame, progress: Record | None = None) -> None:
        """Append `rows`, then compact any partition with more than `MAX_FOLDERS` directories."""
        self._commit(rows, replacing=(), progress=progress)
        self.compact(MAX_FOLDERS)

    def replace(self, rows: DataFrame, progress: Record | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(rows, replacing=self.folders, progress=progress)

    def insert_new(self, rows: DataFrame, keys: Sequence[ColumnLike]) -> None:
        """Append rows whose key is not yet in the target partitions. Retries are idempotent."""
        if not self.exists:
            self.append(rows)
            return
        with cached(rows):
            existing_df = self.read(self.partitions_of(rows))
            self.append(null_safe_anti_join(rows, key_columns(existing_df, keys), keys))

    def fold(
        self, rows: DataFrame, merge_fn: Combine, progress: Record | None = None
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` of their existing and new rows."""
        if not self.exists:
            self.append(rows, progress)
            return
        with cached(rows):
            affected_partitions = self.partitions_of(rows)
            self._commit(
                merge_fn(self.read(affected_partitions).unionByName(rows)),
                affected_partitions,
                progress,
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[ColumnLike],
        merge_fn: Combine | None = None,
        within: Iterable[str] | None = None,
    ) -> None:
        """Upsert `rows`, one per key, replacing all existing rows with that key in any partition.

        If given, `merge_fn` first reduces the existing and new rows for those keys to one row per
        key. Locating matches scans only key columns; pass `within` to limit the scan if no other
        partitions can contain the keys. Only changed partitions are rewritten, and only their rows
        that pass a Bloom filter of the keys are joined.
        """
        if not self.exists:
            self.append(rows)
            return
        with (
            cached(rows),
            cached(key_columns(rows, keys)) as keys_df,
            cached(build_bloom_filter(keys_df, keys_df.columns)) as bloom_filter,
        ):
            # count() populates the cache, so its actual size decides whether to broadcast the keys.
            if keys_df.count() == 0:
                return

            def read_matches(partitions: Iterable[str] | None) -> DataFrame:
                candidates_df, _ = split_by_bloom_filter(
                    self.read(partitions), bloom_filter, keys
                )
                return null_safe_semi_join(candidates_df, keys_df, keys)

            with cached(
                read_matches(self.partitions_of(read_matches(within)))
            ) as matched_df:
                merged_df = (
                    rows if merge_fn is None else merge_fn(matched_df.unionByName(rows))
                )
                if changed_partitions := self.partitions_of(
                    _symmetric_difference(matched_df, merged_df)
                ):
                    existing_df = self.read(changed_partitions)
                    candidates_df, unmatched_df = split_by_bloom_filter(
                        existing_df, bloom_filter, keys
                    )
                    false_positives_df = null_safe_anti_join(
                        candidates_df, keys_df, keys
                    )
                    updated_df = false_positives_df.unionByName(
                        self._within(merged_df, changed_partitions)
                    )
                    if self._is_tidy(existing_df, len(changed_partitions)):
                        self._commit(
                            updated_df, changed_partitions, grouped=unmatched_df
                        )
                    else:
                        self._commit(
                            updated_df.unionByName(unmatched_df), changed_partitions
                        )

    def follow(
        self,
        sources: Sequence[IncrementalTable],
        aggregate_fn: Callable[..., DataFrame],
    ) -> None:
        """Refresh this table as a per-partition aggregate of identically partitioned sources.

        Only source partitions that have changed since the last call are read and re-aggregated.
        """
        source_folders = [source.folders for source in sources]
        changed_partitions = {
            value
            for current, previous in zip(
                source_folders,
                self.progress.get("followed", [{}] * len(source_folders)),
            )
            for value in {*current, *previous}
            if current.get(value) != previous.get(value)
        }
        if changed_partitions or not self.exists:
            rows = aggregate_fn(
                *[source.read(changed_partitions) for source in sources]
            )
            if self.exists:
                is_unchanged = ~sources[0]._partition().isin(sorted(changed_partitions))
                rows = rows.unionByName(self.read().filter(is_unchanged))
            self.replace(rows, {"followed": source_folders})

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions that appends have spread over more than `max_folders` directories."""
        fragmented = {
            value for value, paths in self.folders.items() if len(paths) > max_folders
        }
        if fragmented:
            self._commit(self.read(fragmented), replacing=fragmented)

    def unused_folders(self) -> list[str]:
        """Return the paths of directories that were superseded or orphaned by incomplete writes."""
        active_paths = {path for paths in self.folders.values() for path in paths}
        write_dirs = [
            f"{DATA_FOLDER}/{name}" for name in self._folder.child(DATA_FOLDER).names()
        ]
        all_paths = [
            path
            for write_dir in write_dirs
            for path in self._written(write_dir).values() or [write_dir]
        ]
        return [
            f"{self._folder.path}/{path}"
            for path in all_paths
            if path not in active_paths
        ]

    @property
    def _state(self) -> Record:
        return self._journal.current or {}

    def _partition(self) -> Column:
        """Return each row's partition value as the string key used in `folders`."""
        if self.partition_by is None:
            return lit(_NULL_PARTITION)
        return nvl(
            null_if_empty(self.partition_by).cast("string"), lit(_NULL_PARTITION)
        )

    def _within(self, rows: DataFrame, partitions: set[str]) -> DataFrame:
        return rows.filter(self._partition().isin(sorted(partitions)))

    def _is_tidy(self, existing_df: DataFrame, num_partitions: int) -> bool:
        """Return whether the partitions have few enough files to be copied without a shuffle.

        Each upsert that skips the shuffle may add a file.
        """
        is_partitioned = self.partition_by is not None
        return (
            is_partitioned
            and len(existing_df.inputFiles()) <= MAX_FILES * num_partitions
        )

    def _written(self, write_dir: str) -> dict[str, str]:
        if self.partition_by is None:
            return {_NULL_PARTITION: write_dir}
        prefix = f"{self.partition_by}="
        names = self._folder.child(write_dir).names(f"{prefix}*")
        return {
            unquote(name.removeprefix(prefix)): f"{write_dir}/{name}" for name in names
        }

    def _commit(
        self,
        rows: DataFrame,
        replacing: Collection[str],
        progress: Record | None = None,
        grouped: DataFrame | None = None,
    ) -> None:
        schema = self._state.get("schema", rows.schema.jsonValue())
        _require_same_columns(StructType.fromJson(schema), rows.schema)
        write_dir = f"{DATA_FOLDER}/write={uuid.uuid4()}"
        if self.partition_by is None:
            rows = rows.hint("rebalance")
        write_parquet(
            rows, f"{self._folder.path}/{write_dir}", self.partition_by, grouped
        )

        folders = {
            value: paths
            for value, paths in self.folders.items()
            if value not in replacing
        }
        for value, path in self._written(write_dir).items():
            folders[value] = [*folders.get(value, ()), path]
        self._journal.advance(
            {
                "schema": schema,
                "partition_by": self.partition_by,
                "folders": folders,
                "progress": {**self.progress, **(progress or {})},
            }
        )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    net_counts_df = signed_df.groupBy(*old_df.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return net_counts_df.filter(col("_balance") != 0).drop("_balance")


def _require_same_columns(expected: StructType, actual: StructType) -> None:
    def get_column_types(schema: StructType) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in schema}

    if get_column_types(expected) != get_column_types(actual):
        raise ValueError(
            f"The table holds {expected.simpleString()}, not {actual.simpleString()}"
        )
