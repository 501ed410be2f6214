"""Helpers for building document keys and filtering rows by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from clickloom.relational import named_struct

# Each row is a few fixed-width numbers, so this caps the broadcast hash table at about 100 MB.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return the composite document key. The hash only disambiguates texts that share an id."""
    return named_struct(doc_id="doc_id", text_hash=xxhash64(text_or_empty()))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width keys if small. Larger sets are shuffled."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def filter_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document `key` is in `keys_df`."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document `key` is not in `keys_df`."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row per `kept` document, using the `key` and `n_rows` in `dedup_results`."""
    is_kept = col("kept")
    has_duplicates = col("n_rows") > 1
    unique_rows = exclude_documents(
        docs, dedup_results.filter(~is_kept | has_duplicates)
    )
    if dedup_results.filter(is_kept & has_duplicates).isEmpty():
        return unique_rows
    duplicate_rows = filter_documents(
        docs, dedup_results.filter(is_kept & has_duplicates)
    ).select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = duplicate_rows.groupBy("key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys_df.select("key"))
    return docs.join(join_keys, document_key() == join_keys["key"], how)
