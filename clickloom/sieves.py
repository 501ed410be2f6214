"""Bloom filters for pre-filtering rows against a set of keys without a shuffle.

A filter is a DataFrame with two numeric columns and at most `WORDS` rows, so it can be broadcast
regardless of the number of keys. It has no false negatives, but its false positive rate grows as
keys are added, so the candidate rows still need an exact join or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clickloom.functions.values import ColumnLike

# Gives a false positive rate of about 5% with five million keys.
WORDS = 2**19


def build_bloom_filter(rows: DataFrame, keys: Sequence[ColumnLike]) -> DataFrame:
    """Build a Bloom filter of the keys in `rows`."""
    return _bloom_filter_from_hashes(rows.select(_hash(keys).alias("hash")))


def build_duplicate_bloom_filter(
    rows: DataFrame, keys: Sequence[ColumnLike]
) -> DataFrame:
    """Build a Bloom filter of the duplicate keys in `rows`. Only key hashes are shuffled."""
    return _bloom_filter_from_hashes(
        rows.groupBy(_hash(keys).alias("hash")).count().filter("count > 1")
    )


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[ColumnLike]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches.

    The key types must match those used to build the filter. Matching is null-safe.
    """
    word_index, bitmask = _word_and_bitmask(col("_hash"))
    hashed_df = rows.withColumn("_hash", _hash(keys))
    joined_df = hashed_df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    is_candidate = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    temp_cols = ["_hash", *bloom_filter.columns]
    return joined_df.filter(is_candidate).drop(*temp_cols), joined_df.filter(
        ~is_candidate
    ).drop(*temp_cols)


def _bloom_filter_from_hashes(hashes_df: DataFrame) -> DataFrame:
    word_index, bitmask = _word_and_bitmask(col("hash"))
    return hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )


def _hash(keys: Sequence[ColumnLike]) -> Column:
    return xxhash64(*keys)


def _word_and_bitmask(key_hash: Column) -> tuple[Column, Column]:
    """Map a hash to a word index and a bitmask with up to three bits set."""

    def single_bit_mask(offset: int) -> Column:
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return pmod(key_hash, lit(WORDS)), single_bit_mask(40).bitwiseOR(
        single_bit_mask(46)
    ).bitwiseOR(single_bit_mask(52))
