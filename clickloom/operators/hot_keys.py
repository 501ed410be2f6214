"""Salted joins for skewed keys, without relying on adaptive query execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clickloom.relational import null_safe_join, with_group_aggregates
from clickloom.runtime import materialize

# A key is hot if it has more than MIN_ROWS_PER_SALT rows and more than 1 / MAX_HOT_KEYS of all
# rows. At most MAX_HOT_KEYS keys can qualify, which bounds the broadcast size.
MIN_ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000


def salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner `null_safe_join`, salting each hot key in `df` according to its row count.

    Only the `lookup` rows for hot keys are replicated, once per salt value.
    """
    key_counts = with_group_aggregates(
        df.groupBy(*keys).agg(count("*").alias("_own")), _all=F.sum("_own")
    )
    rows_per_salt = greatest(col("_all") / MAX_HOT_KEYS, lit(MIN_ROWS_PER_SALT))
    num_salts = col("_lanes")
    hot_keys = key_counts.select(
        *keys, ceil(col("_own") / rows_per_salt).alias("_lanes")
    ).filter(num_salts > 1)
    hot_keys = broadcast(materialize(hot_keys))

    # Hashing the partition ID spreads duplicate rows across salts and is stable on task retry.
    row_salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    all_salts = explode_outer(sequence(lit(0), num_salts - 1))
    salted_df = (
        null_safe_join(df, hot_keys, keys).withColumn("_lane", row_salt).drop("_lanes")
    )
    replicated_lookup = (
        null_safe_join(lookup, hot_keys, keys)
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    return null_safe_join(salted_df, replicated_lookup, [*keys, "_lane"], "inner").drop(
        "_lane"
    )
