"""Skew-resistant, order-dependent operations within groups of any size.

A window partitioned by session or user sorts each group in one task, and a bot session can hold a
third of a table. Groups are therefore split into time range buckets. Rows are only sorted within a
bucket, and state from earlier buckets is carried forward as one summary row per bucket.

Bucket boundaries are timestamp quantiles, so buckets stay small even if timestamps are skewed. Only
rows with the same timestamp cannot be split, so `RangeBuckets.grouped` deduplicates them first.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, last, lit, nvl, when

from clickloom.functions.values import ColumnLike
from clickloom.relational import named_struct

BUCKET_COLUMN = "_slice"
BUCKETS_PER_PARTITION = 4
# More buckets would make the tree-aggregated quantile summaries too large.
MAX_BUCKETS = 2_000


@dataclass(frozen=True)
class RangeBuckets:
    """Contiguous ranges of a numeric `column`. Each bound is the inclusive start of a bucket.

    `has_pile` indicates skew: a single hot value may have more rows than a bucket should hold.
    """

    column: str
    bounds: Sequence[float]
    has_pile: bool = True

    @classmethod
    def of(cls, df: DataFrame, column: str = "event_micros") -> RangeBuckets:
        """Compute buckets with roughly equal row counts, several per shuffle partition.

        This scans only `column`. The boundaries affect load balancing but never the results.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS)
        # Nulls can cause skew too, so include them as a sentinel below all other values.
        values = df.select(nvl(column, lit(-sys.float_info.max)).alias(column))
        probabilities = [i / num_buckets for i in range(1, num_buckets)]
        quantiles = values.approxQuantile(
            column, probabilities, relativeError=0.25 / num_buckets
        )
        bounds = sorted(set(quantiles))
        return cls(column, bounds, has_pile=len(bounds) < len(quantiles))

    @classmethod
    def of_timed(cls, events: DataFrame) -> RangeBuckets:
        """Compute buckets ignoring null timestamps, for operations that exclude those events."""
        return cls.of(events.dropna(subset="event_micros"))

    def grouped(
        self, df: DataFrame, keys: Sequence[str], *extra_cols: str
    ) -> GroupedData:
        """Group by the keys, the bucketed column and `extra_cols`, for deduplication.

        Hot values must be aggregated before repartitioning, which costs an extra shuffle. If there
        are none, rows are shuffled directly to the task that will also sort their bucket.
        """
        bucketed = self.assign(df)
        if not self.has_pile:
            bucketed = bucketed.repartition(*keys, BUCKET_COLUMN)
        return bucketed.groupBy(*keys, BUCKET_COLUMN, self.column, *extra_cols)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket index. Null values go to bucket -1, which sorts first."""
        if BUCKET_COLUMN in df.columns:
            return df
        splits = [-math.inf, *(self.bounds or [0]), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=self.column, outputCol=BUCKET_COLUMN
        ).transform(df)
        return bucketed.withColumn(
            BUCKET_COLUMN, coalesce(col(BUCKET_COLUMN).cast("int"), lit(-1))
        )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    buckets: RangeBuckets,
    tiebreakers: Sequence[ColumnLike] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    `sums` maps output names to expressions to sum, and `latest` to expressions whose last non-null
    value is returned. Rows are ordered by the bucketed column and `tiebreakers`, which together
    must be unique within a group. The bucketed column and the keys must be non-null.
    """
    sums, latest, order_cols = sums or {}, latest or {}, [buckets.column, *tiebreakers]
    bucketed = buckets.assign(df).repartition(*keys, BUCKET_COLUMN)
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(*order_cols)
    )
    in_bucket_aggs = named_struct(
        **{name: F.sum(value).over(preceding_rows) for name, value in sums.items()},
        **{
            name: last(value, True).over(preceding_rows)
            for name, value in latest.items()
        },
    )

    sort_fields = {f"rank_{index}": column for index, column in enumerate(order_cols)}
    summaries = bucketed.groupBy(*keys, BUCKET_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            F.max(
                when(value.isNotNull(), named_struct(**sort_fields, value=value))
            ).alias(name)
            for name, value in latest.items()
        ],
    )
    preceding_buckets = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    )
    prefix_aggs = named_struct(
        **{name: F.sum(name).over(preceding_buckets) for name in sums},
        **{name: F.max(name).over(preceding_buckets)["value"] for name in latest},
    )

    prefixes = summaries.select(*keys, BUCKET_COLUMN, prefix_aggs.alias("_far"))
    joined = bucketed.withColumn("_near", in_bucket_aggs).join(
        prefixes, [*keys, BUCKET_COLUMN]
    )
    in_bucket = col("_near")
    prefix = col("_far")
    zero = lit(0)
    return joined.select(
        *df.drop(BUCKET_COLUMN).columns,
        *[
            (nvl(in_bucket[name], zero) + nvl(prefix[name], zero)).alias(name)
            for name in sums
        ],
        *[nvl(in_bucket[name], prefix[name]).alias(name) for name in latest],
    )


def match_ordered_steps(
    step_events: DataFrame, keys: Sequence[str], buckets: RangeBuckets, step_count: int
) -> DataFrame:
    """Find when each group reached each step of an ordered sequence.

    `step_events` has the keys, a zero-based `step`, a non-null `event_micros` and a `detail`. A
    group reaches step 0 at its earliest event for that step, and each later step at the earliest
    matching event at or after it reached the previous one. The result has one row per group with,
    for every step n, `has_n` (whether it occurs at all), `at_n` (when it was reached, if ever) and
    `detail_n` (the minimum detail among the step's events at that time).
    """
    steps = range(step_count)
    is_step = [col("step") == step for step in steps]
    micros = col("event_micros")
    deduplicated = buckets.grouped(step_events, keys, "step").agg(
        F.min("detail").alias("detail")
    )

    def with_step_times(
        df: DataFrame, window: WindowSpec, entry_steps: Sequence[int]
    ) -> DataFrame:
        """Add `at_<entry>_<step>`: when a group reaches `step` if matching starts at `entry`."""
        for offset in steps:
            step_times = {}
            for entry in entry_steps[: step_count - offset]:
                step = entry + offset
                is_eligible = is_step[step]
                if offset:
                    is_eligible = is_eligible & (
                        micros >= col(f"at_{entry}_{step - 1}")
                    )
                step_times[f"at_{entry}_{step}"] = F.min(
                    when(is_eligible, micros)
                ).over(window)
            df = df.withColumns(step_times)
        return df

    # A group's next expected step is unknown at the start of a bucket, so keep the matching events
    # for every possible entry step. Their number is bounded regardless of the bucket's size.
    bucket_matches = with_step_times(
        deduplicated, Window.partitionBy(*keys, BUCKET_COLUMN), steps
    )
    match_conditions = [
        when(
            is_step[step],
            micros.isin(*[col(f"at_{e}_{step}") for e in steps[: step + 1]]),
        )
        for step in steps
    ]
    candidates = bucket_matches.filter(coalesce(*match_conditions)).select(
        *deduplicated.columns
    )

    agg_exprs = []
    for step in steps:
        reached_at = col(f"at_0_{step}")
        detail = when(is_step[step] & (micros == reached_at), col("detail"))
        agg_exprs += [
            bool_or(is_step[step]).alias(f"has_{step}"),
            F.min(reached_at).alias(f"at_{step}"),
            F.min(detail).alias(f"detail_{step}"),
        ]
    return (
        with_step_times(candidates, Window.partitionBy(*keys), [0])
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
