"""Relational DataFrame helpers shared by the analyses.

None of these use a broadcast hint. Spark broadcasts a side only after checking its size, from file
sizes or runtime statistics, and otherwise shuffles both sides.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from clickloom.functions.ratios import safe_ratio
from clickloom.functions.values import ColumnLike, as_column


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    structs = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(structs))


def named_struct(**fields: ColumnLike) -> Column:
    """Build a struct column with the given field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that explodes each input row into one row per struct."""
    return inline(array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`.

    Unless one side is broadcast, both are shuffled immediately before the join. Adaptive query
    execution needs this plan shape to split a skewed key across several tasks.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def key_columns(rows: DataFrame, keys: Sequence[ColumnLike]) -> DataFrame:
    """Select the join keys, aliased as `null_safe_semi_join` and `null_safe_anti_join` expect."""
    return rows.select(
        *[as_column(key).alias(f"_key_{index}") for index, key in enumerate(keys)]
    )


def null_safe_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[ColumnLike]
) -> DataFrame:
    """Return rows with a null-safe key match in `keys_df`, the output of `key_columns`."""
    return rows.join(keys_df, _null_safe_conditions(keys, keys_df), "left_semi")


def null_safe_anti_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[ColumnLike]
) -> DataFrame:
    """Return rows with no null-safe key match in `keys_df`, the output of `key_columns`."""
    return rows.join(keys_df, _null_safe_conditions(keys, keys_df), "left_anti")


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, or over all rows if `by` is empty.

    Aggregates and joins back, because a window would sort each group, however large, in one task.
    """
    if by:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return null_safe_join(rows, rows.groupBy(*by).agg(*agg_exprs), by)
    global_aggs = rows.agg(named_struct(**aggregates)).scalar()
    return rows.withColumn("_totals", global_aggs).select(*rows.columns, "_totals.*")


def share_of_total(
    rows: DataFrame, count_col: str, by: Sequence[str] = (), output_col: str = "share"
) -> DataFrame:
    """Add each row's share of the sum of `count_col` within its group."""
    with_totals = with_group_aggregates(rows, by, _whole=F.sum(count_col))
    return with_totals.withColumn(output_col, safe_ratio(count_col, "_whole")).drop(
        "_whole"
    )


def volume_sort_order(count_col: str, label_col: str) -> list[Column]:
    """Return the standard ranking order: count descending, then label ascending, nulls last."""
    return [desc(count_col), asc_nulls_last(label_col)]


def top_k(
    rows: DataFrame, k: int, order_by: Sequence[ColumnLike], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based row number in `place`.

    Spark applies the limit within each task first, shuffling at most `k` rows per task and group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def _null_safe_conditions(
    keys: Sequence[ColumnLike], keys_df: DataFrame
) -> list[Column]:
    key_pairs = zip(keys, keys_df.columns, strict=True)
    return [
        as_column(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in key_pairs
    ]
