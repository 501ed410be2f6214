"""Data quality checks for events: parameter coverage, value completeness and item list sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    nullif,
    nvl,
    percentile,
    when,
)

from clickloom.conventions import ITEMS_PARAM, VALUE_PARAM
from clickloom.functions.aggregates import most_frequent, total
from clickloom.functions.params import NUMERIC_VALUE_TYPES, event_param, has_param
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.values import finite_or_null, is_missing, list_size
from clickloom.operators.rollups import event_counts
from clickloom.relational import explode_structs, named_struct

MIN_COVERAGE = 0.95
MIN_UPSTREAM_RATIO = 0.1

# (upstream, downstream) roles. Upstream volume should be well above 10% of downstream volume.
ROLE_PAIRS = (
    ("list view", "item select"),
    ("product view", "cart add"),
    ("cart add", "checkout begin"),
    ("checkout begin", "purchase"),
)


def has_expected_key(key: Column, keys: Column, has_items: Column) -> Column:
    """Check whether a row has the expected parameter key, regardless of its value."""
    has_key = nvl(array_contains(keys, key), lit(False))
    return when(key == ITEMS_PARAM, has_items).otherwise(has_key)


def evaluate_coverage(
    counts: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Add `coverage` (`carrying` / `events`) and flag a `defect` if it is below `min_coverage`."""
    coverage = safe_ratio("carrying", "events")
    return counts.withColumns({"coverage": coverage, "defect": coverage < min_coverage})


def param_coverage(
    param_counts: DataFrame,
    expected_params: DataFrame,
    by: Sequence[str] = (),
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Compute the coverage of each expected parameter for each observed event.

    Takes the output of `event_param_counts`. A parameter that is never sent has zero coverage; an
    event that is never sent is omitted.
    """
    has_key = has_expected_key(col("param_key"), col("param_keys"), col("has_items"))
    counts = (
        param_counts.join(expected_params, "event_name")
        .groupBy(*by, "event_name", "param_key")
        .agg(
            F.sum("events").alias("events"), total("events", has_key).alias("carrying")
        )
    )
    return evaluate_coverage(counts, min_coverage)


def health_score(coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of defect-free event-parameter pairs and the missing parameter count."""
    is_pair = col("param_key").isNotNull()
    pair_count = count_if(is_pair)
    healthy_count = count_if(is_pair & ~col("defect"))
    return coverage.groupBy(*by).agg(
        pair_count.alias("pairs"),
        healthy_count.alias("healthy_pairs"),
        safe_ratio(healthy_count, pair_count).alias("health_score"),
        total(col("events") - col("carrying"), is_pair).alias("missing_params"),
    )


def zero_param_events(param_counts: DataFrame) -> DataFrame:
    """Count each event's rows with no parameters, from the output of `event_param_counts`."""
    zero_param_count = total("events", list_size("param_keys") == 0)
    return param_counts.groupBy("event_name").agg(
        F.sum("events").alias("events"),
        zero_param_count.alias("zero_params"),
        safe_ratio(zero_param_count, F.sum("events")).alias("share"),
    )


def param_value_presence(events: DataFrame, expected_params: DataFrame) -> DataFrame:
    """Per expected parameter, count the rows with its key and those that also have a valid value.

    The `value` parameter may use any numeric type; all others require a non-empty string.
    """
    key = col("param_key")
    has_number = coalesce(
        *[event_param(key, dtype) for dtype in NUMERIC_VALUE_TYPES]
    ).isNotNull()
    has_value = when(key == VALUE_PARAM, has_number).otherwise(
        ~is_missing(event_param(key))
    )
    counts = (
        events.join(expected_params.filter(key != ITEMS_PARAM), "event_name")
        .groupBy("event_name", "param_key")
        .agg(
            count("*").alias("events"),
            count_if(has_param(key)).alias("with_key"),
            count_if(has_value).alias("with_value"),
        )
    )
    return counts.withColumns(
        {
            "gap": col("with_key") - col("with_value"),
            "key_share": safe_ratio("with_key", "events"),
            "value_share": safe_ratio("with_value", "events"),
        }
    )


def check_placeholders(events: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Profile a column per event, flagging a `placeholder` if its only non-null value repeats."""
    is_populated = col(column).isNotNull()
    value_counts = event_counts(events, ["event_name", column]).withColumnRenamed(
        "events", "rows"
    )
    counts = value_counts.groupBy("event_name").agg(
        F.sum("rows").alias("events"),
        total("rows", is_populated).alias("filled"),
        count(column).alias("distinct_values"),
        most_frequent(column, "rows").alias("top_value"),
        F.max(when(is_populated, col("rows")).otherwise(0)).alias("top_rows"),
    )
    return counts.withColumn(
        "placeholder", (col("distinct_values") == 1) & (col("filled") > 1)
    )


def value_coverage(events: DataFrame) -> DataFrame:
    """Compute the coverage and total of each amount source for events with a monetary value.

    The sources are the numeric fields of the `value` parameter, `value_usd`, and 'combined', which
    coalesces them in that order. `captured` is a source's share of the combined total.
    """
    sources = {dtype: event_param(VALUE_PARAM, dtype) for dtype in NUMERIC_VALUE_TYPES}
    sources["usd"] = col("value_usd")
    amounts = events.select(
        "event_name", *[finite_or_null(v).alias(name) for name, v in sources.items()]
    )
    amounts = amounts.withColumn("combined", coalesce(*sources))

    def summarize(source: str) -> Column:
        return named_struct(
            reading=lit(source),
            filled=count(source),
            coverage=safe_ratio(count(source), count("*")),
            total=total(source),
            captured=safe_ratio(total(source), total("combined")),
        )

    source_stats = when(
        count("combined") > 0, array(*map(summarize, [*sources, "combined"]))
    )
    per_event = amounts.groupBy("event_name").agg(source_stats.alias("readings"))
    return per_event.select("event_name", inline("readings"))


def check_role_volumes(
    inventory: DataFrame,
    roles: DataFrame,
    pairs: Sequence[tuple[str, str]] = ROLE_PAIRS,
    min_ratio: float = MIN_UPSTREAM_RATIO,
) -> DataFrame:
    """Check that each role pair's upstream-to-downstream volume ratio is at least `min_ratio`."""
    role = col("event_role")
    role_names = list(dict.fromkeys(name for pair in pairs for name in pair))
    volume_cols = {name: f"volume_{index}" for index, name in enumerate(role_names)}
    volumes = inventory.select("event_name", "events").join(roles, "event_name")
    volumes = volumes.agg(
        *[total("events", role == name).alias(volume_cols[name]) for name in role_names]
    )
    pair_volumes = volumes.select(
        explode_structs(
            named_struct(
                upstream_role=lit(upstream),
                downstream_role=lit(downstream),
                upstream_events=volume_cols[upstream],
                downstream_events=volume_cols[downstream],
            )
            for upstream, downstream in pairs
        )
    )
    ratio = safe_ratio("upstream_events", "downstream_events")
    verdict = when(ratio < min_ratio, "FAIL").when(ratio >= min_ratio, "PASS")
    return pair_volumes.withColumns(
        {"ratio": ratio, "verdict": verdict.otherwise("NOT_APPLICABLE")}
    )


def item_cardinality(events: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum length of each event's non-empty item lists."""
    length = nullif(list_size("item_categories"), lit(0))
    counts = event_counts(events.withColumn("length", length), ["event_name", "length"])
    with_items = total("events", isnotnull("length"))
    return counts.groupBy("event_name").agg(
        F.sum("events").alias("events"),
        with_items.alias("with_items"),
        safe_ratio(F.sum(col("length") * col("events")), with_items).alias(
            "mean_items"
        ),
        percentile("length", 0.5, col("events")).alias("median_items"),
        F.max("length").alias("max_items"),
    )
