"""Data quality checks for missing keys, duplicates, session integrity and identity coverage."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    nvl,
    octet_length,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from clickloom.conventions import PURCHASE, SAAS, SESSION_START
from clickloom.functions.aggregates import count_distinct_where, earliest_value, total
from clickloom.functions.params import param_keys
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.times import MINUTE, utc_day
from clickloom.functions.traffic import is_attribution_artifact
from clickloom.functions.values import (
    finite_or_null,
    null_if_empty,
    is_event,
    is_missing,
    list_size,
)
from clickloom.operators.ordering import BUCKET_COLUMN, RangeBuckets
from clickloom.operators.rollups import count_rows, event_counts
from clickloom.relational import explode_structs, named_struct
from clickloom.sieves import build_duplicate_bloom_filter, split_by_bloom_filter
from clickloom.sources.layouts import (
    EVENT_KEY,
    SESSION_KEY,
    Layout,
    canonical_columns,
    session_rows,
)
from clickloom.sources.schemas import FIELD_DESCRIPTION, describe_field, field_type

# Fields required by the analyses, per layout.
REQUIRED_FIELDS = {
    Layout.EXPORT: (
        "event_name",
        "event_timestamp",
        "event_params",
        "items",
        "user_id",
        "user_pseudo_id",
        "session_id",
        "page_location",
        "traffic_source.source",
        "device.category",
        "geo.country",
        "platform",
    ),
    Layout.FLAT: ("event_type", "user_id", "session_id", "sequence_number", "uri"),
}
EXPECTED_FIELDS = tuple(
    dict.fromkeys(REQUIRED_FIELDS[Layout.EXPORT] + REQUIRED_FIELDS[Layout.FLAT])
)


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive upper limits for the data quality checks."""

    defective_row_share: float = 0.01
    single_event_share: float = 0.10
    long_session_share: float = 0.05
    session_events: int = 100
    idle_micros: int = 30 * MINUTE


DEFAULT_THRESHOLDS = QualityThresholds()


def column_completeness(
    table: DataFrame, fields: Sequence[str] = EXPECTED_FIELDS, weight: str | None = None
) -> DataFrame:
    """Profile each expected field of a source table: presence, type, position, null and empty counts.

    If `weight` is given, row counts are weighted by that column.
    """

    def count_where(condition: Column) -> Column:
        return total(weight, condition) if weight else count_if(condition)

    def profile_field(path: str) -> Column:
        null_count = empty_count = lit(None).cast("bigint")
        if (data_type := field_type(table.schema, path)) is not None:
            length = _value_length(path, data_type)
            null_count = count_where(length.isNull())
            empty_count = count_where(length == 0)
        metadata = zip(FIELD_DESCRIPTION, describe_field(table.schema, path))
        return named_struct(
            **{
                field.name: lit(value).cast(field.dataType) for field, value in metadata
            },
            events=count_where(lit(True)),
            null_rows=null_count,
            empty_rows=empty_count,
        )

    return table.agg(array(*map(profile_field, fields)).alias("fields")).select(
        inline("fields")
    )


def missing_key_counts() -> list[Column]:
    """Return aggregates counting all rows and those missing an event id, session id or user key."""
    return [
        count("*").alias("total_events"),
        count_if(isnull("event_id")).alias("null_id"),
        count_if(is_missing("session_id")).alias("null_session"),
        count_if(isnull("user_key")).alias("null_user"),
    ]


def with_duplicate_rate(counts: DataFrame) -> DataFrame:
    """Add `dup_id_rate`, the share of rows that repeat an id. Null ids count as duplicates."""
    duplicate_count = col("total_events") - col("distinct_ids")
    return counts.withColumn("dup_id_rate", safe_ratio(duplicate_count, "total_events"))


def quality_gate(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute missing key counts and the duplicate id rate, overall or per group."""
    distinct_ids = count_distinct_where("event_id").alias("distinct_ids")
    return with_duplicate_rate(
        events.groupBy(*by).agg(*missing_key_counts(), distinct_ids)
    )


def run_quality_checks(
    events: DataFrame,
    deliveries: DataFrame,
    property_type: str,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Return a 'PASS' or 'FAIL' verdict and the supporting counts for each check of an export.

    `deliveries` is the output of `delivery_counts`. Compacted events have no parameters, so their
    `event_param_counts` must be passed as `tallies`. Missing login ids yield a 'NOTE' rather than a
    'FAIL' unless the site is a subscription product.
    """
    conditions = {"events": None, "login_id": is_missing("login_id")}
    if tallies is None:
        conditions["zero_params"] = list_size(param_keys()) == 0
    session_counts = events.groupBy(*SESSION_KEY).agg(
        *[
            count_rows(events, condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    no_cookie = isnull("cookie_id")
    no_session_id = is_missing("session_id")
    session_size = when(~no_cookie & ~no_session_id, col("events"))
    duplicate_count = deliveries.agg(total("events") - total("distinct_events"))
    counts = session_counts.agg(
        *[total(name).alias(name) for name in conditions],
        total("events", no_cookie).alias("null_cookie"),
        total("events", no_session_id).alias("null_session"),
        count(session_size).alias("sessions"),
        count_if(session_size == 1).alias("single_event_sessions"),
        count_if(session_size > thresholds.session_events).alias("long_sessions"),
    ).withColumn("duplicates", duplicate_count.scalar())
    if tallies is not None:
        zero_params_count = tallies.agg(total("events", list_size("param_keys") == 0))
        counts = counts.withColumn("zero_params", zero_params_count.scalar())

    def build_check(name: str, denominator: str, threshold: float) -> Column:
        severity = "NOTE" if name == "login_id" and property_type != SAAS else "FAIL"
        verdict = when(safe_ratio(name, denominator) > threshold, severity).otherwise(
            "PASS"
        )
        return named_struct(
            check_name=lit(name), failing=name, total=denominator, verdict=verdict
        )

    row_checks = (
        "duplicates",
        "null_cookie",
        "null_session",
        "zero_params",
        "login_id",
    )
    checks = [
        *[
            build_check(name, "events", thresholds.defective_row_share)
            for name in row_checks
        ],
        build_check("single_event_sessions", "sessions", thresholds.single_event_share),
        build_check("long_sessions", "sessions", thresholds.long_session_share),
    ]
    return counts.select(explode_structs(checks))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return the duplicated event keys, with the first and last shard date of each."""
    key_counts = events.groupBy(*EVENT_KEY).agg(
        count("*").alias("copies"),
        (count("*") - 1).alias("surplus"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return key_counts.filter(col("copies") > 1)


def duplicates_by_event(deliveries: DataFrame) -> DataFrame:
    """Count duplicated events and redundant rows per event name, from `delivery_counts`."""
    counts = deliveries.groupBy("event_name").agg(
        F.sum("events").alias("events"),
        F.sum("repeated_events").alias("repeated_events"),
        F.sum(col("events") - col("distinct_events")).alias("surplus"),
        F.sum("across_shards").alias("across_shards"),
    )
    return counts.withColumn("surplus_share", safe_ratio("surplus", "events"))


def delivery_lag(events: DataFrame) -> DataFrame:
    """Count rows by days from event time to shard date, with the cumulative share that has arrived.

    Shows how long to wait for late-arriving data. Lags of years indicate incorrect clocks.
    """
    lag = datediff("event_date", utc_day("event_micros"))
    counts = event_counts(
        events.withColumn("lag_days", lag).filter(lag.isNotNull()), ["lag_days"]
    )
    running_total = F.sum("events").over(Window.orderBy("lag_days"))
    return counts.withColumn(
        "arrived_share", running_total / F.sum("events").over(Window.partitionBy())
    )


def event_key(schema: StructType) -> list[Column]:
    """Return the event key expressions for a source table with this schema."""
    return [canonical_columns(schema)[name] for name in EVENT_KEY]


def deduplicate(table: DataFrame) -> DataFrame:
    """Deduplicate a source table by event key, keeping one unchanged row from the earliest shard.

    Only candidate duplicates are shuffled, at the cost of scanning the table three times.
    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    key = event_key(table.schema)
    candidates, unique_rows = split_by_bloom_filter(
        table, build_duplicate_bloom_filter(table, key), key
    )
    earliest_row = min_by(
        struct("*"), struct(canonical_columns(table.schema)["event_date"])
    )
    return unique_rows.union(
        candidates.groupBy(*key).agg(earliest_row.alias("row")).select("row.*")
    )


def orphan_events(events: DataFrame, roles: DataFrame) -> DataFrame:
    """Count rows per event name that have no session, and those whose session has no 'visit' event."""
    keyed = events.withColumns(
        {k: when(col("in_session"), col(k)) for k in SESSION_KEY}
    )
    if "events" in events.columns:
        # Compacted events already have few rows per session. Salt sessionless rows to avoid skew.
        counts = keyed.withColumn(
            "spread", when(~col("in_session"), F.hash(*events.columns))
        )
        session_window = Window.partitionBy(*SESSION_KEY, "spread")
    else:
        # Sessionless rows share a null key, so they aggregate to one row per event name.
        counts = event_counts(keyed, [*SESSION_KEY, "event_name"])
        session_window = Window.partitionBy(*SESSION_KEY)
    counts = counts.join(roles, "event_name", "left")
    is_visit = col("event_role").eqNullSafe("visit")
    flagged = counts.withColumn("started", bool_or(is_visit).over(session_window))
    no_session = isnull("session_id")
    orphans = flagged.groupBy("event_name").agg(
        F.sum("events").alias("events"),
        total("events", no_session).alias("no_session"),
        total("events", ~no_session & ~col("started")).alias("no_start"),
    )
    share = safe_ratio(col("no_session") + col("no_start"), "events")
    return orphans.withColumn("orphan_share", share)


def session_integrity(
    sessions: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row checking the shares of single-event and long sessions against the thresholds."""
    session_size = col("events")
    single_share = safe_ratio(count_if(session_size == 1), count("*"))
    long_share = safe_ratio(
        count_if(session_size > thresholds.session_events), count("*")
    )
    passed = (single_share <= thresholds.single_event_share) & (
        long_share <= thresholds.long_session_share
    )
    return sessions.agg(
        count("*").alias("sessions"),
        single_share.alias("single_event_share"),
        long_share.alias("long_share"),
        F.max(session_size).alias("max_events"),
        passed.alias("passed"),
    )


def session_anomalies(
    events: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find sessions with a missing or repeated start, a single row, too many rows or a long idle gap."""
    grouped = RangeBuckets.of(events).grouped(
        session_rows(events), SESSION_KEY, "event_date"
    )
    timestamp_counts = grouped.agg(
        count_rows(events).alias("events"),
        count_rows(events, is_event(SESSION_START)).alias("starts"),
    )
    sums = [F.sum("events").alias("events"), F.sum("starts").alias("starts")]

    # The longest gap is either within a time bucket or between two consecutive buckets.
    previous_micros = F.lag("event_micros").over(
        Window.partitionBy(*SESSION_KEY, BUCKET_COLUMN).orderBy("event_micros")
    )
    bucket_stats = (
        timestamp_counts.withColumn(
            "gap", try_subtract("event_micros", previous_micros)
        )
        .groupBy(*SESSION_KEY, BUCKET_COLUMN)
        .agg(
            *sums,
            F.min("event_micros").alias("first"),
            F.max("event_micros").alias("last"),
            F.max("gap").alias("gap"),
            sort_array(collect_set("event_date")).alias("shards"),
        )
    )
    previous_end = F.lag("last").over(
        Window.partitionBy(*SESSION_KEY).orderBy(BUCKET_COLUMN)
    )
    bucket_gaps = bucket_stats.withColumn(
        "gap", greatest("gap", try_subtract("first", previous_end))
    )
    shards = array_distinct(flatten(collect_set("shards")))
    sessions = bucket_gaps.groupBy(*SESSION_KEY).agg(
        *sums,
        nvl(F.max("gap"), lit(0)).alias("max_gap_micros"),
        size(shards).cast("bigint").alias("shards"),
    )
    return sessions.filter(
        (col("starts") != 1)
        | ~col("events").between(2, thresholds.session_events)
        | (col("max_gap_micros") > thresholds.idle_micros)
    )


def identity_coverage(
    events: DataFrame, goal: str | None, property_type: str
) -> DataFrame:
    """Classify login id coverage as 'usable' for user-level analysis, 'empty' or 'buyers_only'.

    Unusable ids yield a 'FAIL' for a subscription product and a 'NOTE' otherwise.
    """
    logins = events.groupBy(null_if_empty("login_id").alias("login")).agg(
        count_rows(events).alias("events"), bool_or(is_event(goal)).alias("bought")
    )
    has_login = col("login").isNotNull()
    counts = logins.agg(
        total("events").alias("events"),
        safe_ratio(total("events", has_login), total("events")).alias("fill_rate"),
        count("login").alias("login_ids"),
        count_if(has_login & col("bought")).alias("buyer_ids"),
    )
    is_usable = col("buyer_ids") < col("login_ids")
    unusable_reason = when(col("login_ids") == 0, "empty").otherwise("buyers_only")
    pattern = when(is_usable, "usable").otherwise(unusable_reason)
    verdict = when(is_usable, "PASS").otherwise(
        "FAIL" if property_type == SAAS else "NOTE"
    )
    return counts.withColumns({"pattern": pattern, "verdict": verdict})


def trusted_funnel(
    events: DataFrame,
    steps: Mapping[str, str],
    own_domains: Collection[str] = (),
    goal: str = PURCHASE,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute funnel counts and revenue after each cleaning phase, in one pass over the sessions.

    Phases are cumulative: 'raw' includes all session rows, 'deduplicated' keeps one row per event,
    'plausible' drops sessions with too many events, and 'attributed' drops those whose source is an
    attribution artifact. `steps` maps each output column to the event whose sessions it counts.
    """
    revenue = when(is_event(goal), finite_or_null("value_usd"))
    grouped = RangeBuckets.of(events).grouped(
        session_rows(events), SESSION_KEY, "event_name"
    )
    deduplicated = grouped.agg(
        count("*").alias("raw_events"),
        F.sum(revenue).alias("raw_revenue"),
        F.max(revenue).alias("revenue"),
        F.min("source").alias("source"),
    )
    sessions = deduplicated.groupBy(*SESSION_KEY).agg(
        count("*").alias("events"),
        *[F.sum(name).alias(name) for name in ("raw_events", "raw_revenue", "revenue")],
        earliest_value("source").alias("source"),
        *[bool_or(is_event(step)).alias(column) for column, step in steps.items()],
    )

    def aggregate_phase(name: str, condition: Column, prefix: str = "") -> Column:
        return named_struct(
            phase=lit(name),
            events=total(f"{prefix}events", condition),
            sessions=count_if(condition),
            **{column: count_if(condition & col(column)) for column in steps},
            revenue_usd=total(f"{prefix}revenue", condition),
        )

    is_plausible = col("events") <= thresholds.session_events
    phases = array(
        aggregate_phase("raw", lit(True), prefix="raw_"),
        aggregate_phase("deduplicated", lit(True)),
        aggregate_phase("plausible", is_plausible),
        aggregate_phase(
            "attributed", is_plausible & ~is_attribution_artifact("source", own_domains)
        ),
    )
    return sessions.agg(phases.alias("phases")).select(inline("phases"))


def _value_length(path: str, data_type: DataType) -> Column:
    """Return null for a null value, 0 for an empty string or array, and a positive number otherwise."""
    value = col(path)
    if isinstance(data_type, StringType):
        return octet_length(value)
    if not isinstance(data_type, ArrayType):
        return when(value.isNotNull(), 1)
    # One field is enough to get the size of an array of structs, so the others can be pruned.
    is_struct_array = isinstance(data_type.elementType, StructType)
    return array_size(
        value[data_type.elementType.names[0]] if is_struct_array else value
    )
