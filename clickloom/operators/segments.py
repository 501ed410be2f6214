"""Funnel and revenue metrics per segment, and comparisons between segments.

Most functions take *totals*: one row per `dimension` and `segment` with its `sessions` count and
the number of sessions containing each step; see `segment_totals`. Null is treated as a segment.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log,
    min_by,
    nvl,
    sqrt,
    struct,
    when,
)

from clickloom.conventions import PLACEHOLDER_TRANSACTION_IDS, FIRST_VISIT, PURCHASE
from clickloom.functions.aggregates import earliest_value, total
from clickloom.functions.params import event_amount
from clickloom.functions.ratios import ExactRatio, safe_ratio
from clickloom.functions.traffic import is_attribution_artifact, classify_source
from clickloom.functions.values import is_event
from clickloom.operators.funnels import (
    conversion_and_drop,
    step_rates,
    step_totals,
    user_conversion,
)
from clickloom.operators.rollups import step_column, step_flag, step_label
from clickloom.relational import (
    explode_structs,
    volume_sort_order,
    literal_rows,
    named_struct,
    top_k,
    with_group_aggregates,
)
from clickloom.sources.layouts import SESSION_KEY, session_rows

# The dimension in which all sessions form a single, null segment.
ALL = "all"
SEGMENT_KEY = ("dimension", "segment")
MIN_SESSIONS = 100
FLAT_TOLERANCE = 0.02


def explode_segments(sessions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each session into one row per dimension, adding `dimension` and `segment`."""

    def segment_struct(dimension: str) -> Column:
        value = lit(None) if dimension == ALL else col(dimension)
        return named_struct(dimension=lit(dimension), segment=value.cast("string"))

    return sessions.select(explode_structs(map(segment_struct, dimensions)), "*")


def segment_totals(
    sessions: DataFrame, dimensions: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Compute session and step totals for all segments of all dimensions in a single pass."""
    return step_totals(explode_segments(sessions, dimensions), steps, SEGMENT_KEY)


def segment_funnel(
    totals: DataFrame, steps: Sequence[str], **ratios: tuple[str, str]
) -> DataFrame:
    """Compute each segment's share of sessions with each step, and named step-to-step ratios."""
    return totals.select(
        *[name for name in totals.columns if not name.startswith("s_")],
        *step_rates(steps),
        *[
            safe_ratio(step_column(b), step_column(a)).alias(n)
            for n, (a, b) in ratios.items()
        ],
    )


def segment_dropoff(totals: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute conversion and drop-off percentages between consecutive steps for each segment."""
    columns = []
    for from_step, to_step in pairwise(steps):
        conv_pct, drop_pct = conversion_and_drop(
            step_column(from_step), step_column(to_step)
        )
        label = f"{step_label(from_step)}_to_{step_label(to_step)}"
        columns += [
            conv_pct.alias(f"{label}_conv_pct"),
            drop_pct.alias(f"{label}_drop_pct"),
        ]
    return totals.select(*SEGMENT_KEY, "sessions", *columns)


def largest_segments(totals: DataFrame, k: int, min_sessions: int = 0) -> DataFrame:
    """Return each dimension's `k` largest segments of at least `min_sessions`, ranked in `place`."""
    eligible = totals.filter(col("sessions") >= min_sessions)
    return top_k(eligible, k, volume_sort_order("sessions", "segment"), ["dimension"])


def segment_vs_baseline(totals: DataFrame, goal: str, via: str) -> DataFrame:
    """Compare each segment's conversion with the site-wide baseline, overall and from step `via`.

    Differences are in percentage points, computed on exact fractions before being reduced to two
    decimal places.
    """
    goal_col = step_column(goal)
    via_col = step_column(via)
    with_baseline = with_group_aggregates(
        totals,
        ["dimension"],
        _all=F.sum("sessions"),
        _goal=F.sum(goal_col),
        _via=F.sum(via_col),
    )
    overall = ExactRatio.of(goal_col, "sessions")
    from_via = ExactRatio.of(goal_col, via_col)
    goal, via = step_label(goal), step_label(via)
    metrics = {
        f"{goal}_pct": overall,
        f"{via}_to_{goal}_pct": from_via,
        f"{goal}_vs_baseline_pp": overall - ExactRatio.of("_goal", "_all"),
        f"{via}_conv_vs_baseline_pp": from_via - ExactRatio.of("_goal", "_via"),
    }
    return with_baseline.select(
        *SEGMENT_KEY,
        "sessions",
        *[ratio.percent(2).alias(n) for n, ratio in metrics.items()],
    )


def biggest_leak(totals: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return the pair of consecutive steps with the lowest conversion rate for each segment."""

    def transition_struct(index: int, from_step: str, to_step: str) -> Column:
        transition = named_struct(
            pass_through=safe_ratio(step_column(to_step), step_column(from_step)),
            place=lit(index),
            from_step=lit(from_step),
            to_step=lit(to_step),
            from_sessions=step_column(from_step),
            to_sessions=step_column(to_step),
        )
        return when(col(step_column(from_step)) > 0, transition)

    worst_transition = array_min(
        array(*[transition_struct(i, *pair) for i, pair in enumerate(pairwise(steps))])
    )
    fields = ("from_step", "to_step", "from_sessions", "to_sessions", "pass_through")
    return (
        totals.withColumn("leak", worst_transition)
        .filter(col("leak").isNotNull())
        .select(*SEGMENT_KEY, "sessions", *[f"leak.{field}" for field in fields])
    )


def mark_artifacts(segments: DataFrame, own_domains: Collection[str] = ()) -> DataFrame:
    """Add an `artifact` flag for segments of the 'source' dimension that are not real channels."""
    is_source = col("dimension") == "source"
    return segments.withColumn(
        "artifact", is_source & is_attribution_artifact("segment", own_domains)
    )


def attribution_artifacts(
    sessions: DataFrame, own_domains: Collection[str] = (), goal: str = PURCHASE
) -> DataFrame:
    """Return each source's kind, conversion rate and `inflation` over all real channels combined."""
    goal_col = step_column(goal)
    is_real = col("kind") == "real"
    sources = step_totals(sessions, [goal], ["source"])
    sources = sources.withColumn("kind", classify_source("source", own_domains))
    real_rate = safe_ratio(total(goal_col, is_real), total("sessions", is_real))
    rate = safe_ratio(goal_col, "sessions")
    return with_group_aggregates(sources, real_rate=real_rate).select(
        "source",
        "kind",
        "sessions",
        rate.alias(f"{step_label(goal)}_rate"),
        safe_ratio(rate, "real_rate").alias("inflation"),
    )


def best_worst_segments(
    totals: DataFrame,
    goal: str = PURCHASE,
    own_domains: Collection[str] = (),
    min_sessions: int = MIN_SESSIONS,
    flat_tolerance: float = FLAT_TOLERANCE,
) -> DataFrame:
    """Return the best- and worst-converting segment of each dimension.

    Null, small and artifact segments are excluded. A dimension `is_flat` if all remaining segments
    convert within `flat_tolerance` of the baseline, which means the problem is site-wide.
    """
    goal_col = step_column(goal)
    with_baseline = with_group_aggregates(
        totals, ["dimension"], _all=F.sum("sessions"), _goal=F.sum(goal_col)
    )
    eligible = mark_artifacts(with_baseline, own_domains).filter(
        col("segment").isNotNull()
        & (col("sessions") >= min_sessions)
        & ~col("artifact")
    )
    pct = 100 * col(goal_col) / col("sessions")
    baseline_pct = expr("100 * _goal / _all")
    deviation = abs(
        ExactRatio.of(goal_col, "sessions") - ExactRatio.of("_goal", "_all")
    )
    tie_break = (-col("sessions"), "segment")
    return eligible.groupBy("dimension").agg(
        count("*").alias("segments"),
        min_by("segment", struct(-pct, *tie_break)).alias("best_segment"),
        F.max(pct).alias("best_pct"),
        min_by("segment", struct(pct, *tie_break)).alias("worst_segment"),
        F.min(pct).alias("worst_pct"),
        F.max(F.abs(pct - baseline_pct)).alias("max_deviation_pp"),
        bool_and(deviation < flat_tolerance).alias("is_flat"),
    )


def segment_significance(
    totals: DataFrame, goal: str = PURCHASE, confidence: float = 0.95
) -> DataFrame:
    """Test whether each segment's conversion rate differs significantly from the rest.

    `low` and `high` bound the Wilson score interval of its rate, and `z_score` compares it with all
    other sessions. The `verdict` is corrected for multiple comparisons within each dimension.
    """
    conversions = col(step_column(goal))
    sample_size = col("sessions")
    with_baseline = with_group_aggregates(
        totals,
        ["dimension"],
        _hits=F.sum(conversions),
        _size=F.sum(sample_size),
        _tests=count("*"),
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    rate = conversions / sample_size
    pooled_rate = col("_hits") / col("_size")
    centre = (conversions + z**2 / 2) / (sample_size + z**2)
    margin = z * sqrt(conversions * (1 - rate) + z**2 / 4) / (sample_size + z**2)

    variance = (
        sample_size * pooled_rate * (1 - pooled_rate) * (1 - sample_size / col("_size"))
    )
    z_score = safe_ratio(conversions - sample_size * pooled_rate, sqrt(variance))
    # For variance >= 5 the score is approximately normal, with tail bound P(Z > t) < exp(-t^2/2).
    critical_value = sqrt(2 * log(col("_tests") / (1 - confidence)))
    verdict = (
        when(variance < 5, "too_small")
        .when(z_score > critical_value, "above")
        .when(z_score < -critical_value, "below")
        .otherwise("in_line")
    )
    return with_baseline.select(
        *SEGMENT_KEY,
        "sessions",
        rate.alias("rate"),
        (centre - margin).alias("low"),
        (centre + margin).alias("high"),
        z_score.alias("z_score"),
        verdict.alias("verdict"),
    )


def conversion_shift(
    sessions: DataFrame, dimension: str, as_of: date, days: int, goal: str = PURCHASE
) -> DataFrame:
    """Decompose the conversion change between the last `days` and the prior period by segment.

    `mix_pp` is the effect of the change in the segment's session share, and `rate_pp` of the change
    in its own rate. Summed over all segments, they equal the overall change in percentage points.
    """
    periods_ago = floor(datediff(lit(as_of), "first_date") / days)
    periods = {"": periods_ago == 0, "previous_": periods_ago == 1}
    counts = sessions.filter(periods_ago.between(0, 1)).groupBy(dimension)
    counts = counts.agg(
        *[
            count_if(in_period).alias(f"{p}sessions")
            for p, in_period in periods.items()
        ],
        *[
            total(step_column(goal), in_period).alias(f"{p}hits")
            for p, in_period in periods.items()
        ],
    )
    with_totals = with_group_aggregates(
        counts, whole=named_struct(**{n: F.sum(n) for n in counts.columns[1:]})
    )

    share, prev_share = [
        safe_ratio(f"{p}sessions", f"whole.{p}sessions") for p in periods
    ]
    overall_rate, prev_overall_rate = [
        safe_ratio(f"whole.{p}hits", f"whole.{p}sessions") for p in periods
    ]
    rate, prev_rate = [safe_ratio(f"{p}hits", f"{p}sessions") for p in periods]
    # A segment with sessions in only one period contributes to the mix effect alone.
    filled_rate = nvl(rate, prev_rate)
    filled_prev_rate = nvl(prev_rate, rate)
    mean_excess_rate = (
        filled_rate + filled_prev_rate - overall_rate - prev_overall_rate
    ) / 2
    return with_totals.select(
        dimension,
        "sessions",
        "previous_sessions",
        rate.alias("rate"),
        prev_rate.alias("previous_rate"),
        (100 * (share - prev_share) * mean_excess_rate).alias("mix_pp"),
        (100 * (filled_rate - filled_prev_rate) * (share + prev_share) / 2).alias(
            "rate_pp"
        ),
    )


def new_returning_conversion(events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """Compute user-level conversion in new and returning sessions, and the `lift` over new ones.

    A session is new if it contains a first visit. A user can have sessions of both types.
    """
    relevant_event = when(col("event_name").isin(FIRST_VISIT, goal), col("event_name"))
    session_events = session_rows(events).select(
        *SESSION_KEY, "user_key", relevant_event.alias("event_name")
    )
    with_first_visits = with_group_aggregates(
        session_events.distinct(), SESSION_KEY, firsts=count_if(is_event(FIRST_VISIT))
    )
    visitor_type = when(col("firsts") > 0, "new").otherwise("returning")

    visitor_types = literal_rows(
        events.sparkSession, [["new"], ["returning"]], "segment string"
    )
    rates = visitor_types.join(
        user_conversion(with_first_visits, visitor_type, goal), "segment", "left"
    )
    new_rate = F.max(when(col("segment") == "new", col("conv_rate")))
    return (
        rates.fillna(0, ["users", "converters"])
        .withColumn(
            "lift", safe_ratio("conv_rate", new_rate.over(Window.partitionBy()))
        )
        .withColumnRenamed("segment", "visitor_type")
    )


def revenue_by_segment(
    events: DataFrame,
    dimensions: Sequence[str] = ("source", "device"),
    goal: str = PURCHASE,
) -> DataFrame:
    """Compute orders, revenue and mean order value per segment from deduplicated transactions.

    Rows are deduplicated by transaction id, or by cookie and timestamp if there is no usable id.
    An order's amount is the maximum across its rows. Currencies are not converted.
    """
    has_id = nvl(~col("transaction_id").isin(*PLACEHOLDER_TRANSACTION_IDS), lit(False))
    order_key = (
        when(has_id, col("transaction_id")).alias("order_id"),
        when(~has_id, col("event_micros")).alias("order_micros"),
        when(~has_id, col("cookie_id")).alias("order_cookie"),
    )
    orders = (
        events.filter(col("event_name") == goal)
        .withColumn("amount", event_amount())
        .groupBy(*order_key)
        .agg(
            F.max("amount").alias("amount"),
            *[earliest_value(d).alias(d) for d in dimensions],
        )
    )
    return orders.groupBy(*dimensions).agg(
        count("*").alias("orders"),
        count("amount").alias("valued_orders"),
        total("amount").alias("revenue"),
        avg("amount").alias("mean_order_value"),
    )


def item_category_totals(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count, per `item_category`, the sessions in which each step had an item of that category."""
    category_events = session_rows(
        events.filter(col("event_name").isin(*steps))
    ).select(
        *SESSION_KEY, "event_name", explode("item_categories").alias("item_category")
    )
    category_sessions = category_events.groupBy(*SESSION_KEY, "item_category").agg(
        *[F.max(step_flag(step)).alias(step_column(step)) for step in steps]
    )
    return step_totals(category_sessions, steps, ["item_category"])
