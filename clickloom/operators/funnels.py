"""Conversion funnels.

A funnel counts the sessions that contain a step, in any order. A later step can therefore be larger
than an earlier one; such counts are not clamped. Only `ordered_funnel` considers event order.

Steps passed by name produce wide-format results with columns per step. Discovered steps are
unbounded in number, so they stay in a DataFrame and produce long-format results with rows per step.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    nvl,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from clickloom.functions.aggregates import total
from clickloom.functions.ratios import ExactRatio, safe_ratio
from clickloom.functions.times import SECOND, time_bucket
from clickloom.functions.values import ColumnLike, as_column, is_event
from clickloom.operators.medians import exact_median
from clickloom.operators.ordering import RangeBuckets, match_ordered_steps
from clickloom.operators.rollups import step_column, step_label
from clickloom.relational import (
    explode_structs,
    null_safe_join,
    literal_rows,
    named_struct,
)
from clickloom.runtime import materialize
from clickloom.sources.layouts import SESSION_KEY, session_rows

# Visit, product view, cart, checkout, payment and purchase.
MACRO_STAGES = (1, 2, 4, 5, 7, 8)
PAGE_LOAD_RATIO = 0.9


def step_rates(steps: Sequence[str], base: str = "sessions") -> list[Column]:
    """Build a `<step>_rate` column for each step by dividing its total by `base`."""
    return [
        safe_ratio(step_column(s), base).alias(f"{step_label(s)}_rate") for s in steps
    ]


def step_totals(
    sessions: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count all `sessions` and those that contain each step, overall or per group."""
    sums = [total(name).alias(name) for name in dict.fromkeys(map(step_column, steps))]
    return sessions.groupBy(*by).agg(F.count("*").alias("sessions"), *sums)


def baseline_funnel(sessions: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return one row with `total_sessions` and the share of sessions that contain each step."""
    return step_totals(sessions, steps).select(
        col("sessions").alias("total_sessions"), *step_rates(steps)
    )


def baseline_metrics(
    sessions: DataFrame, rates: Mapping[str, str], ratios: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return a run's `metric` and `value` rows for the history log.

    The metrics are the session count, the named `rates` (a step's sessions over all sessions) and
    the named `ratios` (the second step's sessions over the first step's).
    """
    steps = [*rates.values(), *[step for pair in ratios.values() for step in pair]]
    return (
        step_totals(sessions, steps)
        .select(
            col("sessions").cast("double"),
            *[
                safe_ratio(step_column(s), "sessions").alias(name)
                for name, s in rates.items()
            ],
            *[
                safe_ratio(step_column(b), step_column(a)).alias(n)
                for n, (a, b) in ratios.items()
            ],
        )
        .unpivot([], None, "metric", "value")
    )


def conversion_and_drop(
    from_count: ColumnLike, to_count: ColumnLike
) -> tuple[Column, Column]:
    """Return the conversion and drop-off percentages between two steps, to 2 decimal places."""
    drop_off = as_column(from_count) - as_column(to_count)
    return ExactRatio.of(to_count, from_count).percent(2), ExactRatio.of(
        drop_off, from_count
    ).percent(2)


def step_funnel(
    sessions: DataFrame, steps: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a funnel with one row per group and step, including steps the group never reaches.

    `base` counts the group's sessions and `sessions` those that contain the step. `share` is
    `sessions` / `base`, and `step_ratio` is `sessions` / `previous_sessions` (the previous step's).
    """
    return funnel_from_session_counts(count_sessions_by_event(sessions, by), steps, by)


def count_sessions_by_event(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `sessions` per group and event. The row with a null name holds the group total."""
    event_name = explode(array_append("event_names", lit(None).cast("string")))
    exploded = sessions.select(*by, event_name.alias("event_name"))
    return materialize(
        exploded.groupBy(*by, "event_name").agg(F.count("*").alias("sessions"))
    )


def pivoted_rates(
    session_counts: DataFrame, steps: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Pivot `count_sessions_by_event` to a row per group, with `<step>_rate` for any number of steps."""
    map_entry = when(isnotnull("event_name"), struct("event_name", "sessions"))
    groups = session_counts.groupBy(*by).agg(
        total("sessions", isnull("event_name")).alias("sessions"),
        map_from_entries(collect_list(map_entry)).alias("reached"),
    )
    shares = {
        step: zeroifnull(col("reached")[step]) / col("sessions") for step in steps
    }
    rates = [share.alias(f"{step_label(step)}_rate") for step, share in shares.items()]
    return groups.select(*by, "sessions", *rates)


def funnel_from_session_counts(
    counts: DataFrame, steps: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a `step_funnel` from the output of `count_sessions_by_event`."""
    group_totals = counts.groupBy(*by).agg(
        total("sessions", isnull("event_name")).alias("base")
    )
    step_counts = null_safe_join(
        _expand_by_step(group_totals, steps), counts, [*by, "event_name"]
    )
    previous_sessions = lag("sessions").over(Window.partitionBy(*by).orderBy("step_no"))
    return step_counts.fillna(0, ["sessions"]).select(
        *by,
        *steps.columns,
        "base",
        "sessions",
        previous_sessions.alias("previous_sessions"),
        safe_ratio("sessions", "base").alias("share"),
        safe_ratio("sessions", previous_sessions).alias("step_ratio"),
    )


def step_dropoff(funnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute conversion and drop-off percentages between consecutive steps of a `step_funnel`."""
    conv_pct, drop_pct = conversion_and_drop("previous_sessions", "sessions")
    return funnel.select(
        *by,
        col("base").alias("sessions"),
        "step_no",
        lag("event_name")
        .over(Window.partitionBy(*by).orderBy("step_no"))
        .alias("from_step"),
        col("event_name").alias("to_step"),
        conv_pct.alias("conv_pct"),
        drop_pct.alias("drop_pct"),
    ).filter(col("step_no") > 1)


def flag_suspicious_steps(
    funnel: DataFrame, by: Sequence[str] = (), page_load_ratio: float = PAGE_LOAD_RATIO
) -> DataFrame:
    """Add a `flag` to the intermediate steps of a `step_funnel` with suspiciously low drop-off.

    A step larger than the previous one is 'out_of_sequence'. A step with near-100% conversion is
    'page_load', as it probably fires on page load rather than on a user action.
    """
    is_before_last = col("step_no") < F.max("step_no").over(Window.partitionBy(*by))
    ratio = when(is_before_last, col("step_ratio"))
    return funnel.withColumn(
        "flag",
        when(ratio > 1, "out_of_sequence").when(ratio > page_load_ratio, "page_load"),
    )


def mark_biggest_drop_off(
    funnel: DataFrame,
    skip: Collection[str] = (),
    by: Sequence[str] = (),
    count: str = "sessions",
) -> DataFrame:
    """Add `biggest_leak`, true for the step with the lowest step-to-step conversion rate.

    A step smaller than both its neighbors indicates missing events rather than drop-off and is
    flagged `under_tracked`; a non-empty `skip` flags only the listed steps instead. For all others,
    `pass_through` is the conversion rate from `from_step`, the nearest preceding unflagged step.
    """
    group_window = Window.partitionBy(*by)
    step_window = group_window.orderBy("step_no")
    volume = col(count)
    is_local_min = (volume < lag(volume).over(step_window)) & (
        volume < lead(volume).over(step_window)
    )
    is_under_tracked = (
        col("event_name").isin(*skip) if skip else nvl(is_local_min, lit(False))
    )

    valid_step = when(~col("under_tracked"), struct("event_name", count))
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    previous = when(
        valid_step.isNotNull(),
        last(valid_step, ignorenulls=True).over(preceding_window),
    )
    conversions = funnel.withColumn("under_tracked", is_under_tracked).withColumns(
        {
            "from_step": previous["event_name"],
            "pass_through": safe_ratio(volume, previous[count]),
        }
    )
    sort_key = when(col("pass_through").isNotNull(), struct("pass_through", "step_no"))
    worst_step_no = F.min(sort_key).over(group_window)["step_no"]
    return conversions.withColumn(
        "biggest_leak", worst_step_no.eqNullSafe(col("step_no"))
    )


def under_tracked_steps(
    sessions: DataFrame, steps: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Count each step's `sessions` and those that `skipped` it, then apply `mark_biggest_drop_off`.

    A session has skipped a step if it contains a later one but not this one.
    """
    event_sets = sessions.groupBy("event_names").agg(F.count("*").alias("sessions"))
    step_events = event_sets.withColumn("event_name", explode("event_names")).join(
        steps, "event_name"
    )
    is_last = col("step_no") == F.max("step_no").over(Window.partitionBy("event_names"))
    counts = (
        step_events.withColumn("is_last", is_last)
        .groupBy("step_no")
        .agg(
            F.sum("sessions").alias("sessions"),
            total("sessions", col("is_last")).alias("ended"),
        )
    )
    reached_step_or_later = F.sum("ended").over(Window.orderBy(desc("step_no")))
    funnel = steps.join(counts, "step_no", "left").fillna(0, ["sessions", "ended"])
    skipped = (reached_step_or_later - col("sessions")).alias("skipped")
    return mark_biggest_drop_off(
        funnel.select("step_no", "event_name", "sessions", skipped), skip
    )


def funnel_by_period(
    sessions: DataFrame, steps: DataFrame, unit: str = "week"
) -> DataFrame:
    """Build a `step_funnel` per `<unit>_start`, bucketing sessions by their earliest shard date."""
    period_col = f"{unit}_start"
    bucketed = sessions.withColumn(period_col, time_bucket("first_date", unit))
    return step_funnel(bucketed, steps, [period_col])


def pair_conversion(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and pair of distinct events, count the sessions with each event and with both.

    Sessions are pre-aggregated by their set of event names, so the cost of generating pairs depends
    on the number of distinct names rather than the number of sessions.
    """
    event_sets = materialize(
        sessions.groupBy(*by, sort_array("event_names").alias("names")).agg(
            F.count("*").alias("sessions")
        )
    )
    exploded = event_sets.withColumn("from_event", explode("names"))
    cooccurrences = exploded.withColumn("to_event", explode("names")).groupBy(
        *by, "from_event", "to_event"
    )
    cooccurrences = materialize(
        cooccurrences.agg(F.sum("sessions").alias("both_sessions"))
    )
    event_totals = cooccurrences.filter(col("from_event") == col("to_event"))
    event_names = event_totals.select(col("from_event").alias("event_name")).distinct()
    step_no = row_number().over(Window.orderBy("event_name"))
    event_names = materialize(event_names.withColumn("step_no", step_no))

    pairs = event_sets.select(*by).distinct()
    for side in ("from", "to"):
        event_col = f"{side}_event"
        count = col("both_sessions").alias(f"{side}_sessions")
        pairs = _expand_by_step(
            pairs, event_names.withColumnRenamed("event_name", event_col)
        ).drop("step_no")
        pairs = null_safe_join(
            pairs, event_totals.select(*by, event_col, count), [*by, event_col]
        )
    count_cols = ["from_sessions", "to_sessions", "both_sessions"]
    return (
        null_safe_join(pairs, cooccurrences, [*by, "from_event", "to_event"])
        .filter(col("from_event") != col("to_event"))
        .fillna(0, count_cols)
        .select(*by, "from_event", "to_event", *count_cols)
        .withColumn("ratio", safe_ratio("to_sessions", "from_sessions"))
    )


def user_conversion(
    events: DataFrame, dimension: ColumnLike, goal: str | None
) -> DataFrame:
    """Compute distinct users per `segment` and the share who sent the goal event in that segment.

    Segments are assigned per row, so a user can appear in several.
    """
    users = events.groupBy(as_column(dimension).alias("segment"), "user_key").agg(
        bool_or(is_event(goal)).alias("converted")
    )
    counts = users.groupBy("segment").agg(
        F.count("user_key").alias("users"),
        count_if(col("converted") & col("user_key").isNotNull()).alias("converters"),
    )
    return counts.withColumn("conv_rate", safe_ratio("converters", "users"))


def user_funnel(events: DataFrame, roles: DataFrame) -> DataFrame:
    """Build a user-level funnel for cross-session conversions, with one step per stage.

    `with_all_earlier` counts the users who have a step and every step before it.
    """
    with_roles = events.filter(col("user_key").isNotNull()).join(
        roles, "event_name", "left"
    )
    users = with_roles.groupBy("user_key").agg(
        sort_array(collect_set("stage")).alias("stages")
    )
    # `earlier` is the number of stages that the same user has before this one.
    user_stages = users.select(posexplode_outer("stages").alias("earlier", "stage"))
    counts = user_stages.groupBy("stage", "earlier").agg(F.count("*").alias("users"))

    unique_users = when(nvl("earlier", lit(0)) == 0, col("users"))
    ranked = counts.withColumns(
        {
            "everyone": F.sum(unique_users).over(Window.partitionBy()),
            "step_no": dense_rank().over(Window.orderBy(asc_nulls_last("stage"))),
        }
    )
    steps = (
        ranked.filter(col("stage").isNotNull())
        .groupBy("step_no", "stage", "everyone")
        .agg(
            F.sum("users").alias("users"),
            total("users", col("earlier") + 1 == col("step_no")).alias(
                "with_all_earlier"
            ),
        )
    )
    return steps.select(
        "step_no",
        "stage",
        "users",
        safe_ratio("users", "everyone").alias("share"),
        safe_ratio("users", lag("users").over(Window.orderBy("step_no"))).alias(
            "step_ratio"
        ),
        "with_all_earlier",
    )


def ordered_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the sessions in which each step is `present` and those that reach it `in_order`.

    A session reaches a step at the earliest matching event at or after it reached the previous
    step. `median_seconds` is the median time between the two. Rows with no timestamp are ignored.
    """
    if len(set(steps)) < len(steps):
        raise ValueError(f"An ordered funnel names each event once: {steps}")
    position = array_position(lit(list(steps)), col("event_name"))
    session_events = session_rows(
        events.filter(col("event_name").isin(*steps)), "event_micros"
    )
    step_events = session_events.withColumns({"step": position - 1, "detail": lit(0)})
    matches = match_ordered_steps(
        step_events, SESSION_KEY, RangeBuckets.of_timed(events), len(steps)
    )

    def build_step_result(step: int) -> Column:
        reached_at = col(f"at_{step}")
        duration = (
            try_subtract(reached_at, col(f"at_{step - 1}"))
            if step
            else lit(None).cast("bigint")
        )
        return named_struct(
            step_no=lit(step + 1),
            has=f"has_{step}",
            reached=reached_at.isNotNull(),
            wait=duration,
        )

    step_results = matches.select(
        explode_structs(map(build_step_result, range(len(steps))))
    ).filter("has")
    duration_counts = materialize(
        step_results.groupBy("step_no", "reached", "wait").count()
    )
    counts = duration_counts.groupBy("step_no").agg(
        F.sum("count").alias("present"),
        total("count", col("reached")).alias("in_order"),
    )
    return (
        literal_rows(
            events.sparkSession, enumerate(steps, 1), "step_no int, step string"
        )
        .join(counts, "step_no", "left")
        .join(
            exact_median(duration_counts, ["step_no"], "wait", "count"),
            "step_no",
            "left",
        )
        .fillna(0, ["present", "in_order"])
        .withColumn("median_seconds", col("median") / SECOND)
        .drop("median")
    )


def _expand_by_step(groups: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the Cartesian product of `groups` and `steps`, using an equi-join on `step_no`."""
    with_step_count = groups.withColumn("_steps", steps.agg(F.max("step_no")).scalar())
    exploded = with_step_count.withColumn(
        "step_no", explode(sequence(lit(1), "_steps"))
    )
    return exploded.drop("_steps").join(steps, "step_no")
