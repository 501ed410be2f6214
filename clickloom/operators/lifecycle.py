"""Subscription lifecycle metrics: activation, trial-to-paid conversion and churn.

Each is a *transition* from a user's first event of one role to their next event of another. If a
site does not track the target role at all, the rate is null (not applicable) rather than zero.
All rates are computed from the output of `user_journeys`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    median,
    struct,
    try_subtract,
    when,
)

from clickloom.conventions import PLAN_PARAM, REASON_PARAM
from clickloom.functions.aggregates import most_frequent
from clickloom.functions.params import event_param
from clickloom.functions.ratios import safe_ratio
from clickloom.functions.times import DAY, time_bucket, utc_day
from clickloom.functions.values import null_if_empty
from clickloom.relational import (
    explode_structs,
    null_safe_join,
    named_struct,
    with_group_aggregates,
)
from clickloom.runtime import materialize


@dataclass(frozen=True)
class Transition:
    """A user's first `from_role` event followed by a `to_role` event at most `within` later."""

    rate_name: str
    from_role: str
    to_role: str
    within: int | None = None

    @property
    def is_row(self) -> Column:
        return col("transition") == self.rate_name

    @property
    def started(self) -> Column:
        return self.is_row & col("started_micros").isNotNull()

    @property
    def completed(self) -> Column:
        elapsed = try_subtract("followed_micros", "started_micros")
        return self.is_row & (
            elapsed.isNotNull() if self.within is None else elapsed <= self.within
        )


ACTIVATION = Transition("activation_rate", "signup", "activation", within=7 * DAY)
PAYMENT = Transition("trial_to_paid", "trial", "subscribe")
CHURN = Transition("churn_rate", "subscribe", "cancel")
TRANSITIONS = (ACTIVATION, PAYMENT, CHURN)


def user_journeys(
    events: DataFrame, roles: DataFrame, transitions: Sequence[Transition] = TRANSITIONS
) -> DataFrame:
    """Build one row per user and transition where the user has an event of either role.

    Each row holds the start time and `plan`, the time and `reason` of the first `to_role` event at
    or after the start, and whether the user has any `to_role` event (`has_later_role`). Events with
    a null timestamp are ignored.
    """
    transition_steps = explode_structs(
        named_struct(
            transition=lit(transition.rate_name), step=lit(step), role=lit(role)
        )
        for transition in transitions
        for step, role in enumerate((transition.from_role, transition.to_role))
    )
    step_lookup = roles.select("event_name", "event_role", transition_steps).filter(
        "event_role = role"
    )
    detail = event_param(when(col("step") == 0, PLAN_PARAM).otherwise(REASON_PARAM))
    step_events = events.filter(col("event_micros").isNotNull()).join(
        step_lookup, "event_name"
    )
    journey_keys = ["user_key", "transition"]
    is_target = col("step") == 1
    sort_key = named_struct(
        micros="event_micros", unnamed=detail.isNull(), detail=detail
    )
    step_events = materialize(
        step_events.select(*journey_keys, "step", sort_key.alias("moment")).distinct()
    )

    starts = (
        step_events.filter(~is_target)
        .groupBy(*journey_keys)
        .agg(F.min("moment").alias("start"))
    )
    follows_start = is_target & (col("moment.micros") >= col("start.micros"))
    start_event = F.min("start")
    target_event = F.min(when(follows_start, col("moment")))
    return (
        null_safe_join(step_events, starts, journey_keys)
        .groupBy(*journey_keys)
        .agg(
            start_event["micros"].alias("started_micros"),
            start_event["detail"].alias("plan"),
            target_event["micros"].alias("followed_micros"),
            target_event["detail"].alias("reason"),
            bool_or(is_target).alias("has_later_role"),
        )
    )


def lifecycle_roles(transitions: Sequence[Transition] = TRANSITIONS) -> list[str]:
    return sorted({role for t in transitions for role in (t.from_role, t.to_role)})


def activation_rate(
    journeys: DataFrame, transition: Transition = ACTIVATION
) -> DataFrame:
    """Return one row with the signup count and the share that activated within the time limit."""
    counts = _filter_identified_journeys(journeys, transition).agg(
        count_if("has_later_role").alias("tracked"),
        count_if(transition.started).alias("signed_up"),
        count_if(transition.completed).alias("activated"),
    )
    is_applicable = (col("tracked") > 0) & (col("signed_up") > 0)
    return counts.select(
        is_applicable.alias("applicable"),
        "signed_up",
        "activated",
        when(is_applicable, safe_ratio("activated", "signed_up")).alias(
            "activation_rate"
        ),
    )


def trial_to_paid(journeys: DataFrame, transition: Transition = PAYMENT) -> DataFrame:
    """Compute the trial-to-paid rate and median days to convert, by each user's first trial plan."""
    trials = _filter_identified_journeys(journeys, transition).filter(
        transition.started
    )
    days_to_convert = datediff(utc_day("followed_micros"), utc_day("started_micros"))
    return trials.groupBy("plan").agg(
        count("*").alias("trial_users"),
        count_if(transition.completed).alias("paid_users"),
        safe_ratio(count_if(transition.completed), count("*")).alias("paid_rate"),
        median(when(transition.completed, days_to_convert)).alias("median_days"),
    )


def churn_proxy(journeys: DataFrame, transition: Transition = CHURN) -> DataFrame:
    """Compute the churn rate and top cancellation reason, by each user's first subscribed plan."""
    reason_counts = (
        _filter_identified_journeys(journeys, transition)
        .groupBy(
            "plan", when(transition.completed, null_if_empty("reason")).alias("reason")
        )
        .agg(
            count_if(transition.started).alias("subscribers"),
            count_if(transition.completed).alias("churned"),
            bool_or("has_later_role").alias("has_later_role"),
        )
    )
    churn_rate = safe_ratio(F.sum("churned"), F.sum("subscribers"))
    return (
        with_group_aggregates(
            materialize(reason_counts), tracked=bool_or("has_later_role")
        )
        .filter(col("subscribers") > 0)
        .groupBy("plan")
        .agg(
            F.sum("subscribers").alias("subscribers"),
            F.sum("churned").alias("churned"),
            when(bool_or("tracked"), churn_rate).alias("churn_rate"),
            most_frequent("reason", "churned").alias("top_reason"),
        )
    )


def lifecycle_by_cohort(
    journeys: DataFrame,
    cohorts: DataFrame,
    unit: str = "week",
    transitions: Sequence[Transition] = TRANSITIONS,
) -> DataFrame:
    """Compute every transition rate for each cohort that has at least one user journey."""
    user_cohorts = cohorts.select(
        "user_key", time_bucket("cohort_date", unit).alias("cohort")
    )
    rates = (
        journeys.join(user_cohorts, "user_key", "left")
        .groupBy("cohort")
        .agg(
            *[
                named_struct(
                    rate=safe_ratio(count_if(t.completed), count_if(t.started)),
                    tracked=bool_or(t.is_row & col("has_later_role")),
                ).alias(t.rate_name)
                for t in transitions
            ]
        )
    )
    rate_names = [transition.rate_name for transition in transitions]
    tracked_flags = {
        f"{name}_tracked": bool_or(f"{name}.tracked") for name in rate_names
    }

    def rate_if_tracked(name: str) -> Column:
        return when(col(f"{name}_tracked"), col(f"{name}.rate"))

    return (
        with_group_aggregates(materialize(rates), **tracked_flags)
        .filter(col("cohort").isNotNull())
        .select("cohort", *[rate_if_tracked(name).alias(name) for name in rate_names])
    )


def untracked_lifecycle_roles(
    inventory: DataFrame,
    roles: DataFrame,
    transitions: Sequence[Transition] = TRANSITIONS,
) -> DataFrame:
    """Return the lifecycle roles that have no observed events, each with a suggested event."""
    role_events = roles.filter(col("event_role").isin(lifecycle_roles(transitions)))
    recommended_first = struct(isnull("unblocks"), "event_name", "unblocks")
    return (
        role_events.join(inventory.select("event_name", "events"), "event_name", "left")
        .groupBy("event_role")
        .agg(count("events").alias("observed"), F.min(recommended_first).alias("best"))
        .filter(col("observed") == 0)
        .select(
            "event_role",
            col("best.event_name").alias("suggested_event"),
            "best.unblocks",
        )
    )


def _filter_identified_journeys(
    journeys: DataFrame, transition: Transition
) -> DataFrame:
    return journeys.filter(transition.is_row & col("user_key").isNotNull())
