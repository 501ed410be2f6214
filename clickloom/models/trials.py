"""Trial conversion: the probability that a trial user subscribes, predicted at trial start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    try_subtract,
    when,
)

from clickloom.conventions import PLAN_PARAM
from clickloom.functions.aggregates import time_ordered_struct
from clickloom.functions.params import event_param
from clickloom.functions.times import DAY, utc_day
from clickloom.functions.values import is_event
from clickloom.models.conversion import (
    log2_bucket,
    train_and_score,
    categorical_feature,
)
from clickloom.operators.hot_keys import salted_join
from clickloom.runtime import materialize_with_stats

TRIAL_LENGTH = 14 * DAY


def build_trial_examples(
    events: DataFrame,
    trial_event: str = "start_trial",
    subscribe_event: str = "subscribe",
    conversion_window: int = TRIAL_LENGTH,
) -> DataFrame:
    """Return one example per trial user, labelled by whether they `converted` within the window.

    The features in `traits` are the source, device, plan and per-event counts as of trial start.
    """
    feature_cols = ("source", "device", "plan")
    valid_events = events.dropna(subset=["user_key", "event_micros"])
    valid_events = valid_events.withColumn("plan", event_param(PLAN_PARAM))
    valid_events = valid_events.select(
        "user_key", "event_micros", "event_name", *feature_cols
    )
    trials = valid_events.filter(col("event_name") == trial_event).groupBy("user_key")
    trials = trials.agg(F.min("event_micros").alias("trial_micros"))

    since_trial = try_subtract("event_micros", "trial_micros")
    is_known_at_start = col("event_micros") <= col("trial_micros")
    event_stats = (
        salted_join(valid_events, materialize_with_stats(trials), ["user_key"])
        .groupBy("user_key", "trial_micros", "event_name")
        .agg(
            count_if(is_known_at_start).alias("uses"),
            count_if(
                is_event(subscribe_event) & since_trial.between(0, conversion_window)
            ).alias("payments"),
            *[
                F.min(time_ordered_struct(when(is_known_at_start, col(name)))).alias(
                    name
                )
                for name in feature_cols
            ],
        )
    )
    prior_event = when(col("uses") > 0, col("event_name"))
    features = concat(
        array(
            *[categorical_feature(name, F.min(name)["value"]) for name in feature_cols]
        ),
        collect_list(prior_event),
        collect_list(concat(prior_event, lit("="), log2_bucket("uses").cast("string"))),
    )
    return event_stats.groupBy("user_key", "trial_micros").agg(
        (F.sum("payments") > 0).alias("converted"), sort_array(features).alias("traits")
    )


def score_trial_conversion(
    events: DataFrame, train_before: date, score_from: date, output_dir: str
) -> DataFrame:
    """Train on trials started before `train_before` and score those from `score_from` onwards.

    Keep the dates at least one trial length apart, so all training labels are known at scoring time.
    """
    start_date = utc_day("trial_micros")
    examples = build_trial_examples(events)
    return train_and_score(
        examples,
        "converted",
        start_date < train_before,
        start_date >= score_from,
        output_dir,
    )
