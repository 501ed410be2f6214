"""Purchase propensity: the probability that a session converts, predicted at session start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, concat_ws, when

from clickloom.conventions import FIRST_VISIT, PURCHASE, SESSION_NUMBER_PARAM
from clickloom.functions.params import event_param
from clickloom.functions.values import is_event, is_missing, site_section
from clickloom.models.conversion import (
    log2_bucket,
    train_and_score,
    categorical_feature,
)
from clickloom.relational import named_struct
from clickloom.sources.layouts import SESSION_KEY, session_rows


def build_session_examples(events: DataFrame, goal_event: str = PURCHASE) -> DataFrame:
    """Return each timestamped session's `purchased` label and its features as of session start."""
    feature_exprs = {
        "source": col("source"),
        "device": col("device"),
        "browser": col("browser"),
        "country": col("country"),
        "landing": site_section("page"),
        "visits": log2_bucket(event_param(SESSION_NUMBER_PARAM, "int")),
        "first_visit": when(is_event(FIRST_VISIT), True),
        "logged_in": when(~is_missing("login_id"), True),
    }
    features = [
        categorical_feature(name, _value_at_start(expr))
        for name, expr in feature_exprs.items()
    ]
    # Cross all features to distinguish bots whose individual feature values are all common.
    feature_cross = concat_ws("&", *features)
    sessions = session_rows(events, "event_micros").groupBy(*SESSION_KEY)
    return sessions.agg(
        F.min("event_date").alias("first_date"),
        bool_or(is_event(goal_event)).alias("purchased"),
        array(*features, feature_cross).alias("traits"),
    )


def score_purchase_propensity(
    events: DataFrame, score_from: date, output_dir: str
) -> DataFrame:
    """Train on sessions that started before `score_from` and score the rest."""
    is_training = col("first_date") < score_from
    return train_and_score(
        build_session_examples(events),
        "purchased",
        is_training,
        ~is_training,
        output_dir,
    )


def _value_at_start(value: Column) -> Column:
    """Return the minimum non-null value at the group's earliest timestamp, ignoring later rows."""
    return F.min(
        named_struct(micros="event_micros", absent=value.isNull(), value=value)
    )["value"]
