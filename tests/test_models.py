"""Tests that models learn a synthetic signal and generalize to held-out data without leakage."""

from random import Random
from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from clickloom.models import conversion, propensity, trials
from tests.building import make_events, make_export_row, on, table
from tests.comparing import assert_rows_equal, assert_dataframes_equal


def compute_pairwise_auc(scored_rows, label_col):
    positive_scores = [row.score for row in scored_rows if row[label_col]]
    negative_scores = [row.score for row in scored_rows if not row[label_col]]
    return mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )


def test_purchase_propensity(spark, tmp_path):
    rng = Random(1)
    rows = [
        make_export_row("purchase", cookie=None),
        make_export_row("purchase", second=None, day=20),
    ]
    purchase_rates = {"mail": 0.6, "ads": 0.2, None: 0.05}
    for session in range(1500):
        source = rng.choice(list(purchase_rates))
        day = rng.randrange(20)
        rows.append(
            make_export_row("session_start", f"c{session}", day=day, source=source)
        )
        if rng.random() < purchase_rates[source]:
            rows.append(
                make_export_row(
                    "purchase", f"c{session}", day=day, second=60, source="late"
                )
            )
    scores_df = propensity.score_purchase_propensity(
        make_events(spark, rows), on(14), str(tmp_path)
    )

    scored_rows = scores_df.collect()
    assert min(row.first_date for row in scored_rows) == on(14)
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (
        metrics.auc == pytest.approx(compute_pairwise_auc(scored_rows, "purchased"))
        and metrics.auc > 0.75
    )
    assert metrics.mean_score == pytest.approx(mean(purchase_rates.values()), abs=0.05)

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    holdout_df = spark.read.parquet(str(tmp_path / "examples")).filter(
        f"first_date >= '{on(14)}'"
    )
    assert_dataframes_equal(conversion.score(loaded_model, holdout_df), scores_df)


def test_session_features_use_only_events_at_first_timestamp(spark):
    initial_rows = [
        make_export_row("session_start"),
        make_export_row("page_view", page="/p/lamp"),
    ]
    later_rows = [
        make_export_row(name, second=1, source="mail", user_id="ann")
        for name in ("purchase", "first_visit")
    ]
    before = propensity.build_session_examples(make_events(spark, initial_rows)).first()
    after = propensity.build_session_examples(
        make_events(spark, initial_rows + later_rows)
    ).first()
    assert before.traits == after.traits and "landing=p" in before.traits
    assert (before.purchased, after.purchased) == (False, True)


def test_trial_conversion(spark, tmp_path):
    rng = Random(2)
    rows = [
        make_export_row("start_trial", cookie=None),
        make_export_row("start_trial", second=None),
    ]
    for i in range(900):
        user = f"u{i}"
        day = rng.randrange(50)
        activated = rng.random() < 0.5
        rows.append(make_export_row("start_trial", user, day=day, second=100))
        rows.append(
            make_export_row(
                "tutorial_complete", user, day=day, second=50 if activated else 150
            )
        )
        if rng.random() < (0.7 if activated else 0.15):
            rows.append(make_export_row("subscribe", user, day=day + 3))
    scores_df = trials.score_trial_conversion(
        make_events(spark, rows), on(20), on(34), str(tmp_path)
    )
    scored_rows = scores_df.collect()
    assert 200 < len(scored_rows) < 400
    assert compute_pairwise_auc(scored_rows, "converted") > 0.7


def test_trial_features_exclude_later_events_and_label_uses_14_day_window(spark):
    seconds_to_subscribe = {"in time": 14 * 86400, "late": 14 * 86400 + 0.000001}
    rows = [
        make_export_row("start_trial", user, params={"plan": "team"})
        for user in seconds_to_subscribe
    ]
    rows += [
        make_export_row("subscribe", u, second=s, source="mail")
        for u, s in seconds_to_subscribe.items()
    ]
    expected_features = [
        "device",
        "plan=team",
        "source",
        "start_trial",
        "start_trial=0",
    ]
    assert_rows_equal(
        trials.build_trial_examples(make_events(spark, rows)).drop("trial_micros"),
        [("in time", True, expected_features), ("late", False, expected_features)],
    )


@pytest.mark.parametrize("outcomes, expected", [([], 0.5), ([False] * 8, 0.1)])
def test_training_handles_empty_or_single_class_data(spark, outcomes, expected):
    train_df = table(
        spark, [([], label) for label in outcomes], "traits array<string>, won boolean"
    )
    unseen_df = table(spark, [(["never=seen"],)], "traits array<string>")
    scores_df = conversion.score(conversion.train(train_df, "won"), unseen_df)
    assert scores_df.first().score == pytest.approx(expected, abs=0.01)
