"""Tests for skew-resistant operators against Python references that sort each group in full."""

from collections import defaultdict
from itertools import product
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col

from clickloom.operators.components import connected_components
from clickloom.operators.ordering import (
    RangeBuckets,
    match_ordered_steps,
    with_preceding_aggregates,
)
from tests.building import table
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_preceding_aggregates_are_independent_of_bucket_width(spark, width):
    rng = Random(width)
    sort_keys = rng.sample(list(product(range(4), range(-40, 40), "ab")), 200)
    rows = [
        (*sort_key, rng.choice([None, None, rng.randrange(9)]))
        for sort_key in sorted(sort_keys)
    ]

    expected, values_by_key = [], defaultdict(list)
    for key, time, tiebreaker, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                key,
                time,
                tiebreaker,
                value,
                sum(preceding),
                preceding[-1] if preceding else None,
            )
        )
        if value is not None:
            preceding.append(value)

    result = with_preceding_aggregates(
        table(
            spark,
            rng.sample(rows, len(rows)),
            "key int, time long, tie string, value long",
        ),
        ["key"],
        RangeBuckets("time", list(range(-40, 40, width))),
        ["tie"],
        sums={"sum_before": col("value")},
        latest={"last_before": col("value")},
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("step_count", [1, 2, 5])
def test_ordered_steps_match_sequential_reference(spark, step_count):
    rng, rows, expected = Random(step_count), [], []
    for key in [None, *range(60)]:
        group_events = [
            (
                rng.randrange(step_count),
                rng.randrange(-8, 24),
                rng.choice([None, "x", "y"]),
            )
            for _ in range(rng.choice([1, 4, 12, 150]))
        ]
        rows += [(key, *event) for event in group_events]
        expected_row, lower_bound = [key], -float("inf")
        for step in range(step_count):
            step_events = [
                (time, detail)
                for event_step, time, detail in group_events
                if event_step == step
            ]
            matched_at = min(
                (time for time, _ in step_events if time >= lower_bound), default=None
            )
            details = [
                detail for time, detail in step_events if time == matched_at and detail
            ]
            expected_row += [bool(step_events), matched_at, min(details, default=None)]
            lower_bound = float("inf") if matched_at is None else matched_at
        expected.append(tuple(expected_row))

    df = table(spark, rows, "key int, step int, event_micros long, detail string")
    buckets = RangeBuckets("event_micros", [0, 8, 9, 16])
    assert_rows_equal(match_ordered_steps(df, ["key"], buckets, step_count), expected)


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, leaf) for leaf in range(1000, 1100)],
        *[(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)],
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    result = connected_components(table(spark, edges, "a int, b int"))
    assert_rows_equal(
        result, [(node, min(component)) for node, component in components.items()]
    )


def test_long_chain_forms_single_component(spark):
    chain = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    assert_rows_equal(
        connected_components(chain).groupBy("component").count(), [(0, 100_001)]
    )
