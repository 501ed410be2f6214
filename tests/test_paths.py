"""Tests for per-page conversion probabilities against a dense linear solver."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from clickloom.operators.paths import count_page_transitions, conversion_probability
from tests.building import make_events, make_export_row, table
from tests.comparing import assert_rows_equal


def make_transitions_df(spark, transitions):
    return table(spark, transitions, "from_page string, to_page string, moves long")


def generate_random_visits(rng):
    """Return (session, second, event name, page) tuples with ties, duplicates and nulls."""
    pages = [f"/p{i}" for i in range(25)] + ["/p1?q=1", "", None]
    return [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(0, 3000, 150)]),
            rng.choices(["page_view", "purchase", "scroll"], [12, 1, 1])[0],
            rng.choice(pages),
        )
        for _ in range(300)
    ] + [
        (99, 0, "page_view", "/dead"),
        (99, 1, "page_view", "/end"),
        (99, 2, "page_view", "/dead"),
    ]


def solve_dense_reference(visits):
    sessions = defaultdict(set)
    for session, second, name, page in visits:
        if session is not None and second is not None:
            if name == "purchase":
                sessions[session].add((second, name, "BUY"))
            elif name == "page_view" and page is not None:
                sessions[session].add((second, name, page.partition("?")[0]))
    transition_counts = Counter()
    for rows in sessions.values():
        path = [page for _, _, page in sorted(rows)] + ["EXIT"]
        transition_counts.update(
            pairwise(path[: path.index("BUY") + 1] if "BUY" in path else path)
        )

    pages = sorted({page for page, _ in transition_counts})
    totals = [
        sum(n for (from_page, _), n in transition_counts.items() if from_page == page)
        for page in pages
    ]
    coefficients = np.diag(totals) - np.array(
        [[transition_counts[a, b] for b in pages] for a in pages]
    )
    probabilities = np.linalg.solve(
        coefficients, [transition_counts[page, "BUY"] for page in pages]
    )
    return list(zip(pages, totals, probabilities.tolist()))


def test_conversion_probabilities_match_dense_solution(spark):
    visits = generate_random_visits(Random(11))
    rows = [
        make_export_row(name, session=s, second=second, page=page)
        for s, second, name, page in visits * 2
    ]
    probabilities = conversion_probability(
        count_page_transitions(make_events(spark, rows))
    )
    assert_rows_equal(probabilities, solve_dense_reference(visits))
    dead_ends = probabilities.filter("page IN ('/dead', '/end')").collect()
    assert [row.probability for row in dead_ends] == [0, 0]


def test_long_cycles_and_chains_are_solved_exactly(spark):
    # A bot repeats a 300-page cycle 10,000 times in each of two sessions; one ends in a purchase.
    cycle = [f"/ring{i}" for i in range(300)]
    transitions = [(a, b, 20_000) for a, b in pairwise([*cycle, cycle[0]])]
    transitions += [(None, cycle[0], 2), (cycle[0], None, 1)]
    chain = [f"/trail{i}" for i in range(1000)]
    transitions += [(a, b, 1) for a, b in pairwise([None, *chain, None])]
    transitions += [(None, "/reload", 1), ("/reload", "/reload", 10**9)]
    assert_rows_equal(
        conversion_probability(
            make_transitions_df(spark, transitions), max_passes=5
        ).drop("moves"),
        [
            *[(page, 0.5) for page in cycle],
            *[(page, 1.0) for page in chain],
            ("/reload", 0.0),
        ],
    )


def test_dense_bot_traffic_converges_or_raises_at_max_passes(spark):
    transitions = [(a, b, 10**4) for a in "abcd" for b in "abcd"] + [
        (None, "a", 4),
        ("a", None, 1),
    ]
    probabilities = conversion_probability(make_transitions_df(spark, transitions))
    assert_rows_equal(probabilities.drop("moves"), [(page, 0.25) for page in "abcd"])
    with pytest.raises(ArithmeticError, match="after 1 passes"):
        conversion_probability(make_transitions_df(spark, transitions), max_passes=1)
