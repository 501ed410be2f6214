"""Page-to-page transitions and the conversion probability from each page."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    when,
    xxhash64,
)

from clickloom.conventions import PAGE_VIEW, PURCHASE
from clickloom.functions.aggregates import total
from clickloom.functions.values import is_event, strip_query_string
from clickloom.operators.ordering import RangeBuckets, with_preceding_aggregates
from clickloom.operators.walks import solve_expected_values
from clickloom.relational import explode_structs, null_safe_join, named_struct
from clickloom.runtime import Materializer, materialize, scratch_tables
from clickloom.sources.layouts import SESSION_KEY, session_rows

# Node IDs of the random walk's two absorbing states. Page IDs are non-negative.
_CONVERTS, _EXITS = -1, -2


def count_page_transitions(events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """Count transitions (`moves`) between each pair of pages, up to a session's first conversion.

    Query strings are stripped from pages. A null `from_page` represents the start of a session, and
    a null `to_page` represents the conversion.
    """
    session_events = session_rows(
        events.filter(col("event_name").isin(PAGE_VIEW, goal)), "event_micros"
    )
    page = when(is_event(PAGE_VIEW), strip_query_string("page"))
    path_events = session_events.filter(is_event(goal) | page.isNotNull())
    buckets = RangeBuckets.of_timed(events)
    is_conversion = isnull("to_page")
    path_steps = with_preceding_aggregates(
        buckets.grouped(
            path_events.withColumn("to_page", page), SESSION_KEY, "to_page"
        ).count(),
        SESSION_KEY,
        buckets,
        [is_conversion, "to_page"],
        sums={"conversions": is_conversion.cast("int")},
        latest={"from_page": col("to_page")},
    )
    transitions = path_steps.filter(col("conversions") == 0).groupBy(
        "from_page", "to_page"
    )
    return transitions.agg(F.count("*").alias("moves"))


def conversion_probability(
    transitions: DataFrame, tolerance: float = 1e-10, max_passes: int = 500
) -> DataFrame:
    """Compute the probability that a random walk from each page converts before it exits.

    `transitions` is the output of `count_page_transitions`. Crawler paths and bot loops make walks
    very long, so these chains are contracted first, which is exact. The remaining graph is solved
    to within `tolerance`, or an `ArithmeticError` is raised after `max_passes` iterations. Each
    iteration is one join and one aggregation, regardless of graph size.
    """
    with scratch_tables(transitions.sparkSession, "walks") as materializer:
        transitions = materializer(transitions)
        inbound = transitions.dropna(subset="to_page").groupBy(
            col("to_page").alias("page")
        )
        pages = inbound.agg(F.sum("moves").alias("moves"))
        pages = materializer(pages.withColumn("id", monotonically_increasing_id()))

        edges, removed_by_pass = _contract_chains(
            _build_edges(transitions, pages), materializer
        )
        probabilities = _solve_probabilities(edges, tolerance, max_passes, materializer)
        for removed_edges in reversed(removed_by_pass):
            probabilities = materializer(
                probabilities.unionByName(
                    _propagate_probabilities(removed_edges, probabilities)
                )
            )
        probability = least(greatest("value", lit(0.0)), lit(1.0)).alias("probability")
        return materialize(
            pages.join(probabilities, "id").select("page", "moves", probability)
        )


def _build_edges(transitions: DataFrame, pages: DataFrame) -> DataFrame:
    """Build `source` to `target` edges weighted by `flow`. Views with no next step become exits."""
    sources = pages.selectExpr("page AS from_page", "id AS source")
    targets = pages.selectExpr("page AS to_page", "id AS target")
    outbound = null_safe_join(
        null_safe_join(transitions, sources, ["from_page"], "inner"),
        targets,
        ["to_page"],
    )
    transition_edge = named_struct(target=nvl("target", lit(_CONVERTS)), flow="moves")
    exit_adjustment = named_struct(
        target=lit(_EXITS).cast("bigint"), flow=-col("moves")
    )
    edges = outbound.select(
        "source", explode_structs([transition_edge, exit_adjustment])
    )
    return _merge_edges(edges.union(pages.select("id", lit(_EXITS), "moves")))


def _merge_edges(edges: DataFrame) -> DataFrame:
    """Merge parallel edges and drop self-loops, which do not affect a walk's outcome."""
    grouped = edges.filter(col("source") != col("target")).groupBy("source", "target")
    return grouped.agg(F.sum("flow").cast("double").alias("flow")).filter(
        col("flow") > 0
    )


def _contract_chains(
    edges: DataFrame, materializer: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Reroute edges around chain nodes until no chains remain; each pass removes about half.

    Also returns, per pass, the removed nodes' outgoing edges with their transition probability `p`.
    """
    removed_by_pass = []
    for iteration in count():
        edges = materializer(edges)
        outgoing = null_safe_join(
            edges, _find_removable_nodes(edges, iteration), ["source"], "inner"
        )
        removed_edges = materializer(
            outgoing.selectExpr("source", "target", "flow / outflow AS p")
        )
        if removed_edges.isEmpty():
            return edges, removed_by_pass
        removed_by_pass.append(removed_edges)
        next_hops = removed_edges.selectExpr(
            "source AS target", "target AS onward", "p"
        )
        rerouted = null_safe_join(
            edges.join(removed_edges, "source", "left_anti"), next_hops, ["target"]
        )
        edges = _merge_edges(
            rerouted.selectExpr(
                "source", "nvl(onward, target) AS target", "flow * nvl(p, 1) AS flow"
            )
        )


def _find_removable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of chain nodes (no two adjacent), with their `outflow`.

    A chain consists of nodes whose removal does not increase the number of page-to-page edges.
    """
    is_page_edge = col("target") >= 0
    is_outgoing = col("leaves")
    endpoints = [
        named_struct(id="source", leaves=lit(True)),
        named_struct(id="target", leaves=lit(False)),
    ]
    n_out = count_if(is_outgoing & is_page_edge)
    n_in = count_if(~is_outgoing)
    candidates = (
        edges.select("target", "flow", explode_structs(endpoints))
        .filter(col("id") >= 0)
        .groupBy("id")
        .agg(
            total("flow", is_outgoing).alias("outflow"),
            (n_in * n_out <= n_in + n_out).alias("narrow"),
        )
        .filter("narrow")
    )
    chain_edges = null_safe_join(
        edges, candidates.selectExpr("id AS source"), ["source"], "left_semi"
    )
    chain_edges = null_safe_join(
        chain_edges, candidates.selectExpr("id AS target"), ["target"], "left_semi"
    )
    neighbour_pairs = [
        named_struct(id="source", other="target"),
        named_struct(id="target", other="source"),
    ]
    has_lower_hash = xxhash64(lit(seed), "id") < xxhash64(lit(seed), "other")
    local_min_flags = (
        chain_edges.select(explode_structs(neighbour_pairs))
        .groupBy("id")
        .agg(bool_and(has_lower_hash).alias("first"))
    )
    return candidates.join(local_min_flags.filter("first"), "id").selectExpr(
        "id AS source", "outflow"
    )


def _solve_probabilities(
    edges: DataFrame, tolerance: float, max_passes: int, materializer: Materializer
) -> DataFrame:
    """Solve for each page's conversion probability, returned as `value`.

    A residual of e causes a probability error of at most e times the expected walk length. That
    length is therefore bounded first and used to derive the residual tolerance.
    """
    direct_conversion_rate = total("flow", col("target") == _CONVERTS) / F.sum("flow")
    nodes = edges.groupBy(col("source").alias("id"))
    nodes = materializer(
        nodes.agg(F.sum("flow").alias("weight"), direct_conversion_rate.alias("gain"))
    )
    page_edges = edges.filter(col("target") >= 0)

    walk_lengths = solve_expected_values(
        nodes.withColumn("gain", lit(1.0)), page_edges, 0.9, max_passes, materializer
    )
    length_bound = (walk_lengths.agg(F.max("value")).first()[0] or 1) / (1 - 0.9)
    return solve_expected_values(
        nodes, page_edges, tolerance / length_bound, max_passes, materializer
    )


def _propagate_probabilities(edges: DataFrame, probabilities: DataFrame) -> DataFrame:
    joined = null_safe_join(
        edges, probabilities.withColumnRenamed("id", "target"), ["target"]
    )
    target_probability = nvl("value", (col("target") == _CONVERTS).cast("double"))
    return joined.groupBy(col("source").alias("id")).agg(
        F.sum(col("p") * target_probability).alias("value")
    )
