"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from clickloom.relational import (
    explode_structs,
    null_safe_join,
    named_struct,
    with_group_aggregates,
)
from clickloom.runtime import materialize, scratch_folder
from clickloom.sources.parquet import write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node in its `component`.

    Contracts the graph until no edges remain: each node is labeled with the lowest-ranked node among
    itself and its neighbors, and self-loops are dropped. Randomizing the ranks on each iteration
    shrinks the graph geometrically, so even a long chain converges in O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    # Write each iteration to Parquet. A checkpoint would propagate its size estimate to the next
    # iteration, and the estimates multiply until computing them takes longer than the iteration.
    with scratch_folder(edges.sparkSession, "components") as scratch:
        label_mappings = []
        for iteration in count():
            edges = write_and_reload(
                edges.select("a", "b"), f"{scratch.path}/edges-{iteration}"
            )
            if label_mappings and edges.isEmpty():
                break
            labels = write_and_reload(
                _label_by_first_neighbor(edges, iteration),
                f"{scratch.path}/names-{iteration}",
            )
            label_mappings.append(labels)
            edges = _contract_edges(edges, labels)
        # Compose the mappings from last (smallest) to first, so that most joins are small.
        final_labels = materialize(reduce(_compose_labels, reversed(label_mappings)))
    return with_group_aggregates(final_labels, ["name"], component=F.min("node")).drop(
        "name"
    )


def _label_by_first_neighbor(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        # The first iteration uses the natural order, which collapses a star onto its smallest node.
        rank = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return named_struct(rank=rank, name=node_col)

    neighbors = edges.select(
        explode_structs(
            [named_struct(node="a", other="b"), named_struct(node="b", other="a")]
        )
    )
    min_sort_key = F.min(least(sort_key("node"), sort_key("other")))
    return neighbors.groupBy("node").agg(min_sort_key["name"].alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labeled = null_safe_join(
            edges, labels.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = labeled.drop(endpoint).withColumnRenamed("name", endpoint)
    normalized_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized_edges.filter(col("a") != col("b")).distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the label mapping equivalent to applying `earlier` and then `later`."""
    joined = null_safe_join(
        earlier, later.selectExpr("node AS name", "name AS new_name"), ["name"]
    )
    return joined.select("node", coalesce("new_name", "name").alias("name"))
