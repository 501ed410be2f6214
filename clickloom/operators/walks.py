"""Expected total reward of an absorbing random walk on a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clickloom.relational import null_safe_join
from clickloom.runtime import Materializer

# Maximum number of previous search directions stored per node.
HISTORY_SIZE = 12


def solve_expected_values(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float,
    max_iterations: int,
    materialize: Materializer,
) -> DataFrame:
    """Solve for the `value` of each node `id`: its `gain` plus the expected value of the next node.

    `edges` carry a `flow` from a `source` to a `target`. A node's `weight` is its total outflow,
    along edges or out of the graph, and must be at least its inflow.

    Value iteration would need as many iterations as the walks are long. This uses the generalised
    conjugate residual (GCR) method instead: each iteration orthogonalises against the previous
    search directions and takes the step that minimises the residual. It stops once no residual
    exceeds `tolerance` in absolute value. A node from which no gain is reachable stays exactly
    zero.
    """
    state = nodes.select(
        "id", "weight", lit(0.0).alias("value"), col("gain").alias("residual")
    )
    residual = col("residual")
    effect = col("effect")
    history: list[int] = []
    for iteration in range(max_iterations):
        state = materialize(_with_residual_effect(state, edges))
        vector_cols = ["residual", "effect", *(f"effect_{i}" for i in history)]
        dot_products = [f"sum(weight * effect * {name})" for name in vector_cols]
        max_residual, residual_dot, norm_sq, *projections = state.selectExpr(
            "max(abs(residual))", *dot_products
        ).first()
        if (max_residual or 0) <= tolerance:
            return state.select("id", "value")

        ortho_norm_sq = norm_sq - sum(projection**2 for projection in projections)
        if ortho_norm_sq < 1e-6 * norm_sq:
            # Restart, because orthogonalising would leave mostly rounding error.
            history, projections, ortho_norm_sq = [], [], norm_sq
        direction, direction_effect = residual, effect
        for i, projection in zip(history, projections):
            direction -= projection * col(f"change_{i}")
            direction_effect -= projection * col(f"effect_{i}")
        history = history[1 - HISTORY_SIZE :]
        state = state.select(
            "id",
            "weight",
            (col("value") + residual_dot / ortho_norm_sq * direction).alias("value"),
            (residual - residual_dot / ortho_norm_sq * direction_effect).alias(
                "residual"
            ),
            (direction / ortho_norm_sq**0.5).alias(f"change_{iteration}"),
            (direction_effect / ortho_norm_sq**0.5).alias(f"effect_{iteration}"),
            *[f"{name}_{i}" for i in history for name in ("change", "effect")],
        )
        history.append(iteration)
    raise ArithmeticError(
        f"The equations are not within {tolerance:.1e} after {max_iterations} passes"
    )


def _with_residual_effect(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `effect`, the product of the system matrix and the residual vector."""
    targets = null_safe_join(
        edges, state.selectExpr("id AS target", "residual"), ["target"], "inner"
    )
    contributions = targets.selectExpr("source AS id", "flow * residual AS onward")
    rows = state.unionByName(contributions, allowMissingColumns=True)
    nodes = rows.groupBy("id").agg(
        *[expr(f"sum({name}) AS {name}") for name in rows.columns[1:]]
    )
    return nodes.withColumn("effect", expr("residual - nvl(onward, 0) / weight")).drop(
        "onward"
    )
