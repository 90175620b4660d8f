"""Graph algorithms for record linkage and referral analysis: connected components and PageRank."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from casewatch.workspace import broadcast_if_small, materialize

STEPS_PER_CHECKPOINT = 8
LINKS_PER_TASK = 1_000_000

_FLOWS = [f"flow_{step}" for step in range(STEPS_PER_CHECKPOINT + 1)]


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each node with the smallest node in its connected component, given undirected edges (`a`, `b`).

    Returns the `within` columns, node and component, omitting each component's root node.
    Edges with different non-null `within` values belong to separate graphs. Alternates the large-star
    and small-star steps of Kiveris et al. (2014), which shorten long chains geometrically and
    never collect a node's full adjacency list.
    """
    links = edges.filter("a <> b").selectExpr(
        *within, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        links = materialize(links.distinct())
        if _is_star_forest(links, within):
            return links.toDF(*within, "node", "component")
        links = _small_star(_large_star(links, within), within)


def _lowest_neighbours(links: DataFrame, within: Sequence[str]) -> DataFrame:
    return links.groupBy(*within, "high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace the lower endpoint of each link with that node's lowest neighbour."""
    # Materialize first: AQE can only split a hub's skewed partition if the other join side is not a pending aggregate.
    lowest_neighbours = materialize(
        _lowest_neighbours(links, within)
    ).withColumnRenamed("high", "low")
    return links.join(lowest_neighbours, [*within, "low"], "left").selectExpr(
        *within, "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Link each node and all its lower neighbours to its lowest neighbour."""
    joined = links.join(_lowest_neighbours(links, within), [*within, "high"])
    return joined.selectExpr(
        *within, "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(links: DataFrame, within: Sequence[str]) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = links.selectExpr(
        *within, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    has_extra_links = expr("count(*) > 1 AND any(is_high) AS tangled")
    return (
        endpoints.groupBy(*within, "node")
        .agg(has_extra_links)
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges (origin, destination, weight) between them.

    Dangling nodes distribute their score over all nodes which, like teleportation, adds the same amount
    to every node. Each node therefore starts with a flow of 1, each step propagates the damped flow along the
    edges, and scores are the accumulated flows, normalized to sum to 1. The residual flow bounds the
    total error, and iteration stops once that bound is within `tolerance`. Each step uses one task per
    `LINKS_PER_TASK` links.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    nodes = nodes.select("node").distinct()
    outflow = edges.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(outflow, "origin").selectExpr(
        "origin AS node", "destination", "weight / outflow AS share"
    )
    # Zero-weight self-loops carry each node's earlier flows forward and preserve nodes with no incoming edges.
    links = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))
    n_links = links.count()
    links = broadcast_if_small(links, n_links)
    n_tasks = n_links // LINKS_PER_TASK + 1
    state = nodes.selectExpr("node", "0D AS score", f"1D AS {_FLOWS[0]}")
    while True:
        # Materializing gives every iteration the same query plan, so Spark compiles the generated code only once.
        state = materialize(state)
        for step in range(STEPS_PER_CHECKPOINT):
            state = _propagate_flow(state.coalesce(n_tasks), step, links, damping)
        state, total_score, residual_norm = _update_scores(
            materialize(state).coalesce(n_tasks)
        )
        if residual_norm <= tolerance * (1 - damping) * total_score:
            return state.select("node", (col("score") / total_score).alias("score"))


def _propagate_flow(
    state: DataFrame, step: int, links: DataFrame, damping: float
) -> DataFrame:
    passthrough_exprs = [
        f"max(IF(node = destination, {name}, NULL)) AS {name}"
        for name in ["score", *_FLOWS[: step + 1]]
    ]
    next_flow_sql = f"{damping}D * sum({_FLOWS[step]} * share) AS {_FLOWS[step + 1]}"
    next_state = (
        state.join(links, "node")
        .groupBy("destination")
        .agg(*map(expr, [*passthrough_exprs, next_flow_sql]))
    )
    return next_state.withColumnRenamed("destination", "node")


def _update_scores(state: DataFrame) -> tuple[DataFrame, float, float]:
    """Add the flows to the scores and return the new state, the total score and the L1 norm of the residual flow.

    Any combination of the flows with weights summing to 1 is a valid residual. The least-squares combination mostly
    cancels cyclic flow (reduced rank extrapolation; Sidi 2008). It is used only if its norm is smaller than that of
    the last flow alone, so convergence is never slower than the rate guaranteed by the damping factor.
    """
    candidates = []
    for weights in (np.eye(len(_FLOWS))[-1], _min_residual_weights(state)):
        candidates.append(
            (
                f"score + {_weighted_flow_sql(1 - np.cumsum(weights))}",
                _weighted_flow_sql(weights),
            )
        )
    totals = state.selectExpr(
        *(
            f"array(nvl(sum(abs({residual_sql})), 0), nvl(sum({score_sql}), 0))"
            for score_sql, residual_sql in candidates
        )
    )
    (residual_norm, total_score), (score_sql, residual_sql) = min(
        zip(totals.first(), candidates)
    )
    return (
        state.selectExpr(
            "node", f"{score_sql} AS score", f"{residual_sql} AS {_FLOWS[0]}"
        ),
        total_score,
        residual_norm,
    )


def _min_residual_weights(state: DataFrame) -> np.ndarray:
    dot_products_sql = ", ".join(
        f"nvl(sum({flow_a} * {flow_b}), 0)" for flow_a in _FLOWS for flow_b in _FLOWS
    )
    gram_matrix = np.reshape(
        state.selectExpr(f"array({dot_products_sql})").first()[0], (len(_FLOWS), -1)
    )
    # Ridge regularization keeps the system solvable when flows are nearly collinear or have decayed to zero.
    weights = np.linalg.solve(
        gram_matrix + np.diag(1e-13 * gram_matrix.diagonal() + 1e-200),
        np.ones(len(_FLOWS)),
    )
    return weights / weights.sum()


def _weighted_flow_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight}D * {flow}" for weight, flow in zip(weights.tolist(), _FLOWS)
    )
