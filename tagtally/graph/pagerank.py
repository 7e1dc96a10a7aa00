"""Weighted PageRank of an undirected graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagtally.graph.weighted import WeightedGraph
from tagtally.storage import checkpoint

MAX_PASSES = 200


def pagerank(
    graph: WeightedGraph, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with relative error at most ``tolerance``.

    The scores solve ``score - damping * inflow(score) = (1 - damping) / nodes``. In an undirected
    graph this system is symmetric once each node is weighted by 1 / strength, so the conjugate
    gradient method solves it in far fewer iterations than power iteration. The Chronopoulos and
    Gear (1989) variant used here needs one pass over the edges and one reduction per iteration.
    Scores are updated along the search direction (``heading``), and residuals along its product
    with the system matrix (``drift``).
    """
    if graph.node_count == 0:
        return graph.nodes.selectExpr("node", "0D AS score")
    restart_prob = (1 - damping) / graph.node_count
    state = graph.nodes.selectExpr(
        "*",
        "0D AS score",
        f"{restart_prob}D AS residual",
        "0D AS heading",
        "0D AS drift",
    )
    state_aggs = [F.max(name).alias(name) for name in state.columns if name != "node"]
    residual_matvec = f"(residual - {damping}D * inflow)"

    norm_sq = alpha = math.inf
    for _ in range(MAX_PASSES):
        state = checkpoint(
            graph.send(state, "residual / strength AS flow")
            .selectExpr("node", "flow * weight AS inflow")
            .unionByName(state, allowMissingColumns=True)
            .groupBy("node")
            .agg(expr("sum(inflow) AS inflow"), *state_aggs)
        )
        new_norm_sq, curvature, max_residual = state.selectExpr(
            "sum(residual * residual / strength)",
            f"sum(residual * {residual_matvec} / strength)",
            "max(abs(residual))",
        ).first()
        # The error solves the same system as the score, with the residual in place of the restart
        # probability, so this check bounds every node's relative error.
        if max_residual <= tolerance * restart_prob:
            return state.select("node", "score")

        beta = new_norm_sq / norm_sq
        norm_sq = new_norm_sq
        alpha = new_norm_sq / (curvature - beta * new_norm_sq / alpha)
        state = state.selectExpr(
            "* EXCEPT (heading, drift, inflow)",
            f"residual + {beta}D * heading AS heading",
            f"{residual_matvec} + {beta}D * drift AS drift",
        ).selectExpr(
            "* EXCEPT (score, residual)",
            f"score + {alpha}D * heading AS score",
            f"residual - {alpha}D * drift AS residual",
        )
    raise RuntimeError(f"PageRank did not converge in {MAX_PASSES} passes")
