"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from tagtally.graph.components import connected_components
from tagtally.graph.weighted import WeightedGraph
from tagtally.operators.skew import with_group_stats
from tagtally.storage import ScratchTable, checkpoint

# Local moving stops when an iteration's expected or actual modularity gain is below this.
MIN_GAIN = 1e-3

# A node moves only if its gain exceeds this fraction of its strength. Otherwise, many nodes with
# negligible gains could join the same community simultaneously and reduce modularity.
MIN_NODE_GAIN = 0.01


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``community`` and best ``choice``, with the modularity and expected gain."""

    table: ScratchTable
    modularity: float
    promised_gain: float


def detect_communities(graph: WeightedGraph) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled by its smallest node.

    Nodes only join a neighbour's community, so a community never spans connected components.
    """
    if graph.node_count == 0:
        return graph.nodes.select("node", col("node").alias("community"))
    members, modularity = _run_louvain(graph)
    if modularity < 0:
        # Fall back to connected components, whose modularity is never negative.
        return connected_components(graph.links.drop("weight")).toDF(
            "node", "community"
        )
    labelled = with_group_stats(
        members, ["community"], ["node"], smallest=F.min("node")
    )
    return labelled.select("node", col("smallest").alias("community"))


def _run_louvain(graph: WeightedGraph) -> tuple[DataFrame, float]:
    """Run local moving to convergence, then collapse communities into nodes and recurse."""
    current = initial = _evaluate_assignment(
        graph, graph.nodes.withColumn("community", col("node"))
    )
    gain = math.inf
    while min(gain, current.promised_gain) >= MIN_GAIN:
        updated = _move_nodes(graph, current)
        gain = updated.modularity - current.modularity
        current.table.remove()
        current = updated

    members = checkpoint(current.table.rows.select("node", "community"))
    current.table.remove()
    if current.modularity - initial.modularity < MIN_GAIN:
        return members, current.modularity

    community_edges = (
        graph.links.join(members.toDF("one_end", "one"), "one_end")
        .join(members.toDF("other_end", "other"), "other_end")
        .groupBy(least("one", "other"), greatest("one", "other"))
        .agg(F.sum("weight"))
    )
    with WeightedGraph(community_edges) as coarse_graph:
        coarse_members, modularity = _run_louvain(coarse_graph)
    members = members.toDF("node", "part").join(
        coarse_members.toDF("part", "community"), "part"
    )
    return checkpoint(members.drop("part")), modularity


def _move_nodes(
    graph: WeightedGraph, assignment: _CommunityAssignment
) -> _CommunityAssignment:
    """Move nodes to their chosen communities and return the new assignment.

    All moves are applied at once if that improves modularity enough. Simultaneous moves can cancel
    out, so the fallback applies only moves that have the highest gain for both their source and
    target communities. The gains of those moves are exactly additive.
    """
    nodes = assignment.table.rows
    all_moved = _evaluate_assignment(
        graph, nodes.withColumn("community", col("choice"))
    )
    if all_moved.modularity >= assignment.modularity + MIN_GAIN / 2:
        return all_moved
    all_moved.table.remove()

    best_moves = (
        nodes.filter("choice != community")
        .withColumn("touched", explode(array("community", "choice")))
        .groupBy("touched")
        .agg(F.max(struct("gain", xxhash64("node"), "node"))["node"].alias("node"))
        .groupBy("node")
        .agg(count("*").alias("approvals"))
    )
    new_community = when(col("approvals") == 2, col("choice")).otherwise(
        col("community")
    )
    return _evaluate_assignment(
        graph,
        nodes.join(best_moves, "node", "left").withColumn("community", new_community),
    )


def _evaluate_assignment(
    graph: WeightedGraph, members: DataFrame
) -> _CommunityAssignment:
    """Compute an assignment's modularity and find each node's best neighbouring community.

    A community's ``volume`` is the total strength of its nodes. Its score for a node is the weight
    of the edges between them (``tie``) minus the weight expected in a random graph.
    """
    members = members.selectExpr("node", "strength", "shards", "community")
    members = with_group_stats(
        members, ["community"], ["node"], volume=F.sum("strength")
    )
    members = checkpoint(members)
    strength_fraction = f"strength / {graph.total_strength}"

    # A singleton only joins a community with a greater (volume, ID), so two singletons never swap.
    is_candidate = """option != community
        AND (volume > strength OR (option_volume, option) > (volume, community))"""
    move_score = f"tie - {strength_fraction} * option_volume"
    stay_score = f"own_tie - {strength_fraction} * (volume - strength)"
    table = ScratchTable(
        graph.send(members, "community AS option", "volume AS option_volume")
        .groupBy("node", "option", "option_volume")
        .agg(
            expr("sum(if(sender = node, 0, weight)) AS tie"),
            expr("sum(if(sender = node, weight, 0)) AS self_tie"),
        )
        .join(members, "node")
        .groupBy(members.columns)
        .agg(
            expr("sum(if(option = community, tie, 0)) AS own_tie"),
            expr("sum(self_tie) AS self_tie"),
            expr(
                f"max(if({is_candidate}, struct({move_score} AS worth, option), null)) AS best"
            ),
        )
        .selectExpr("*", f"best.worth - ({stay_score}) AS gain")
        .selectExpr(
            "* EXCEPT (own_tie, self_tie, best)",
            f"if(gain > {MIN_NODE_GAIN} * strength, best.option, community) AS choice",
            f"own_tie + self_tie - {strength_fraction} * volume AS surplus",
        )
    )
    totals = table.rows.selectExpr(
        "sum(surplus)", "sum(if(choice = community, 0, gain))"
    )
    surplus, gain = totals.first()
    return _CommunityAssignment(
        table, surplus / graph.total_strength, 2 * gain / graph.total_strength
    )
