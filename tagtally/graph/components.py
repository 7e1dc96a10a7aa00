"""Connected components and studio network detection."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sort_array,
)

from tagtally.functions.lists import (
    slice_after,
    coalesce_to_empty_array,
    distinct_non_empty,
)
from tagtally.graph.weighted import explode_bidirectional_edges
from tagtally.operators import kernels
from tagtally.operators.skew import with_group_stats
from tagtally.storage import ScratchTable, checkpoint

# Edges per block. A task holds at most twice this many in memory.
BLOCK_EDGES = 500_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest node (``root``).

    Each iteration partitions the edges into evenly sized blocks, splitting high-degree nodes
    across blocks, and finds the components within each block. The local roots become the next
    iteration's nodes, connected where their components share a node. Distances at least halve per
    iteration, so even long chains converge quickly. The final roots are then propagated back to
    the original nodes.
    """
    local_roots = partial(kernels.local_roots, block_rows=block_edges)
    node_type = edges.dtypes[0][1]
    root_tables = []
    while True:
        table = ScratchTable(
            edges.select(explode_bidirectional_edges(*edges.columns))
            .repartitionByRange("node", "neighbour")
            .sortWithinPartitions("node", "neighbour")
            .mapInArrow(local_roots, f"node {node_type}, root {node_type}")
            .groupBy("node")
            .agg(sort_array(collect_set("root")).alias("roots"))
        )
        root_tables.append(table)
        # A node has at most one root per block.
        edges = checkpoint(
            table.rows.select(
                col("roots")[0].alias("root"),
                explode(slice_after("roots", lit(0))).alias("rival"),
            ).distinct()
        )
        if edges.isEmpty():
            break

    *earlier_roots, roots = [
        table.rows.selectExpr("node", "roots[0] AS root") for table in root_tables
    ]
    for nodes in reversed(earlier_roots):
        roots = nodes.join(roots.toDF("root", "final"), "root", "left").select(
            "node", coalesce("final", "root").alias("root")
        )
    roots = checkpoint(roots)
    for table in root_tables:
        table.remove()
    return roots


def find_studio_networks(games: DataFrame) -> DataFrame:
    """Return each ``studio``, its ``network`` (connected by shared games) and the network size."""
    studios = distinct_non_empty(
        concat(
            coalesce_to_empty_array("developer"), coalesce_to_empty_array("publisher")
        )
    )
    # Connecting a game's studios to its minimum studio gives the same components as all pairs.
    edges = (
        games.select(studios.alias("studios"))
        .withColumn("smallest", array_min("studios"))
        .select("smallest", explode("studios").alias("studio"))
        .distinct()
    )
    members = connected_components(edges).toDF("studio", "network")
    return with_group_stats(members, ["network"], ["studio"], studios=count("*"))
