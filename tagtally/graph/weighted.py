"""An undirected, weighted graph partitioned for message passing between neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
)

from tagtally.operators.skew import broadcast_if_small
from tagtally.session import choose_partition_count
from tagtally.storage import ScratchTable, checkpoint

# Nodes above this degree have their edges sharded across tasks to limit skew.
SHARD_LINKS = 10_000

# Minimum on-disk edge bytes per partition; smaller partitions are not worth the overhead.
MIN_PARTITION_BYTES = 4 << 20


def explode_bidirectional_edges(src_col: str, dst_col: str) -> Column:
    """Explode each edge into two (``node``, ``neighbour``) rows, one per direction."""
    return inline(
        array(
            struct(col(src_col).alias("node"), col(dst_col).alias("neighbour")),
            struct(col(dst_col).alias("node"), col(src_col).alias("neighbour")),
        )
    )


class WeightedGraph:
    """A graph built from ``edges`` (two endpoint columns and a weight). Use as a context manager.

    Edges are materialized and partitioned once, so each ``send`` shuffles only node values.
    ``nodes`` holds each ``node`` with its ``strength`` (weighted degree) and its number of
    ``shards``.
    """

    def __init__(self, edges: DataFrame, shard_links: int = SHARD_LINKS):
        self._table = ScratchTable(edges.toDF("one_end", "other_end", "weight"))
        self.links = self._table.rows
        directed_edges = self.links.select(
            explode_bidirectional_edges("one_end", "other_end"), "weight"
        )
        self.nodes = checkpoint(
            directed_edges.groupBy("node").agg(
                F.sum("weight").alias("strength"),
                ceil(count("*") / shard_links).cast("int").alias("shards"),
            )
        )
        totals = self.nodes.agg(count("*"), F.sum("strength"))
        self.node_count, self.total_strength = totals.first()

        hubs = self.nodes.filter("shards > 1").select("node", "shards")
        shard = pmod(F.hash("neighbour"), coalesce("shards", lit(1)))
        size_bytes = self._table.folder.usage().bytes
        num_partitions = choose_partition_count(
            edges.sparkSession, size_bytes // MIN_PARTITION_BYTES
        )
        self._arcs = (
            directed_edges.join(broadcast_if_small(hubs), "node", "left")
            .select("node", shard.alias("shard"), "neighbour", "weight")
            .repartition(num_partitions, "node", "shard")
            .sortWithinPartitions("node", "shard")
            .persist()
        )
        # Materialize the cache: the planner only sees its partitioning once it has been computed.
        self._arcs.count()

    def __enter__(self) -> "WeightedGraph":
        return self

    def __exit__(self, *_) -> None:
        self._arcs.unpersist()
        self._table.remove()

    def send(self, state: DataFrame, *exprs: str) -> DataFrame:
        """Send the values of the SQL expressions ``exprs`` from each node to its neighbours.

        ``state`` has one row per sender, with the columns ``node``, ``shards`` and any that
        ``exprs`` reference. Each output row has the receiving ``node``, the ``sender``, the edge
        ``weight`` and the message values.
        """
        messages = state.selectExpr(
            "node", "explode(sequence(0, shards - 1)) AS shard", *exprs
        )
        return (
            self._arcs.join(messages.hint("merge"), ["node", "shard"])
            .withColumnRenamed("node", "sender")
            .withColumnRenamed("neighbour", "node")
            .drop("shard")
        )
