"""Block-wise application of a model table to rows that each look up a few of its entries.

A plain join would copy an entry for every row that references it. Instead, rows are partitioned
into blocks and each block receives one copy of every entry it needs, so a hot key costs no more
than any other within a block.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tagtally.operators.skew import HotKeys
from tagtally.session import get_shuffle_partitions
from tagtally.storage import Workspace

# Blocks shrink below the requested size by up to this factor if cores would otherwise be idle.
MAX_SHRINK_FACTOR = 16


class RowBlocks:
    """Materialized ``rows``, hashed by ``partition_key`` into blocks of about ``block_rows``.

    ``lookup_keys`` yields the model keys a row needs and must be aliased to the model's key column.
    If ``reused``, blocks are cached on the executors so each iteration shuffles only the model.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_key: str,
        lookup_keys: Column,
        block_rows: int,
        workspace: Workspace,
        reused: bool = True,
    ):
        spark = rows.sparkSession
        blocks_for_size = rows.count() / block_rows
        blocks_for_cores = min(
            2 * spark.sparkContext.defaultParallelism,
            blocks_for_size * MAX_SHRINK_FACTOR,
        )
        num_blocks = math.ceil(max(1, blocks_for_size, blocks_for_cores))
        self.rows = rows.withColumn(
            "block", pmod(xxhash64(partition_key), lit(num_blocks))
        )
        if reused:
            # Blocks are hash-partitioned, so extra partitions reduce collisions.
            partitioned = self.rows.repartition(
                min(2 * num_blocks, get_shuffle_partitions(spark)), "block"
            )
            self.rows = workspace.cache(partitioned.sortWithinPartitions("block"))
        self._needs = workspace.save(self.rows.select("block", lookup_keys).distinct())
        self._hot = HotKeys.of(self._needs, self._needs.columns[1])

    def parts(self, model: DataFrame) -> DataFrame:
        """Return the model entries each block needs, spreading hot keys across many tasks."""
        return self._hot.join(self._needs, model, "block")

    def apply(
        self, kernel: Callable, model: DataFrame, schema: str, *args
    ) -> DataFrame:
        """Call ``kernel`` with each block's rows, its ``model`` entries and any extra ``args``."""
        return (
            self.rows.groupBy("block")
            .cogroup(self.parts(model).groupBy("block"))
            .applyInArrow(lambda rows, entries: kernel(rows, entries, *args), schema)
        )
