"""Exact top-k inner product search over a vector-approximation file (VA-file).

The index stores vectors in blocks, both at full precision and quantized to 4-bit cells that bound
each component. The filter phase scans only the cells to bound every score (the negated distance),
which gives a lower bound on each query's kth score. The refine phase visits the blocks that can
still reach that threshold and reads their exact vectors, best bound first, until no remaining
vector can change the result.

Neither queries nor vectors are broadcast. A task gets one block and a bounded chunk of queries.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtally.llm.kernels import approximations as kernels
from tagtally.operators.ranking import top_n_per_group
from tagtally.operators.skew import with_group_stats
from tagtally.session import get_shuffle_partitions
from tagtally.storage import Workspace, materialize

# Each task holds a few BLOCK_VECTORS x CHUNK_QUERIES matrices in memory.
BLOCK_VECTORS = 4096
CHUNK_QUERIES = 256

# The inner product of two vectors fits in 64 bits if their squared norms are below this limit.
MAX_SQUARED_LENGTH = 2.0**62

_BLOCK_SCHEMA = (
    "block bigint, rows binary, cells binary, limits binary, ids binary, vectors binary"
)


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Convert each component x to the integer floor(``scale`` * x).

    Returns null if the vector is null, if any component is null or not finite, or if the norm is
    large enough that a score could overflow.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_length = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_length < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index of integer vectors, stored as numbered ``rows`` and packed ``blocks``."""

    rows: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, vectors: DataFrame, block_vectors: int = BLOCK_VECTORS
    ) -> "ApproximationFile":
        """Index every ``vector`` (see ``to_fixed_point``) by its ``vec_id``.

        Rows where either is null are dropped. Duplicate ids are kept as separate rows, and shorter
        vectors are zero-padded.
        """
        rows = materialize(
            vectors.select(
                col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
            )
            .withColumn("row", monotonically_increasing_id())
            .dropna()
        )
        block_count = max(1, math.ceil(rows.count() / block_vectors))
        blocks = (
            rows.withColumn("block", pmod(xxhash64("row"), lit(block_count)))
            .groupBy("block")
            .applyInArrow(kernels.build_block, _BLOCK_SCHEMA)
        )
        return cls(rows, materialize(blocks), block_count)

    def neighbours(
        self, is_query: Column, k: int, chunk: int = CHUNK_QUERIES
    ) -> DataFrame:
        """Run ``search`` for each indexed row whose ``vec_id`` matches, excluding self-matches."""
        return self._search(self.rows.filter(is_query), k, chunk)

    def search(
        self, queries: DataFrame, k: int, chunk: int = CHUNK_QUERIES
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring vectors per query, breaking ties by smaller id.

        Queries have a ``vec_id`` and a ``vector``, and are dropped if either is null. The result
        has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        numbered = queries.select(
            col("vec_id").cast("bigint"),
            col("vector").cast("array<bigint>"),
            (-1 - monotonically_increasing_id()).alias("row"),
        )
        return self._search(numbered.dropna(), k, chunk)

    def _search(self, queries: DataFrame, k: int, chunk: int) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        with Workspace() as workspace:
            queries = workspace.save(queries)
            block_ids = sequence(lit(0), lit(self.block_count - 1)).cast(
                "array<bigint>"
            )
            chunks = _chunk_queries(queries, lit(queries.count()), chunk)
            bounds = workspace.save(
                _apply_block_kernel(
                    chunks.withColumn("block", explode(block_ids)),
                    self.blocks.select("block", "rows", "cells", "limits"),
                    partial(kernels.scan_blocks, k=k),
                    "row bigint, block bigint, sure double, best double",
                )
            )

            thresholds = (
                bounds.groupBy("row")
                .agg(F.max("sure").alias("sure"))
                .join(queries, "row")
            )
            candidates = (
                bounds.drop("sure")
                .join(thresholds, "row")
                .filter(col("best") >= col("sure"))
            )
            candidates = with_group_stats(
                workspace.save(candidates), ["block"], ["row"], load=count("*")
            )
            matches = _apply_block_kernel(
                _chunk_queries(candidates, col("load"), chunk, "block"),
                self.blocks,
                partial(kernels.refine_blocks, k=k),
                "row bigint, query_id bigint, vec_id bigint, score bigint",
            )
            top_k = top_n_per_group(matches, ["row"], [desc("score"), "vec_id"], k)
            return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def _chunk_queries(
    queries: DataFrame, query_count: Column, chunk: int, *keys: str
) -> DataFrame:
    """Batch the ``query_count`` queries in each ``keys`` group into arrays of about ``chunk``."""
    chunk_id = pmod(F.hash("row"), greatest(ceil(query_count / chunk), lit(1)))
    return queries.groupBy(*keys, chunk_id.alias("chunk")).agg(
        collect_list(struct(*queries.columns)).alias("queries")
    )


def _apply_block_kernel(
    chunks: DataFrame, blocks: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Join each query chunk to its ``block`` and apply ``kernel``.

    Each block is shuffled once, regardless of how many chunks join to it. The partition count is
    fixed because Spark would coalesce partitions by byte size, which understates the compute cost.
    """
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    joined = chunks.repartition(num_partitions, "block").join(
        blocks.hint("merge"), "block"
    )
    return joined.mapInArrow(kernel, schema)
