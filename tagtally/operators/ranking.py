"""Skew-resistant ranking and row numbering that never require a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from tagtally.operators.skew import broadcast_if_small, null_safe_join
from tagtally.storage import checkpoint


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task emits at most ``n`` rows
    per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number in ``output_col``, per group or globally if ``keys`` is empty.

    Rows are range-partitioned by the sort order and numbered within each partition. A group
    that spans partitions is then offset by its row count in the preceding ones. Only the first
    group in a partition can need an offset, so there is at most one offset row per partition.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    with_partition_id = checkpoint(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_partition_id.groupBy("_slice", *keys)
        .agg(count("*").alias("_rows"))
        .select("_slice", *keys, F.sum("_rows").over(preceding_window).alias("_shift"))
        .filter(col("_shift") > 0)
    )
    local_row_number = row_number().over(
        Window.partitionBy("_slice", *keys).orderBy(*order_by)
    )
    numbered = with_partition_id.withColumn(output_col, local_row_number.cast("bigint"))
    return (
        null_safe_join(numbered, broadcast(offsets), ["_slice", *keys], "left")
        .withColumn(output_col, col(output_col) + coalesce("_shift", lit(0)))
        .drop("_slice", "_shift")
    )


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater value in ``count_col``.

    Only the distinct counts are sorted. Counts that sum to N take fewer than sqrt(2N) distinct
    values, which is a few million for the largest catalog.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = checkpoint(
        df.groupBy(count_col)
        .agg(count("*").alias("_ties"))
        .select(
            count_col,
            (coalesce(F.sum("_ties").over(preceding_window), lit(0)) + 1).alias("rank"),
        )
    )
    return df.join(broadcast_if_small(ranks), count_col)
