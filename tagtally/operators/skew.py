"""Skew-aware joins and aggregations for data where one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tagtally.session import get_shuffle_partitions

# Number of salt values per group. Adaptive query execution splits partitions further if needed.
SALTS = 64

# A key is hot if its row count exceeds both this minimum and half an average shuffle partition.
HOT_KEY_ROWS = 256

# Target rows per task when repartitioning by key. Larger groups are not repartitioned.
TASK_ROWS = 100_000

# Number of hash buckets used to estimate group sizes. Bounds the list of skewed buckets.
SIZE_BUCKETS = 1 << 16

BROADCAST_BYTES = 32 << 20

# Maximum Bloom filter size in 64-bit words, which keeps it small enough to broadcast.
FILTER_WORDS = 1 << 19

# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns ``keys`` with null-safe equality (inner, left, semi or anti)."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter on the columns of ``keys``, without shuffling them.

    All matching rows are kept. The filter size is bounded, so more keys mean more false positives.
    """
    key_hash = xxhash64(
        *[col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", key_hash).selectExpr(
            "*",
            f"pmod(shiftright(_key, 12), {FILTER_WORDS}) AS _word",
            "shiftleft(1L, int(_key & 63)) | shiftleft(1L, int(shiftright(_key, 6) & 63)) AS _bits",
        )

    bitset = with_bloom_bits(keys).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    matches = (
        with_bloom_bits(rows)
        .join(broadcast(bitset), "_word")
        .filter("(_set & _bits) = _bits")
    )
    return matches.select(rows.columns)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **stats: Column
) -> DataFrame:
    """Add aggregates grouped by ``keys`` to every row, using a salted join.

    A window function would shuffle each group into a single task. Instead, rows are salted on
    ``salt_cols``, which should vary within a group, and the aggregates are replicated only to the
    salts present in that group. This distributes large groups at no extra cost for small ones.
    ``rows`` is read twice, from its last shuffle if it has one.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_cols), lit(SALTS)))
    salted_stats = (
        salted.groupBy(*keys)
        .agg(
            collect_set("_salt").alias("_salts"),
            *[stat.alias(name) for name, stat in stats.items()],
        )
        .withColumn("_salt", explode("_salts"))
    )
    return null_safe_join(salted, salted_stats, [*keys, "_salt"]).drop(
        "_salt", "_salts"
    )


def detect_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a predicate matching all rows of skewed groups, and the count of unmatched rows."""
    bucket = pmod(xxhash64(*keys), lit(SIZE_BUCKETS))
    bucket_sizes = rows.groupBy(bucket.alias("bucket")).count()
    skewed_bucket = when(col("count") > TASK_ROWS, col("bucket"))
    row_counts = dict(bucket_sizes.groupBy(skewed_bucket).agg(F.sum("count")).collect())
    unskewed_count = row_counts.pop(None, 0)
    return (bucket.isin(list(row_counts)) if row_counts else lit(False)), unskewed_count


def split_by_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into unskewed groups, repartitioned by ``keys``, and the skewed remainder.

    The partition count scales to bound partition size, and aggregating the unskewed rows by these
    keys needs no further shuffle. Skewed rows keep their partitioning. Detecting skew requires one
    scan of the key columns.
    """
    is_skewed, unskewed_count = detect_skew(rows, keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            2,
            unskewed_count / TASK_ROWS,
            min(cores, cores * unskewed_count / TASK_ROWS),
        )
    )
    return rows.filter(~is_skewed).repartition(num_partitions, *keys), rows.filter(
        is_skewed
    )


def aggregate_with_skew_handling(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn`` to skewed and unskewed rows separately and union the results.

    ``aggregate_fn`` must process each group of ``keys`` independently. Intended for aggregations
    that explode arrays: small groups are shuffled once, before the explode, while large groups use
    map-side partial aggregation so that none has to fit in a single task.
    """
    unskewed, skewed = split_by_skew(rows, keys)
    return aggregate_fn(unskewed).unionByName(aggregate_fn(skewed))


class HotKeys:
    """Salts hot join keys, giving each a number of salts proportional to its row count.

    ``key_counts`` has one row per value of ``key``, with its row count in ``count_col``. At most
    two keys per shuffle partition can be hot, so the hot key list is always safe to broadcast.
    """

    def __init__(self, key_counts: DataFrame, key: str, count_col: str):
        spark = key_counts.sparkSession
        target_rows = key_counts.agg(F.sum(count_col)).scalar() / (
            2 * get_shuffle_partitions(spark)
        )
        num_salts = ceil(
            col(count_col) / greatest(target_rows, lit(HOT_KEY_ROWS))
        ).cast("int")
        hot_keys = key_counts.select(
            xxhash64(key).alias("_hot"), num_salts.alias("_salts")
        ).filter("_salts > 1")
        arrow_table = hot_keys.toArrow()
        self.key = key
        self._hot = (
            broadcast(spark.createDataFrame(arrow_table))
            if arrow_table.num_rows
            else None
        )

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect the hot values of ``key``. Requires one scan of ``rows``."""
        return cls(rows.groupBy(key).agg(count("*").alias("_rows")), key, "_rows")

    def scatter(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign each row one of its key's ``salt`` values by hashing ``salt_cols``."""
        salt = pmod(F.hash(*salt_cols), "_salts")
        return self._with_salt_count(rows).withColumn("salt", salt).drop("_salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        salts = sequence(lit(0), col("_salts") - 1)
        return (
            self._with_salt_count(lookup)
            .withColumn("salt", explode(salts))
            .drop("_salts")
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, *salt_cols: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join (inner, left, semi or anti) that distributes hot keys across tasks."""
        salted = self.scatter(rows, *salt_cols)
        return salted.join(self.replicate(lookup), [self.key, "salt"], how).drop("salt")

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        if self._hot is None:
            return rows.withColumn("_salts", lit(1))
        joined = rows.join(self._hot, xxhash64(self.key) == col("_hot"), "left")
        return joined.withColumn("_salts", coalesce("_salts", lit(1))).drop("_hot")


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its estimated size is at most ``limit`` bytes.

    This avoids shuffling the other side of a join. Larger inputs are returned unchanged and use a
    shuffle join. Estimating the size triggers a job, so ``rows`` should be cached.
    """
    row_bytes = f"octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}"
    total_bytes = rows.selectExpr(f"sum({row_bytes})").first()[0]
    return broadcast(rows) if (total_bytes or 0) <= limit else rows
