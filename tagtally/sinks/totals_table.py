"""Running totals stored only in their result table, as bucketed Parquet."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when, zeroifnull

from tagtally.session import get_shuffle_partitions
from tagtally.sinks.batch_table import WRITE_OPTIONS, BatchTable, Part
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.storage import Folder

# Maximum first-batch rows per bucket, used to choose the bucket count of a new table.
BUCKET_ROWS = 250_000

# A hash join cannot spill, so batches with more rows per bucket than this use a sort-merge join.
HASHED_ROWS = 1_000_000

# Batches up to this many rows may have few enough lookup keys for Parquet page pruning.
SMALL_BATCH_ROWS = 50_000

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Stop Spark from shuffling a table bucketed by a subset of the join keys, sorting a single-bucket
# task by bucket ID, and probing the small first-level aggregation hash map for every key.
BUCKET_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    _OPEN_FILES: "2",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

_BUCKETS_PREFIX = "buckets_"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table and drop it on exit. Bucketing requires a named table."""
    name = f"tagtally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class _BucketedLog(BatchTable):
    """A batch table with every part split into ``buckets`` buckets by ``_hash``, if set."""

    def __init__(self, *args):
        super().__init__(*args)
        markers = [
            name for name in self.folder.names() if name.startswith(_BUCKETS_PREFIX)
        ]
        self.buckets = (
            int(markers[0].removeprefix(_BUCKETS_PREFIX)) if markers else None
        )

    def choose_buckets(self, num_buckets: int) -> None:
        """Set the bucket count, unless it is already set or the table has been written to."""
        if self.buckets is None and self.last_batch is None:
            (self.folder / f"{_BUCKETS_PREFIX}{num_buckets}").create()
            self.buckets = num_buckets

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts or not self.buckets:
            return super().scan(parts)
        pattern = f"{self.folder.uri()}/{{{','.join(part.name for part in parts)}}}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _write(self, rows: DataFrame, target: Folder) -> None:
        if not self.buckets:
            return super()._write(rows, target)
        writer = rows.write.options(**WRITE_OPTIONS).bucketBy(self.buckets, "_hash")
        if rows.sparkSession.conf.get(_OPEN_FILES) == "0":
            # The writer's sort by bucket ID would otherwise lose the row order.
            writer = writer.sortBy("_hash")
        with _temporary_table_name(self.spark) as name:
            writer.saveAsTable(name, "parquet", path=target.uri())


class TotalsTable(KeyedTable):
    """A keyed table that accumulates batches into running totals in the ``count`` column.

    The table is bucketed by the hash of the first of its ``keys``. Each batch is co-partitioned
    with the buckets, so the join scans the stored totals in bulk without shuffling them. For large
    batches this is much cheaper than per-key state store access.
    """

    _log_type = _BucketedLog

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, keys, lookup_by=keys[:1], **options)

    def dealt(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Add the lookup key's ``_hash`` to ``rows`` and repartition them as ``add`` requires.

        The rows may still be packed into arrays. See ``add`` for ``max_rows``.
        """
        num_buckets = max(
            get_shuffle_partitions(rows.sparkSession), math.ceil(max_rows / BUCKET_ROWS)
        )
        self.log.choose_buckets(num_buckets)
        return rows.withColumn("_hash", self._hash).repartition(
            self.log.buckets or num_buckets, "_hash"
        )

    def add(self, increments: DataFrame, batch: int, max_rows: int) -> None:
        """Add ``increments``, partitioned by ``dealt``, to each key's ``count`` and upsert it.

        ``max_rows`` is an upper bound on the number of increments and only affects the query plan.
        Replays are idempotent because they start from the totals before ``batch``.
        """
        keys = ["_hash", *self.keys]
        stored = self.log.read(before=batch)
        if max_rows <= SMALL_BATCH_ROWS and (page_filter := self._pages_of(increments)):
            stored = stored.filter(page_filter)
        batch_counts = increments.groupBy(keys).agg(F.sum("count").alias("count"))
        use_hash_join = max_rows <= HASHED_ROWS * (self.log.buckets or 1)
        previous_count = max_by(when(~col("_deleted"), col("old.count")), "_batch")
        totals = (
            batch_counts.hint("shuffle_hash" if use_hash_join else "merge")
            .alias("new")
            .join(stored.alias("old"), self._same_key(), "left")
            .groupBy([f"new.`{key}`" for key in keys])
            .agg((F.max("new.count") + zeroifnull(previous_count)).alias("count"))
        )
        self.upsert(totals, batch)

    def last_changes(self) -> DataFrame:
        """Return the totals written by the latest batch."""
        return self.log.scan(self.log.parts()[-1:]).select(*self.keys, "count")

    def _same_key(self) -> list[Column]:
        """Build null-safe join conditions that compare strings only when their hashes match."""
        new, old = (
            [col(f"{side}.`{key}`") for key in self.keys] for side in ("new", "old")
        )
        hash_conditions = [
            col("new._hash") == col("old._hash"),
            F.hash(new[-1]) == F.hash(old[-1]),
        ]
        return hash_conditions + [
            coalesce(a == b, a.isNull() & b.isNull()) for a, b in zip(new, old)
        ]

    def _pages_of(self, lookup_df: DataFrame) -> str | None:
        return super()._pages_of(lookup_df.select(self._lookup_keys).distinct())

    def _merge(self, parts: Sequence[Part]) -> DataFrame:
        latest_values = [
            max_by(name, "_batch").alias(name)
            for name in ("count", "_deleted", "_batch")
        ]
        return self.log.scan(parts).groupBy("_hash", *self.keys).agg(*latest_values)

    def _arranged(self, merged: DataFrame) -> DataFrame:
        return merged.sortWithinPartitions("_hash")
