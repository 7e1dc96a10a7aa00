"""Upserts by key on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, max_by
from pyspark.sql.types import ArrayType

from tagtally.operators.skew import broadcast_if_small, bloom_prefilter, null_safe_join
from tagtally.sinks.batch_table import (
    INITIAL_BATCH,
    RETENTION_SECONDS,
    BatchTable,
    Part,
)

# A table is compacted when a read would have to merge this many parts.
MAX_PARTS = 16

# Maximum number of keys pushed down to the Parquet reader. More would touch most pages anyway.
PUSHED_KEYS = 2048


def _filter_active_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _deleted").drop("_deleted", "_batch", "_hash")


class KeyedTable:
    """A merge-on-read table with one row per value of ``keys``, using null-safe key equality.

    An upsert writes only the changed rows, so its cost is independent of table size. Reads return
    the latest row for each key, and parts are compacted as they accumulate.
    Files are sorted by a hash of the lookup columns (``lookup_by``, defaulting to ``keys``), so
    lookups can use Parquet page statistics for data skipping.
    """

    _log_type = BatchTable

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
        retention: float = RETENTION_SECONDS,
        lookup_by: Sequence[str] = (),
    ):
        log_schema = f"{schema}, _deleted boolean, _batch bigint, _hash int"
        self.log = self._log_type(spark, path, log_schema, retention)
        self.keys = list(keys)
        self._lookup_keys = list(lookup_by or keys)
        self._typed_keys = [
            col(key).cast(self.log.schema[key].dataType) for key in self._lookup_keys
        ]
        self._hash = F.hash(*self._typed_keys)
        self.max_parts = max_parts
        self._key_columns = [col(key) for key in keys]
        self._newest_values = [
            max_by(name, "_batch").alias(name)
            for name in self.log.schema.names
            if name not in keys
        ]

    def initialize(self, rows: DataFrame) -> None:
        """Load ``rows`` as the initial data, unless the table was already written."""
        if self.log.last_batch is None:
            self.upsert(rows, INITIAL_BATCH)

    def upsert(
        self, rows: DataFrame, batch: int | None = None, delete_if: str = "false"
    ) -> None:
        """Atomically upsert ``rows``, which must have unique keys.

        Rows matching the SQL predicate ``delete_if`` delete their keys instead. Streaming jobs
        pass their batch ID as ``batch`` so that a replay replaces the previous attempt.
        """
        next_batch = 0 if self.log.last_batch is None else self.log.last_batch + 1
        batch = next_batch if batch is None else batch
        if batch > next_batch:
            raise ValueError(
                f"cannot write batch {batch} to {self.log.folder.path}, which lacks batch "
                f"{next_batch}: a new output location needs a new checkpoint"
            )
        if batch == next_batch and len(self.log.parts()) >= self.max_parts:
            self._compact()
        log_df = rows.selectExpr(
            "*", f"({delete_if}) IS TRUE AS _deleted", f"{batch} AS _batch"
        )
        self.log.append(
            log_df.withColumn("_hash", self._hash).sortWithinPartitions("_hash"), batch
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return _filter_active_rows(self._merge(self.log.parts(before)))

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose keys appear in ``lookup_df``, which should be cached.

        Small key sets read only a few pages per file. Larger sets require a full scan, which
        filters out all non-matching keys if the set can be broadcast, and most of them otherwise.
        """
        parts = self.log.parts(before)
        df = self.log.scan(parts)
        if parts:
            keys = lookup_df.select(self._lookup_keys)
            if predicate := self._pages_of(keys):
                df = null_safe_join(
                    df.filter(predicate), keys, self._lookup_keys, "semi"
                )
            else:
                df = self._matching(parts, keys)
        return _filter_active_rows(self._newest_per_key(df) if len(parts) > 1 else df)

    def _pages_of(self, lookup_df: DataFrame) -> str | None:
        """Return a pushdown predicate for the lookup keys, or ``None`` if there are too many."""
        hashes = [
            str(row[0]) for row in lookup_df.select(self._hash).take(PUSHED_KEYS + 1)
        ]
        if len(hashes) > PUSHED_KEYS:
            return None
        # Files written by earlier versions have no hashes and are read in full.
        return f"_hash IS NULL OR _hash IN ({', '.join(hashes) or 'NULL'})"

    def _matching(self, parts: Sequence[Part], keys: DataFrame) -> DataFrame:
        """Return rows matching a large set of ``keys``. Superseded versions may be omitted."""
        df = self.log.scan(parts)
        is_update_heavy = sum(map(self.log.size, parts[1:])) > self.log.size(parts[0])
        if is_update_heavy and any(
            isinstance(field.dataType, ArrayType) for field in df.schema
        ):
            # Arrays are expensive to shuffle, so find the latest versions from the keys alone.
            grouped = bloom_prefilter(df, keys).groupBy(self._key_columns)
            df = bloom_prefilter(df, grouped.agg(F.max("_batch").alias("_batch")))
        if (broadcast_keys := broadcast_if_small(keys)) is not keys:
            return null_safe_join(df, broadcast_keys, self._lookup_keys, "semi")
        # Unlike a null-safe join, this window leaves the rows partitioned by their keys.
        has_match = bool_or(isnull("_batch")).over(
            Window.partitionBy(*self._lookup_keys)
        )
        return (
            bloom_prefilter(df, keys)
            .unionByName(keys.select(self._typed_keys), allowMissingColumns=True)
            .withColumn("_wanted", has_match)
            .filter("_wanted AND _batch IS NOT NULL")
            .drop("_wanted")
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self._key_columns).agg(*self._newest_values)

    def _merge(self, parts: Sequence[Part]) -> DataFrame:
        """Return the latest row for each key in ``parts``, including tombstones."""
        if len(parts) <= 1:
            return self.log.scan(parts)
        base_part, *delta_parts = parts
        if self.log.size(base_part) <= sum(map(self.log.size, delta_parts)):
            return self._newest_per_key(self.log.scan(parts))
        # Anti-join the large base part, which avoids shuffling it when the deltas are small.
        delta_keys = self.log.scan(delta_parts).select(self._key_columns)
        unchanged_df = null_safe_join(
            self.log.scan([base_part]), delta_keys, self.keys, "anti"
        )
        return unchanged_df.unionByName(self._merge(delta_parts))

    def _compact(self) -> None:
        parts = self.log.parts_to_merge()
        merged_df = self._merge(parts)
        if parts == self.log.parts():
            merged_df = merged_df.filter("NOT _deleted")
        self.log.replace(
            self._arranged(merged_df), parts[-1].last, since=parts[0].first
        )

    def _arranged(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.repartitionByRange("_hash", *self.keys).sortWithinPartitions(
            "_hash"
        )
