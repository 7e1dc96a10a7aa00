"""Incremental jobs that depend on earlier rows in ways a streaming aggregation cannot express.

Each batch is reduced to one row per key, looks those keys up in the job's tables as of the
previous batch, and upserts the result. A replay reads the same rows, so it is idempotent. Small
batches read only the Parquet pages that contain their keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, inline
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators import bursts, expand
from tagtally.operators.counts import pair_counts, profiles
from tagtally.sinks.catalog import CatalogReplica
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.tables import LIST_COLUMNS
from tagtally.storage import ScratchTable, cached
from tagtally.streaming.job import Locations, StreamJob, foreach_batch_writer
from tagtally.streaming.totals import pair_totals_schema


def add_to_totals(
    totals: KeyedTable, deltas: DataFrame, value_col: str, batch: int
) -> None:
    """Add signed ``deltas`` to a table's ``value_col`` and delete keys whose total reaches 0."""
    total = F.sum(value_col).alias(value_col)
    with cached(
        deltas.groupBy(totals.keys).agg(total).filter(f"{value_col} != 0")
    ) as net_deltas:
        updated = (
            net_deltas.unionByName(totals.lookup(net_deltas, before=batch))
            .groupBy(totals.keys)
            .agg(total)
        )
        totals.upsert(updated, batch, delete_if=f"{value_col} = 0")


class DeveloperProfileJob(StreamJob):
    """Maintains one record per developer with the running totals of all its tags."""

    input_columns = ("developer", "tags")
    default_period = "5 seconds"

    # Without state stores, small partitions are cheap and keep the merge from spilling.
    partition_bytes = 2 << 20

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.profiles = locations.keyed_table(
            "developer_profiles",
            "developer string, profile array<struct<tag: string, count: bigint>>",
            ["developer"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "developer_profiles": foreach_batch_writer(
                source.select(*self.input_columns), self._merge
            )
        }

    def result(self) -> DataFrame:
        return self.profiles.read()

    def _merge(self, games: DataFrame, batch: int) -> None:
        with cached(
            profiles(pair_counts(games, "developer"), "developer")
        ) as batch_profiles:
            stored = self.profiles.lookup(batch_profiles, before=batch).toDF(
                "developer", "before"
            )
            # Explode the arrays after the join so the aggregation needs no extra shuffle.
            totals = (
                batch_profiles.hint("merge")
                .join(stored, "developer", "left")
                .select(
                    "developer", inline(concat("profile", coalesce("before", array())))
                )
                .groupBy("developer", "tag")
                .agg(F.sum("count").alias("count"))
            )
            self.profiles.upsert(profiles(totals, "developer"), batch)


class EditBurstJob(StreamJob):
    """Sessionizes each game's writes into bursts and counts the contested tags in each.

    Changes are deduplicated and may arrive arbitrarily late, extending a burst or merging two.
    That rules out Spark's session windows, which cannot reopen once closed.
    """

    input_table = "game_changes"
    input_columns = ("change_id", "game_id", "changed_at", "op", "tags")
    default_period = "5 seconds"

    def __init__(self, locations: Locations):
        super().__init__(locations)
        path = f"{locations.output}/edit_bursts"
        keys = ["game_id", "started_at"]
        self.bursts = KeyedTable(
            self.spark, path, bursts.SCHEMA, keys, lookup_by=["game_id"]
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated = source.select(*self.input_columns).dropDuplicates(["change_id"])
        return {
            "edit_bursts": foreach_batch_writer(
                bursts.changes_to_bursts(deduplicated), self._merge
            )
        }

    def result(self) -> DataFrame:
        return bursts.burst_report(self.bursts.read())

    def _merge(self, batch_bursts: DataFrame, batch: int) -> None:
        keys = self.bursts.keys
        with (
            cached(batch_bursts),
            cached(
                self.bursts.lookup(batch_bursts.select("game_id").distinct(), batch)
            ) as stored,
        ):
            merged = bursts.merge_bursts(batch_bursts.unionByName(stored))
            joined = merged.join(
                stored.selectExpr(*keys, "changes AS before"), keys, "full"
            )
            changed = joined.filter("changes IS DISTINCT FROM before")
            self.bursts.upsert(changed, batch, delete_if="changes IS NULL")


class CorrectedTotalsJob(StreamJob):
    """Keeps publisher totals consistent with a full recount across inserts, updates and deletes.

    Each change retracts the pairs of the game's previous version and adds those of the new one.
    """

    input_table = "game_changes"
    input_columns = ("change_id", "game_id", "changed_at", "op", *LIST_COLUMNS)
    default_period = "5 seconds"

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.catalog = CatalogReplica(self.spark, f"{locations.output}/current_games")
        self.totals = locations.keyed_table(
            "publisher_totals", pair_totals_schema("publisher"), ["publisher", "tag"]
        )

    def start_from(self, games: DataFrame) -> None:
        """Initialize the catalog replica and totals. Later calls for the same output are no-ops."""
        self.catalog.initialize(games)
        self.totals.initialize(pair_counts(self.catalog.games(), "publisher"))

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "corrected_totals": foreach_batch_writer(
                source.select(*self.input_columns), self._correct
            )
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _correct(self, changes: DataFrame, batch: int) -> None:
        with ScratchTable(self.catalog.updates(changes, before=batch)) as updates:
            self.catalog.table.upsert(updates, batch)
            versions = updates.selectExpr("""stack(2, +1, developer, publisher, tags,
                            -1, old.developer, old.publisher, old.tags)
                AS (count, developer, publisher, tags)""")
            deltas = expand.pairs(versions, "publisher", ["count"])
            add_to_totals(self.totals, deltas, "count", batch)
