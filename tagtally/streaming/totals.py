"""Jobs that maintain running totals over a stream of games in keyed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators import expand
from tagtally.operators.counts import pack_pairs, word_counts
from tagtally.session import run_concurrently
from tagtally.sinks.batch_table import INITIAL_BATCH
from tagtally.sinks.totals_table import BUCKET_SETTINGS, TotalsTable
from tagtally.sources.documents import stream_documents
from tagtally.sources.tables import LIST_COLUMNS
from tagtally.storage import cached
from tagtally.streaming.job import (
    BATCH_SETTINGS,
    Locations,
    StreamJob,
    foreach_batch_writer,
)

WORD_TOTALS_SCHEMA = "tag string, count bigint"


def pair_totals_schema(role: str) -> str:
    return f"{role} string, tag string, count bigint"


class WordTotalsJob(StreamJob):
    """Maintains the running total of each word."""

    input_columns = ("tags",)

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.totals = locations.keyed_table("word_totals", WORD_TOTALS_SCHEMA, ["tag"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"word_totals": foreach_batch_writer(word_counts(source), self.save)}

    def save(self, updates: DataFrame, batch_id: int) -> None:
        self.totals.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class AllTotalsJob(StreamJob):
    """Maintains word, developer and publisher totals with a single scan per batch.

    The output tables serve as the state: each batch adds its counts to the totals that preceded it.
    Replays are therefore idempotent, even if the job stops between table writes. If a document
    store is configured, updated totals are also upserted into its collections.
    """

    input_columns = LIST_COLUMNS
    batch_settings = BATCH_SETTINGS | BUCKET_SETTINGS

    def __init__(self, locations: Locations):
        super().__init__(locations)
        table_specs = {"word": (WORD_TOTALS_SCHEMA, ["tag"])}
        table_specs |= {
            role: (pair_totals_schema(role), [role, "tag"]) for role in expand.ROLES
        }
        self.tables, self._collections = {}, {}
        for kind, spec in table_specs.items():
            name = f"{kind}_totals"
            self.tables[kind] = TotalsTable(
                self.spark, f"{locations.output}/{name}", *spec
            )
            if locations.store:
                self._collections[kind] = locations.keyed_table(name, *spec)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "all_totals": foreach_batch_writer(
                source.select(*self.input_columns), self._add
            )
        }

    def result(self) -> DataFrame:
        """Return the union of the three tables, with ``kind`` identifying each row's table."""
        all_totals = self.tables["word"].read().withColumn("kind", lit("word"))
        for role in expand.ROLES:
            pairs = self.tables[role].read().withColumnRenamed(role, "studio")
            pairs = pairs.withColumn("kind", lit(role))
            all_totals = all_totals.unionByName(pairs, allowMissingColumns=True)
        return all_totals.select("kind", "studio", "tag", "count")

    def _add(self, games: DataFrame, batch_id: int) -> None:
        def max_pair_count(role: str) -> Column:
            return zeroifnull(
                F.sum(array_size(role).cast("bigint") * array_size("tags"))
            )

        with cached(games):
            # This also materializes the cache, so the three writes don't race to read the source.
            sizes = games.agg(
                *[max_pair_count(role).alias(role) for role in expand.ROLES]
            ).first()
            run_concurrently(
                self.spark,
                partial(self._add_words, games, batch_id),
                *[
                    partial(self._add_pairs, games, batch_id, *item)
                    for item in sizes.asDict().items()
                ],
            )
        for kind, collection in self._collections.items():
            collection.upsert(self.tables[kind].last_changes(), batch_id)

    def _add_words(self, games: DataFrame, batch_id: int) -> None:
        with cached(word_counts(games)) as counts:
            table = self.tables["word"]
            num_rows = counts.count()
            table.add(table.dealt(counts, num_rows), batch_id, num_rows)

    def _add_pairs(
        self, games: DataFrame, batch_id: int, role: str, estimated_rows: int
    ) -> None:
        table = self.tables[role]
        packed = table.dealt(pack_pairs(games, role), estimated_rows)
        table.add(
            expand.explode_tags(packed, ["_hash", role, "count"]),
            batch_id,
            estimated_rows,
        )


class WarmStartJob(StreamJob):
    """Bootstraps publisher totals from a stored table, without its original input or checkpoint."""

    input_columns = LIST_COLUMNS

    def __init__(self, locations: Locations):
        super().__init__(locations)
        schema = pair_totals_schema("publisher")
        self.opening = locations.batch_table("publisher_opening_totals", schema)
        self.totals = locations.keyed_table(
            "publisher_totals", schema, ["publisher", "tag"]
        )

    def start_from(self, initial_totals: DataFrame) -> None:
        """Seed the job with ``initial_totals``. No-op if the output location is already seeded."""
        if self.opening.last_batch is None:
            self.opening.append(initial_totals, INITIAL_BATCH)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        if self.opening.last_batch is None:
            raise ValueError("the first run needs stored totals to start from")
        # Stream the initial totals as a second source so the checkpoint ensures they are read once.
        initial_totals_path = self.opening.path_of(self.opening.parts()[0])
        initial_totals = stream_documents(
            self.spark, initial_totals_path, self.opening.schema
        )
        new_pairs = expand.pairs(source, "publisher").withColumn("count", lit(1))
        totals = (
            initial_totals.unionByName(new_pairs)
            .groupBy("publisher", "tag")
            .agg(F.sum("count").alias("count"))
        )
        return {
            "warm_publisher_totals": foreach_batch_writer(totals, self.totals.upsert)
        }

    def result(self) -> DataFrame:
        return self.totals.read()
