"""The three main jobs: word, developer and publisher totals computed from raw JSON documents."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators.counts import pair_counts, word_counts
from tagtally.operators.documents import decode
from tagtally.session import run_concurrently
from tagtally.sinks.console import show_counts
from tagtally.sinks.totals_table import BUCKET_SETTINGS, TotalsTable
from tagtally.sources.documents import RAW_SCHEMA
from tagtally.storage import cached
from tagtally.streaming.job import BATCH_SETTINGS, Locations, foreach_batch_writer
from tagtally.streaming.relay import TwoStageJob


class DocumentCountJob(TwoStageJob):
    """Decodes documents and computes per-batch counts and running totals by ``keys``.

    The first stage parses each document once, prints the batch's counts, quarantines undecodable
    documents, and stages the counts. The second stage adds them to the running totals, kept in
    Spark's state store by default, and upserts the totals that changed.
    """

    input_table = "game_docs"
    input_columns = ("doc_id", "batch_id", "payload")
    name: str
    keys: tuple[str, ...]
    preview_rows: int

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.second_step = f"{self.name}_totals"
        self.passed_schema = (
            "".join(f"{key} string, " for key in self.keys) + "count bigint"
        )
        self.totals = locations.keyed_table(
            f"{self.name}_totals", self.passed_schema, self.keys
        )
        self.undecodable = locations.append_table(
            f"{self.name}_undecodable", RAW_SCHEMA
        )

    @abstractmethod
    def count(self, games: DataFrame) -> DataFrame:
        """Return the ``count`` of each key in ``games``."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        games = decode(source).withColumn(
            "payload", when(col("undecodable"), col("payload"))
        )
        return {f"{self.name}_periods": foreach_batch_writer(games, self._condense)}

    def accumulating(self, staged_df: DataFrame) -> DataStreamWriter:
        totals = staged_df.groupBy(*self.keys).agg(F.sum("count").alias("count"))
        return foreach_batch_writer(totals, self.totals.upsert)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _condense(self, games: DataFrame, batch: int) -> None:
        with cached(games), cached(self.count(games)) as counts:
            # The preview fills both caches, so the writes do not race to parse the same documents.
            show_counts(
                counts, f"{self.name} counts of batch {batch}", self.preview_rows
            )
            run_concurrently(
                self.spark,
                partial(self.pass_on, counts, batch),
                partial(self._record, games.filter("undecodable"), batch),
            )

    def _record(self, undecodable_docs: DataFrame, batch: int) -> None:
        if not undecodable_docs.isEmpty():
            self.undecodable.append(undecodable_docs, batch)


class WordJob(DocumentCountJob):
    """Counts the words in tags. A second table holds each word's count in its latest batch."""

    name = "word"
    keys = ("tag",)
    preview_rows = 10

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.latest = locations.keyed_table(
            "word_latest_period", self.passed_schema, self.keys
        )

    def count(self, games: DataFrame) -> DataFrame:
        return word_counts(games)

    def pass_on(self, rows: DataFrame, batch: int) -> None:
        stage_rows = partial(super().pass_on, rows, batch)
        run_concurrently(
            self.spark, stage_rows, partial(self.latest.upsert, rows, batch)
        )

    def result(self) -> DataFrame:
        latest_counts = self.latest.read().withColumnRenamed("count", "period_count")
        return self.totals.read().join(latest_counts, "tag", "left")


class StudioJob(DocumentCountJob):
    """Counts whole tags per studio, taking the studios from the array column given by ``name``.

    Most pairs are unique, so the totals are updated in bulk in their table. A document store
    cannot read the totals as of an earlier batch, so with that sink they stay in the state store.
    """

    preview_rows = 50
    batch_settings = BATCH_SETTINGS | BUCKET_SETTINGS

    def __init__(self, locations: Locations):
        super().__init__(locations)
        if not locations.store:
            path = f"{locations.output}/{self.name}_totals"
            self.totals = TotalsTable(self.spark, path, self.passed_schema, self.keys)

    def count(self, games: DataFrame) -> DataFrame:
        return pair_counts(games, self.name)

    def accumulating(self, staged_df: DataFrame) -> DataStreamWriter:
        if isinstance(self.totals, TotalsTable):
            return foreach_batch_writer(staged_df, self._add)
        return super().accumulating(staged_df)

    def _add(self, counts: DataFrame, batch: int) -> None:
        num_rows = counts.count()
        self.totals.add(self.totals.dealt(counts, num_rows), batch, num_rows)


class DeveloperJob(StudioJob):
    """Counts whole tags per developer."""

    name = "developer"
    keys = ("developer", "tag")
    default_period = "5 seconds"


class PublisherJob(StudioJob):
    """Counts whole tags per publisher."""

    name = "publisher"
    keys = ("publisher", "tag")
