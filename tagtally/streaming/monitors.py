"""Monitoring jobs that publish per-batch previews, leaderboards, snapshots and alerts.

Output is labelled with the games' ``batch_id`` column (the period), or its maximum if a micro-batch
spans several periods. A null ``batch_id`` falls back to Spark's micro-batch ID. If a period spans
several micro-batches, the result shows the output published after the last one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from tagtally.functions.lists import add_subtotal_marker
from tagtally.functions.words import tokenize_tags
from tagtally.operators import expand
from tagtally.operators.counts import pair_counts, word_counts
from tagtally.operators.ranking import top_n_per_group
from tagtally.operators.skew import with_group_stats
from tagtally.sinks.console import show_counts
from tagtally.sources.tables import LIST_COLUMNS
from tagtally.storage import cached
from tagtally.streaming.job import Locations, StreamJob, foreach_batch_writer

# Approximate number of existing totals, or of new games, per task when building a snapshot.
TOTALS_PER_TASK = 400_000
GAMES_PER_TASK = 20_000


def _period_or_batch_id(period: Column | int | None, batch_id: int) -> Column:
    return coalesce(lit(period), lit(batch_id))


class PreviewJob(StreamJob):
    """Prints the most frequent words in each batch and appends them to a table."""

    input_columns = ("batch_id", "tags")
    lines = 20

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.shown = locations.append_table(
            "word_previews", "batch_id bigint, line_no int, tag string, count bigint"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "word_previews": foreach_batch_writer(
                source.select(*self.input_columns), self._show
            )
        }

    def result(self) -> DataFrame:
        return self.shown.read_newest_per("batch_id")

    def _show(self, games: DataFrame, batch_id: int) -> None:
        labelled = games.withColumn(
            "batch_id", _period_or_batch_id(col("batch_id"), batch_id)
        )
        counts = word_counts(labelled, ["batch_id"])
        top_words = top_n_per_group(
            counts, ["batch_id"], [desc("count"), "tag"], self.lines
        )
        self.shown.append(top_words.withColumnRenamed("rank", "line_no"), batch_id)
        show_counts(
            self.shown.read_newest(), f"word counts of batch {batch_id}", self.lines
        )


class LeaderboardJob(StreamJob):
    """Publishes the top words by running total after each batch.

    Totals never decrease, so a top word was either on the previous leaderboard or updated in the
    current batch. The remaining totals never need to be scanned.
    """

    input_columns = ("batch_id", "tags")
    places = 10

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.boards = locations.append_table(
            "word_leaderboards", "batch_id bigint, rank int, tag string, count bigint"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        # Every game updates the null marker row, so it gives the period even without any words.
        totals = (
            source.select(
                "batch_id",
                explode(add_subtotal_marker(tokenize_tags("tags"))).alias("tag"),
            )
            .groupBy("tag")
            .agg(count("*").alias("count"), F.max("batch_id").alias("period"))
        )
        return {"word_leaderboards": foreach_batch_writer(totals, self._publish)}

    def result(self) -> DataFrame:
        return self.boards.read_newest_per("batch_id")

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        sorted_updates = updates.orderBy(isnotnull("tag"), desc("count"), "tag")
        with cached(sorted_updates.limit(self.places + 1)) as top_updates:
            marker_row = top_updates.filter("tag IS NULL").first()
            if marker_row is None:
                return
            candidates = (
                top_updates.filter("tag IS NOT NULL")
                .unionByName(
                    self.boards.read_newest(before=batch_id), allowMissingColumns=True
                )
                .groupBy("tag")
                .agg(F.max("count").alias("count"))
                .withColumn(
                    "batch_id", _period_or_batch_id(marker_row.period, batch_id)
                )
            )
            leaderboard = top_n_per_group(
                candidates, ["batch_id"], [desc("count"), "tag"], self.places
            )
            self.boards.append(leaderboard, batch_id)


class DeveloperHistoryJob(StreamJob):
    """Appends a full snapshot of the running developer totals after each batch.

    The latest snapshot is the job's only state: adding the new pair counts to it gives the next.
    """

    input_columns = ("batch_id", "developer", "tags")
    default_period = "5 seconds"

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.history = locations.append_table(
            "developer_history",
            "batch_id bigint, developer string, tag string, count bigint",
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "developer_history": foreach_batch_writer(
                source.select(*self.input_columns), self._append
            )
        }

    def result(self) -> DataFrame:
        return self.history.read_newest_per("batch_id")

    def _append(self, games: DataFrame, batch_id: int) -> None:
        num_games, period = games.selectExpr("count(*)", "max(batch_id)").first()
        if not num_games:
            return
        previous_totals = self.history.read_newest(before=batch_id).drop("batch_id")
        num_tasks = (
            max(previous_totals.count() // TOTALS_PER_TASK, num_games // GAMES_PER_TASK)
            + 2
        )
        # Clustering rows by developer greatly reduces shuffle and file sizes.
        snapshot = (
            previous_totals.unionByName(pair_counts(games, "developer"))
            .repartition(num_tasks, "developer")
            .groupBy("developer", "tag")
            .agg(F.sum("count").alias("count"))
        )
        self.history.append(
            snapshot.withColumn("batch_id", _period_or_batch_id(period, batch_id)),
            batch_id,
        )


class NewTagAlertJob(StreamJob):
    """Emits one alert when a publisher seen in an earlier batch uses a tag for the first time.

    The state has one row per (publisher, tag) pair and one per publisher, each with first-seen and
    last-seen batch timestamps. Spark reuses the original timestamp when it replays a batch.
    """

    input_columns = ("batch_id", *LIST_COLUMNS)

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.alerts = locations.append_table(
            "new_tag_alerts",
            "publisher string, tag string, batch_id bigint, count bigint",
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        tag_stats = (
            expand.pairs(source, "publisher", ["batch_id"])
            .withColumn("seen_at", current_timestamp())
            .groupingSets([["publisher", "tag"], ["publisher"]], "publisher", "tag")
            .agg(
                (grouping("tag") == 0).alias("is_pair"),
                (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
                F.max("batch_id").alias("batch_id"),
                count("*").alias("count"),
            )
        )
        return {"new_tag_alerts": foreach_batch_writer(tag_stats, self._alert)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alert(self, tag_stats: DataFrame, batch_id: int) -> None:
        with cached(tag_stats.filter("is_new")) as new_rows:
            # The publisher-level subtotal row is new only in that publisher's first batch.
            flagged = with_group_stats(
                new_rows, ["publisher"], ["tag"], known=bool_and("is_pair")
            )
            alerts = flagged.filter("known")
            labelled = alerts.withColumn(
                "batch_id", _period_or_batch_id(col("batch_id"), batch_id)
            )
            self.alerts.append(labelled, batch_id)
