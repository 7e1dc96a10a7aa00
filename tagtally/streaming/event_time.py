"""Event-time jobs that aggregate games by crawl time and handle late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators import expand
from tagtally.sinks.batch_table import INITIAL_BATCH
from tagtally.storage import cached
from tagtally.streaming.job import Locations, StreamJob, foreach_batch_writer

MICROSECOND = timedelta(microseconds=1)
HOUR_MICROS = timedelta(hours=1) // MICROSECOND


class SlidingWordCountJob(StreamJob):
    """Counts words over sliding windows of crawl time.

    There is deliberately no watermark, so arbitrarily late games still update their windows.
    """

    input_columns = ("crawled_at", "tags")
    window = "24 hours"
    slide = "6 hours"

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.counts = locations.keyed_table(
            "sliding_word_counts",
            "window_start timestamp, tag string, count bigint",
            ["window_start", "tag"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        window = F.window("crawled_at", self.window, self.slide)
        counts = (
            expand.words(source, ["crawled_at"])
            .select(window.start.alias("window_start"), "tag")
            .groupBy("window_start", "tag")
            .count()
        )
        return {"sliding_word_counts": foreach_batch_writer(counts, self.counts.upsert)}

    def result(self) -> DataFrame:
        return self.counts.read()


class ClosedHourJob(StreamJob):
    """Emits each hourly window's game counts per tag once, when the window closes.

    A window closes once the maximum crawl time is ``grace`` past its end. Late games and games
    without a timestamp are quarantined in ``set_aside``. Spark's watermark would silently drop
    them and could not close the final windows, so the job keeps its state in a table: the counts
    of the open windows, plus a marker row with a null tag that holds the first open hour.

    Batch n writes table version 2n, which reserves version 2n + 1 for ``finish``.
    """

    input_columns = ("game_id", "batch_id", "crawled_at", "tags")
    grace = timedelta(hours=6)

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.closed = locations.append_table(
            "closed_hours", "hour_start timestamp, tag string, games bigint"
        )
        self.open = locations.batch_table(
            "open_hours", "hour bigint, tag string, games bigint"
        )
        self.set_aside = locations.append_table(
            "set_aside_games",
            "game_id bigint, batch_id bigint, crawled_at timestamp, tags array<string>, "
            "reason string",
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        micros = unix_micros("crawled_at")
        hour = micros - pmod(micros, lit(HOUR_MICROS))
        games = source.select(*self.input_columns, hour.alias("hour"))
        return {"closed_hours": foreach_batch_writer(games, self._process)}

    def result(self) -> DataFrame:
        return self.closed.read()

    def finish(self) -> None:
        """Close all open windows. Games that arrive for them afterwards are treated as late."""
        if self.open.last_batch is None or self.open.last_batch % 2 == 1:
            return
        counts = self.open.read().filter(col("tag").isNotNull())
        last_hour = counts.agg(F.max("hour")).first()[0]
        if last_hour is not None:
            self._close_hours(counts, last_hour + HOUR_MICROS, self.open.last_batch + 1)

    def _process(self, games: DataFrame, batch: int) -> None:
        version = 2 * batch
        state = self.open.read(before=version)
        watermarks = [row.hour for row in state.filter(col("tag").isNull()).collect()]
        is_late = col("hour") < lit(max(watermarks, default=None))
        reason = when(col("hour").isNull(), "undated").when(is_late, "late")

        with cached(games.withColumn("reason", reason)) as classified:
            self.set_aside.append(classified.filter(col("reason").isNotNull()), version)
            max_event_time = classified.agg(F.max(unix_micros("crawled_at"))).first()[0]
            if max_event_time is not None:
                watermarks.append(
                    (max_event_time - self.grace // MICROSECOND)
                    // HOUR_MICROS
                    * HOUR_MICROS
                )
            if watermarks:
                on_time_tags = expand.distinct_tags(
                    classified.filter(col("reason").isNull()), ["hour"]
                )
                counts = (
                    on_time_tags.withColumn("games", lit(1))
                    .unionByName(state.filter(col("tag").isNotNull()))
                    .groupBy("hour", "tag")
                    .agg(F.sum("games").alias("games"))
                )
                self._close_hours(counts, max(watermarks), version)

    def _close_hours(
        self, counts: DataFrame, first_open_hour: int, version: int
    ) -> None:
        """Emit the windows before ``first_open_hour`` and save the rest as the new state."""
        # Writing the state commits a version. Any output since the last commit is rewritten.
        last_committed = max(
            (part.last for part in self.open.parts(before=version)),
            default=INITIAL_BATCH,
        )
        is_open = col("hour") >= first_open_hour
        marker = self.spark.sql("SELECT bigint(?) AS hour", [first_open_hour])
        with cached(counts):
            closed_counts = counts.filter(~is_open).withColumn(
                "hour_start", timestamp_micros("hour")
            )
            self.closed.append(closed_counts, version, since=last_committed + 1)
            state = counts.filter(is_open).unionByName(marker, allowMissingColumns=True)
            self.open.replace(state, version)
