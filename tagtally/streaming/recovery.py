"""Recovery drill showing that a crashed job resumes with correct totals on the given storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from tagtally.streaming.job import Locations
from tagtally.streaming.replay import Replay
from tagtally.streaming.totals import WordTotalsJob


class _CrashingJob(WordTotalsJob):
    """Fails after writing a batch to its table but before committing it to the checkpoint."""

    def __init__(self, locations: Locations, crash_in_batch: int):
        super().__init__(locations)
        self.crash_in_batch = crash_in_batch
        self.crashed = False

    def save(self, updates: DataFrame, batch_id: int) -> None:
        super().save(updates, batch_id)
        if batch_id == self.crash_in_batch:
            self.crashed = True
            raise InterruptedError("planned crash of the recovery drill")


def run_recovery_drill(games: DataFrame, locations: Locations) -> DataFrame:
    """Count words, crash halfway through the periods of ``games``, and resume from the checkpoint.

    Returns each word with its ``count_at_stop`` and its final ``count``.
    """
    with Replay(games.select("batch_id", "tags")) as replay:
        midpoint = (len(replay.periods) + 1) // 2
        first_run = _CrashingJob(locations, crash_in_batch=midpoint - 1)
        try:
            replay.feed(first_run, replay.periods[:midpoint])
        except StreamingQueryException:
            if not first_run.crashed:
                raise
        counts_at_stop = first_run.result().withColumnRenamed("count", "count_at_stop")

        second_run = WordTotalsJob(locations)
        replay.feed(second_run, replay.periods[midpoint:])

    return (
        second_run.result()
        .join(counts_at_stop, "tag", "left")
        .select("tag", zeroifnull("count_at_stop").alias("count_at_stop"), "count")
    )
