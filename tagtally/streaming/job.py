"""Shared infrastructure for streaming jobs: locations, triggers, state settings and lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtally.session import SHUFFLE_PARTITIONS, temporary_settings, get_unset_defaults
from tagtally.sinks.append_table import AppendTable
from tagtally.sinks.batch_table import BatchTable
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.document_store import Collection, DocumentStore
from tagtally.storage import Folder, new_scratch_folder

# Running totals never evict keys, so keep state on disk rather than on the heap, and checkpoint
# only each batch's changelog. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Let Spark coalesce the shuffle partitions of a cached batch instead of writing a file for each.
BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# Trigger interval that starts each micro-batch as soon as possible.
ZERO_TRIGGER_INTERVAL = "0 seconds"


@dataclass(frozen=True)
class Locations:
    """The ``output`` and ``checkpoint`` paths of a job.

    If ``store`` is set, keyed results are written to its collections instead of Parquet. This suits
    jobs that only write those results, i.e. all except the ones in ``streaming.incremental``.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    store: DocumentStore | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Locations":
        """Return new temporary locations in the shared folder, for a job that won't be resumed."""
        path = new_scratch_folder(spark, "job").path
        return cls(spark, f"{path}/output", f"{path}/checkpoint")

    def batch_table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/{name}", schema)

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}", schema)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str]
    ) -> KeyedTable | Collection:
        if self.store:
            return Collection(
                self.store, self.store.names.get(name, name), schema, keys
            )
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, keys)


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch's new and updated rows and its ID."""
    return df.writeStream.outputMode("update").foreachBatch(handler)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate, raising as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


class StreamJob(ABC):
    """Base class for jobs that process a stream into result tables.

    A job restarted with the same locations resumes from its checkpoint. Spark replays the
    in-flight batch, whose output replaces that of the first attempt.
    """

    # The table that defines the source schema, and the columns the job requires from it.
    input_table = "games"
    input_columns: tuple[str, ...]

    default_period = "500 milliseconds"

    # Input bytes per shuffle partition in a backfill, or None for the default.
    partition_bytes: int | None = None

    # Default Spark settings for the job's batches. Values set on the session take precedence.
    batch_settings = BATCH_SETTINGS

    def __init__(self, locations: Locations):
        self.spark = locations.spark
        self.checkpoint = locations.checkpoint

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output tables."""

    def finish(self) -> None:
        """Flush any pending output once the input has ended."""

    @contextmanager
    def running(
        self,
        source: DataFrame,
        period: str | None = None,
        once: bool = False,
        partitions: int | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Run the job within a ``with`` block, using ``period`` as the trigger interval.

        With ``once``, process the currently available input without pausing, then terminate.
        ``partitions`` overrides the session's shuffle partitions on the job's first run.
        """
        period = period or self.default_period
        trigger = {"availableNow": True} if once else {"processingTime": period}
        with self._started(self.writers(source), trigger, partitions) as queries:
            yield queries

    def run(
        self, source: DataFrame, period: str | None = None, once: bool = False
    ) -> None:
        """Run the job until it terminates. If a query fails, stop the others and raise."""
        with self.running(source, period, once) as queries:
            await_all(queries)

    @contextmanager
    def _started(
        self,
        writers: dict[str, DataStreamWriter],
        trigger: dict,
        partitions: int | None,
    ) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            for name, writer in writers.items():
                writer.option(
                    "checkpointLocation", f"{self.checkpoint}/{name}"
                ).trigger(**trigger)
                # A query copies the session's settings at startup.
                with temporary_settings(self.spark, self._settings(partitions)):
                    queries.append(writer.start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _settings(self, partitions: int | None) -> dict[str, str]:
        settings = get_unset_defaults(self.spark, STATE_SETTINGS | self.batch_settings)
        if Folder(self.spark, self.checkpoint).is_local():
            settings |= get_unset_defaults(self.spark, LOCAL_CHECKPOINT_SETTINGS)
        if partitions:
            settings[SHUFFLE_PARTITIONS] = str(partitions)
        return settings
