"""Two-stage jobs: a stateless query pre-aggregates each batch, and a stateful one keeps the totals.

A streaming aggregation exposes only running totals, not per-batch rows. Two queries over the source
would provide both, but would read and parse every document twice. Instead, the first query passes
its much smaller output to the second through a file-based queue.
"""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtally.sources.documents import stream_documents
from tagtally.storage import Folder, OwnFolder
from tagtally.streaming.job import ZERO_TRIGGER_INTERVAL, StreamJob, await_all

# How often the second stage of a live job polls for a new batch.
POLL_INTERVAL = "200 milliseconds"


class BatchQueue:
    """Delivers batches exactly once, and one at a time, to the query that reads its ``stream``."""

    def __init__(self, folder: Folder, schema: str):
        self._schema = schema
        self._outbox = folder / "outbox"
        self._inbox = folder / "inbox"
        self._inbox.create()
        self._delivered: OwnFolder | None = None

    def stream(self) -> DataFrame:
        inbox = self._inbox
        return stream_documents(
            inbox.spark, inbox.path, self._schema, files_per_batch=None, maxFileAge="7d"
        )

    def send(self, df: DataFrame, batch_id: int, receiver: StreamingQuery) -> None:
        """Enqueue a batch. A replay only finishes moving the files from the first attempt."""
        for name in self._inbox.names():
            if name.startswith(f"batch_{batch_id}_"):
                self._move_files(name)
                return

        target = self._inbox.new_child(f"batch_{batch_id}")
        df.write.parquet((self._outbox / target.name).path)
        receiver.processAllAvailable()
        if self._delivered:
            self._delivered.remove()
        if target.moves_atomically():
            (self._outbox / target.name).move_to(target)
        else:
            target.create()
            self._move_files(target.name)
        self._delivered = target

    def _move_files(self, folder_name: str) -> None:
        for file in (self._outbox / folder_name).names():
            (self._outbox / f"{folder_name}/{file}").move_to(
                self._inbox / f"{folder_name}/{file}"
            )


class TwoStageJob(StreamJob):
    """A job whose ``writers`` call ``pass_on`` to feed the second-stage ``accumulating`` query."""

    # Checkpoint name and input schema of the second stage.
    second_step: str
    passed_schema: str

    @abstractmethod
    def accumulating(self, intermediate_df: DataFrame) -> DataStreamWriter:
        """Return the second-stage writer for the stream of first-stage output."""

    def pass_on(self, df: DataFrame, batch_id: int) -> None:
        self._relay.send(df, batch_id, self._receiver)

    @contextmanager
    def running(
        self,
        source: DataFrame,
        period: str | None = None,
        once: bool = False,
        partitions: int | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Run both stages and yield the first stage's queries. Drain the queue on normal exit."""
        folder = Folder(self.spark, f"{self.checkpoint}/{self.second_step}_relay")
        self._relay = BatchQueue(folder, self.passed_schema)
        second_stage_writers = {
            self.second_step: self.accumulating(self._relay.stream())
        }
        trigger = {
            "processingTime": (
                ZERO_TRIGGER_INTERVAL
                if period == ZERO_TRIGGER_INTERVAL
                else POLL_INTERVAL
            )
        }
        with self._started(second_stage_writers, trigger, partitions) as [
            self._receiver
        ]:
            with super().running(source, period, once, partitions) as queries:
                yield queries
            self._receiver.processAllAvailable()

    def run(
        self, source: DataFrame, period: str | None = None, once: bool = False
    ) -> None:
        with self.running(source, period, once) as queries:
            await_all(queries if once else [*queries, self._receiver])
