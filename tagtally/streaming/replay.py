"""Backfills: run a streaming job over a stored table, one period at a time."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtally.session import choose_partition_count
from tagtally.sources.documents import stream_documents
from tagtally.sources.tables import SCHEMAS
from tagtally.storage import Folder, new_scratch_folder
from tagtally.streaming.job import ZERO_TRIGGER_INTERVAL, StreamJob, await_all

# Each shuffle partition opens a state store, which isn't worth the overhead below this input size.
MIN_PARTITION_BYTES = 32 << 20

# Each row group is read by one task, and a table in arrival order has few files per period.
# Small row groups let each batch use all cores anyway.
STAGED_ROW_GROUP_BYTES = 1 << 20

_PERIOD_FOLDER = re.compile(r"batch_id=(-?\d+)")


class Replay:
    """Replays a table as a stream, with one micro-batch per ``batch_id``.

    The table is staged in one parallel write, partitioned by period. The partition folders are then
    moved into the stream's inbox one at a time, so a period may have any number of files. A period
    with more than ``files_per_batch`` files is split into several micro-batches.

    The inbox is temporary by default. If ``state_dir`` is given, the inbox persists there, and a
    later replay with the same ``state_dir`` skips the periods already delivered.
    """

    def __init__(
        self,
        table: DataFrame,
        files_per_batch: int | None = None,
        state_dir: Folder | None = None,
    ):
        self.spark = table.sparkSession
        self.schema = table.schema
        self.files_per_batch = files_per_batch
        self.folder = (
            state_dir.new_child("replay")
            if state_dir
            else new_scratch_folder(self.spark, "replay")
        )
        self._staged = self.folder / "staged"
        self._inbox = (state_dir or self.folder) / "inbox"

        if delivered_periods := [
            int(name.removeprefix("period_")) for name in self._inbox.names()
        ]:
            table = table.filter(~col("batch_id").isin(delivered_periods))
        writer = table.withColumn("period", col("batch_id")).write.partitionBy("period")
        writer.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(
            self._staged.path
        )
        self._inbox.create()
        partition_names = [
            name for name in self._staged.names() if name.startswith("period=")
        ]
        self.periods = sorted(
            int(name.removeprefix("period=")) for name in partition_names
        )
        self._size = self._staged.usage().bytes

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self.folder.remove()

    def stream(self) -> DataFrame:
        """Return a stream of the periods already delivered and any delivered later."""
        return stream_documents(
            self.spark,
            self._inbox.path,
            self.schema,
            files_per_batch=self.files_per_batch,
        )

    def deliver(self, period: int) -> None:
        (self._staged / f"period={period}").move_to(self._inbox / f"period_{period}")

    def feed(self, job: StreamJob, periods: Sequence[int]) -> None:
        """Run ``job`` over any pending input followed by ``periods``, then stop it."""
        if self._inbox.moves_atomically():
            self._run(job, periods)
            return
        # Without atomic moves a running job could read a partial period, so move between runs.
        self._run(job, [])
        for period in periods:
            self.deliver(period)
            self._run(job, [])

    def _run(self, job: StreamJob, periods: Sequence[int]) -> None:
        partitions = _backfill_partition_count(job, self._size)
        with job.running(
            self.stream(), ZERO_TRIGGER_INTERVAL, partitions=partitions
        ) as queries:

            def process_all_available() -> None:
                for query in queries:
                    query.processAllAvailable()

            process_all_available()
            for period in periods:
                self.deliver(period)
                process_all_available()


def backfill(
    job: StreamJob,
    table: DataFrame,
    files_per_batch: int | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Run ``job`` over all periods of ``table`` in ascending order, and return its result.

    A ``resumable`` backfill persists delivered periods alongside the job's checkpoint. On restart,
    it completes the in-flight batch and continues with the remaining periods.
    """
    required_columns = [
        name for name in table.columns if name in ("batch_id", *job.input_columns)
    ]
    state_dir = _backfill_state_folder(job)
    if (state_dir / "in_place").exists():
        raise ValueError(
            f"the backfill in {job.checkpoint} needs its table with period folders"
        )
    if resumable and not state_dir.moves_atomically():
        raise ValueError(
            f"a stop could leave half a period in {state_dir.path}; use a file system"
        )
    with Replay(
        table.select(required_columns),
        files_per_batch,
        state_dir if resumable else None,
    ) as replay:
        replay.feed(job, replay.periods)
    job.finish()
    return job.result()


def backfill_stored(job: StreamJob, path: str, resumable: bool = False) -> DataFrame:
    """Backfill from the Parquet table at ``path``, without copying it if its layout allows.

    A table partitioned by ``batch_id`` is read in place: the job runs once per partition, and its
    checkpoint tracks the processed files. No files are moved, so this kind of backfill is always
    resumable, even on an object store. A resumed run also picks up files added to a partition in
    the meantime, so processed files must not be rewritten under new names.
    """
    spark = job.spark
    table = Folder(job.spark, path)
    state_dir = _backfill_state_folder(job)
    partition_matches = [
        _PERIOD_FOLDER.fullmatch(name) for name in table.names() if name[0] not in "_."
    ]
    # A checkpoint that tracks staged copies would reprocess the original files as new input.
    if (
        not partition_matches
        or not all(partition_matches)
        or (state_dir / "inbox").exists()
    ):
        return backfill(job, spark.read.parquet(path), resumable=resumable)

    (state_dir / "in_place").create()
    partitions = _backfill_partition_count(job, table.usage().bytes)
    for partition_match in sorted(partition_matches, key=lambda match: int(match[1])):
        # The stream reads ``batch_id`` from the folder name only if the path is a glob pattern.
        period_stream = stream_documents(
            spark,
            f"{table.path}/{{{partition_match[0]}}}",
            SCHEMAS[job.input_table],
            files_per_batch=None,
            recursiveFileLookup="false",
            basePath=table.path,
        )
        with job.running(period_stream, once=True, partitions=partitions) as queries:
            await_all(queries)
    job.finish()
    return job.result()


def _backfill_partition_count(job: StreamJob, size_bytes: int) -> int:
    """Return the number of shuffle partitions for backfilling a table of the given size."""
    return choose_partition_count(
        job.spark, size_bytes // (job.partition_bytes or MIN_PARTITION_BYTES)
    )


def _backfill_state_folder(job: StreamJob) -> Folder:
    """Return the folder holding the state needed to resume a backfill."""
    return Folder(job.spark, f"{job.checkpoint}/backfill_{type(job).__name__}")
