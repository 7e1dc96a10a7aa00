"""A Parquet table with writes versioned by batch ID."""

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagtally.storage import Folder, OwnFolder

# Batch ID of a table's initial data. Streaming batch IDs start at 0.
INITIAL_BATCH = -1

# How long a superseded part is retained on disk for in-flight readers.
RETENTION_SECONDS = 3600.0

WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PART_NAME = re.compile(r"part_(\d+)_batches_(-?\d+)_(-?\d+)_[0-9a-f]+")

# Spark sets this local property on the thread that runs a streaming query's micro-batches.
_QUERY_ID = "sql.streaming.queryId"
_WRITER_PREFIX = "writer_"


@dataclass(frozen=True, order=True)
class Part:
    """The output directory of one write, covering batches ``first`` through ``last``."""

    serial: int
    first: int
    last: int
    name: str


class BatchTable:
    """A table with atomic, idempotent batch writes.

    Each write goes to a new directory and is committed once Spark creates its ``_SUCCESS`` marker.
    It then supersedes earlier writes of the same batches. Parts are immutable, so an interrupted
    write loses no data and readers never see a partial batch.

    A table has a single writer and rejects all streaming queries except the first that wrote to
    it. Any other instance reads a snapshot of the table taken when that instance was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retention: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.retention = retention
        self._columns = [col(field.name).cast(field.dataType) for field in self.schema]
        self._finished: dict[Part, bool] = {}
        self._sizes: dict[Part, int] = {}
        self._written: dict[Part, OwnFolder] = {}
        self._hidden_since: dict[Part, float] = {}
        names = self.folder.names()
        self._writers = {name for name in names if name.startswith(_WRITER_PREFIX)}
        matches = filter(None, map(_PART_NAME.fullmatch, names))
        self._parts = sorted(
            Part(*map(int, match.groups()), match.group()) for match in matches
        )

    @property
    def last_batch(self) -> int | None:
        """The latest committed batch ID, or ``None`` if nothing has been committed."""
        return next(
            (part.last for part in reversed(self._parts) if self._is_finished(part)),
            None,
        )

    def parts(self, before: int | None = None) -> list[Part]:
        """Return the parts visible now, or prior to batch ``before``, oldest first."""
        visible_parts = []
        for part in reversed(self._parts):
            if (before is None or part.last < before) and self._is_finished(part):
                visible_parts.append(part)
                before = part.first
        return visible_parts[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Jobs pass their current batch ID as ``before`` to make replays safe."""
        return self.scan(self.parts(before))

    def parts_to_merge(self) -> list[Part]:
        """Select the newest parts for compaction, stopping at one over twice their combined size.

        A large part is therefore rewritten only once changes of comparable size have accumulated.
        """
        parts = self.parts()
        sizes = [self.size(part) for part in parts]
        start = max(len(parts) - 2, 0)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return parts[start:]

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self.path_of, parts))

    def path_of(self, part: Part) -> str:
        return f"{self.folder.path}/{part.name}"

    def size(self, part: Part) -> int:
        if part not in self._sizes:
            self._sizes[part] = (self.folder / part.name).usage().bytes
        return self._sizes[part]

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` as ``batch``."""
        self.replace(df, batch, since=batch)

    def replace(self, df: DataFrame, batch: int, since: int = INITIAL_BATCH) -> None:
        """Replace batches ``since`` through ``batch`` (by default, all batches) with ``df``."""
        if self.last_batch is not None and batch < self.last_batch:
            raise ValueError(
                f"cannot write batch {batch} to {self.folder.path}, which is at batch "
                f"{self.last_batch}: a new checkpoint needs a new output location"
            )
        self._check_writer()
        self._remove_expired(batch)
        serial = self._parts[-1].serial + 1 if self._parts else 0
        output_dir = self.folder.new_child(f"part_{serial:08d}_batches_{since}_{batch}")
        self._write(df.select(*self._columns), output_dir)
        part = Part(serial, since, batch, output_dir.name)
        self._parts.append(part)
        self._written[part] = output_dir

    def obsolete_paths(self) -> list[str]:
        """Return paths of superseded and uncommitted parts, for cleanup while the job is stopped.

        A running job deletes its own superseded parts, but not those from earlier runs.
        """
        retained = {
            part.name for part in [*self.parts(), *self.parts(before=self.last_batch)]
        }
        names = sorted(filter(_PART_NAME.fullmatch, self.folder.names()))
        return [f"{self.folder.path}/{name}" for name in names if name not in retained]

    def _write(self, df: DataFrame, output_dir: Folder) -> None:
        df.write.options(**WRITE_OPTIONS).parquet(output_dir.path)

    def _check_writer(self) -> None:
        """Enforce a single writer: batch IDs are scoped to a checkpoint, identified by query ID."""
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID)
        if query_id is None or _WRITER_PREFIX + query_id in self._writers:
            return
        if self._writers:
            raise ValueError(
                f"{self.folder.path} was written under another checkpoint: "
                "a new checkpoint needs a new output location"
            )
        (self.folder / (_WRITER_PREFIX + query_id)).create()
        self._writers.add(_WRITER_PREFIX + query_id)

    def _is_finished(self, part: Part) -> bool:
        if part not in self._finished:
            self._finished[part] = (self.folder / f"{part.name}/_SUCCESS").exists()
        return self._finished[part]

    def _remove_expired(self, batch: int) -> None:
        now = time.monotonic()
        for part in self._written.keys() - {*self.parts(), *self.parts(before=batch)}:
            if now - self._hidden_since.setdefault(part, now) > self.retention:
                self._written.pop(part).remove()
                self._parts.remove(part)
                self._finished.pop(part, None)
                self._sizes.pop(part, None)
                del self._hidden_since[part]
