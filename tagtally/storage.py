"""Folders and scratch tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# File systems with atomic directory renames. Object stores copy file by file.
ATOMIC_MOVE_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")


@dataclass(frozen=True)
class StorageUsage:
    """The file count and total size of a file or folder."""

    files: int
    bytes: int


class Folder:
    """A path on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on any machine."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def usage(self) -> StorageUsage:
        summary = self._fs.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def moves_atomically(self) -> bool:
        return self._fs.getUri().getScheme() in ATOMIC_MOVE_SCHEMES

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a new, uniquely named path inside this folder."""
        return OwnFolder(self, prefix)


class OwnFolder(Folder):
    """A uniquely named folder owned by this process. Only owned folders can be removed."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


_scratch_roots: dict[tuple[str, str], OwnFolder] = {}


def get_shared_path(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would be a
    different folder on each machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if path is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="tagtally-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return path


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique path under this process's scratch root in the shared folder."""
    shared_path = get_shared_path(spark)
    key = (spark.sparkContext.applicationId, shared_path)
    if key not in _scratch_roots:
        _scratch_roots[key] = Folder(spark, shared_path).new_child("tagtally")
    return _scratch_roots[key].new_child(prefix)


def remove_scratch() -> None:
    """Remove every ``new_scratch_folder`` path. Consume results first, as they are read lazily."""
    while _scratch_roots:
        _, root = _scratch_roots.popitem()
        root.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_path(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless already configured.

    The files would otherwise fill the executors' disks until a later garbage collection.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table in the shared folder.

    This costs slightly more than ``checkpoint``, but the result is compressed, columnar and
    removable, and gives the optimizer accurate size statistics. Iterative self-joins need those
    because size estimates would multiply with each iteration. As a context manager, it returns
    the DataFrame and removes the table on exit.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self.folder = new_scratch_folder(spark, "table")
        with releasing_shuffles(spark):
            rows.write.parquet(self.folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self.folder.remove()


class Workspace:
    """A context manager that releases one computation's scratch tables and caches on exit."""

    def __init__(self):
        self._tables: list[ScratchTable] = []
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        while self._tables:
            self._tables.pop().remove()

    def cache(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows`` on the executors. Unlike ``save``, this preserves partitioning."""
        self._cached.append(rows.persist())
        # Spark uses a cache's partitioning only after it has been materialized.
        rows.count()
        return rows

    def save(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``rows`` to a scratch table, then remove the one backing ``replacing``, if any."""
        self._tables.append(ScratchTable(rows))
        for table in [table for table in self._tables if table.rows is replacing]:
            self._tables.remove(table)
            table.remove()
        return self._tables[-1].rows


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a computation's result as a scratch table that lasts until ``remove_scratch``."""
    return ScratchTable(rows).rows
