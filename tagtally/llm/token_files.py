"""Read and write binary token files for training, encoded as patched frame-of-reference blocks.

A dataset is a folder of ``.ids`` files (see ``kernels.token_shards``) and a Parquet ``manifest``
that lists each ``file`` with its global ``start`` token offset, ``n_documents`` and ``n_tokens``.
Executors write the files. The manifest is committed last and lists only files from successful
tasks, so orphaned files from a lost executor are never read.
"""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from tagtally.llm.kernels import token_shards
from tagtally.llm.kernels.resident import CachedBroadcast
from tagtally.llm.kernels.tokens import Encoder
from tagtally.llm.text import coalesce_to_empty_string
from tagtally.session import get_shuffle_partitions
from tagtally.storage import Folder, ScratchTable

# Roll over to a new file after this many token ids, at about two bytes each.
SHARD_IDS = 1 << 27

_MANIFEST_SCHEMA = "file string, start bigint, n_documents bigint, n_tokens bigint"


def load_encoder(
    filename: str, by_word: bool = False, folder: str | None = None
) -> Encoder:
    """Load a tokenizer from a JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    return Encoder(path.read_text(encoding="utf-8"), by_word)


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and is not empty."""
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must be a new or empty folder accessible to Spark and ``pyarrow.fs`` on every executor.
    Null or empty text produces only ``end_id``. Null document ids sort last, and rows with the same
    id are all written, ordered by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    require_empty_path(spark, path)
    folder = Folder(spark, path)
    folder.create()

    # The last sort key lets range partitioning split large groups of duplicate rows.
    sort_keys = (asc_nulls_last("doc_id"), "text_hash", "origin")
    writer = partial(
        token_shards.write_shards,
        folder=folder.uri(),
        encoder=CachedBroadcast(spark, encoder),
        end_id=end_id,
        shard_ids=shard_ids,
    )
    file_metadata = (
        documents.select(
            col("doc_id").cast("bigint"), coalesce_to_empty_string("text").alias("text")
        )
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            writer,
            "file string, task bigint, offset bigint, n_documents bigint, n_tokens bigint",
        )
    )
    with ScratchTable(file_metadata) as files:
        # An unpartitioned window is safe here: it has one row per task regardless of corpus size.
        preceding_tasks = Window.orderBy("task").rowsBetween(
            Window.unboundedPreceding, -1
        )
        task_offsets = (
            files.groupBy("task")
            .agg(F.sum("n_tokens").alias("ids"))
            .select(
                "task",
                coalesce(F.sum("ids").over(preceding_tasks), lit(0)).alias("before"),
            )
        )
        start = (col("before") + col("offset")).alias("start")
        manifest = files.join(task_offsets, "task").select(
            "file", start, "n_documents", "n_tokens"
        )
        manifest.write.parquet((folder / "manifest").path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` token offset and token ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    files = read_manifest(spark, path).select("file", "start")
    return files.repartitionByRange(get_shuffle_partitions(spark), "start").mapInArrow(
        partial(token_shards.read_shards, folder=Folder(spark, path).uri()),
        "doc_id bigint, start bigint, ids binary",
    )
