"""Batch and streaming readers for document folders, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagtally.sources.tables import LISTS_SCHEMA, SCHEMAS

RAW_SCHEMA = SCHEMAS["game_docs"]

# The game fields required to compute the counts.
COUNTED_FIELDS_SCHEMA = f"game_id bigint, {LISTS_SCHEMA}"

# A backlog is processed in micro-batches of this many files, each committed on completion.
FILES_PER_BATCH = 10_000

# By default, Spark skips files more than a week older than the newest one it has seen, and
# reads fields of the wrong type as null.
STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "mode": "FAILFAST",
}


def write_json_documents(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder as JSON Lines."""
    rows.write.json(
        path, ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    schema: str = COUNTED_FIELDS_SCHEMA,
    file_format: str = "json",
) -> DataFrame:
    """Read the fields in ``schema`` from every document in a folder, ignoring other fields.

    A type mismatch fails the read instead of producing null, which is Spark's default. For
    documents that may not match the schema, use ``operators.documents.decode``.
    """
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


def stream_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream existing and new documents from a folder and its subfolders.

    Each batch reads at most ``files_per_batch`` files, oldest first, or all available files if it
    is ``None``. Additional ``options`` are passed to Spark's file source.
    """
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**STREAM_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**options).load(path)


def stream_json_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream JSON Lines files as raw, unparsed documents."""
    lines = stream_documents(
        spark, path, "payload string", "text", files_per_batch, **options
    )
    return to_raw_documents(lines)


def to_raw_documents(payloads: DataFrame) -> DataFrame:
    """Convert a ``payload`` column to the raw document schema, with null document and batch IDs."""
    null_id = lit(None).cast("bigint")
    return payloads.select(
        null_id.alias("doc_id"), null_id.alias("batch_id"), "payload"
    )
