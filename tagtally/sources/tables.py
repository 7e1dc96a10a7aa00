"""Readers for the catalog's tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.storage import Folder

LIST_COLUMNS = ("developer", "publisher", "tags")
LISTS_SCHEMA = ", ".join(f"{name} array<string>" for name in LIST_COLUMNS)

SCHEMAS = {
    "games": f"game_id bigint, batch_id bigint, crawled_at timestamp, title string, {LISTS_SCHEMA}",
    "game_docs": "doc_id bigint, batch_id bigint, payload string",
    "game_changes": (
        "change_id bigint, game_id bigint, batch_id bigint, changed_at timestamp, op string, "
        + LISTS_SCHEMA
    ),
    "stored_word_counts": "tag string, count bigint",
    "stored_publisher_tags": "publisher string, tag string, count bigint",
    "stored_developer_tags": "row_id bigint, publisher string, tag string, count bigint",
}

# Parquet's default row group size. A row group is always read by a single task.
ROW_GROUP_BYTES = 128 << 20

# Minimum amount of Parquet data that justifies a separate task.
MIN_TASK_BYTES = 384 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, widening any stored 32-bit counts."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed catalog, partitioned for exploding each game into many rows."""
    games = read_table(spark, data_dir, "games")
    return repartition_for_parallelism(games, table_path(data_dir, "games"), "game_id")


def read_game_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON documents, partitioned for parallel parsing."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "game_docs"), table_path(data_dir, "game_docs")
    )


def repartition_for_parallelism(
    table: DataFrame, path: str, *unique_key: str
) -> DataFrame:
    """Repartition the table at ``path`` if it has too few row groups to use most of the cores.

    Only small tables and single files are shuffled; other tables keep their input partitioning.
    """
    spark = table.sparkSession
    usage = Folder(spark, path).usage()
    num_row_groups = max(usage.files, usage.bytes // ROW_GROUP_BYTES)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, usage.bytes // MIN_TASK_BYTES
    )
    return (
        table.repartition(num_tasks, *unique_key)
        if num_tasks > 2 * num_row_groups
        else table
    )
