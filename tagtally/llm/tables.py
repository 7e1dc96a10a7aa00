"""Readers for corpus tables, each stored as a Parquet file or folder named ``<table>.parquet``.

documents      doc_id, text, lang, source, n_chars
benchmark      item_id, text
pages          page_id, url, html
embeddings     vec_id, embedding
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from tagtally.sources.tables import repartition_for_parallelism, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioned for parallel word-level processing."""
    documents = read_table(spark, data_dir, "documents")
    return repartition_for_parallelism(
        documents, table_path(data_dir, "documents"), "doc_id"
    )
