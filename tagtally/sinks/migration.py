"""Migration of raw documents with schema drift into a single typed table."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators.documents import recover_latest
from tagtally.sinks.batch_table import BatchTable
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.documents import RAW_SCHEMA
from tagtally.sources.tables import LISTS_SCHEMA

CATALOG_SCHEMA = f"doc_id bigint, batch_id bigint, {LISTS_SCHEMA}, recovered boolean"


class Migration:
    """Writes a typed ``catalog`` and a ``quarantine`` for unmigrated IDs under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.catalog = KeyedTable(spark, f"{path}/catalog", CATALOG_SCHEMA, ["doc_id"])
        self.quarantine = BatchTable(spark, f"{path}/quarantine", RAW_SCHEMA)

    def run(self, raw_df: DataFrame) -> None:
        """Load both tables from the full collection, replacing the output of any previous run."""
        self.catalog.upsert(recover_latest(raw_df), batch=0)
        self.quarantine.replace(
            raw_df.join(self.catalog.read(), "doc_id", "anti"), batch=0
        )
