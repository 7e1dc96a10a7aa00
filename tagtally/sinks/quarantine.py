"""A sink that routes valid and invalid documents to separate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size, when

from tagtally.operators.documents import with_faults
from tagtally.sources.documents import RAW_SCHEMA
from tagtally.storage import Folder

QUARANTINE_SCHEMA = f"{RAW_SCHEMA}, faults array<struct<field: string, fault: string>>"


class Quarantine:
    """Manages the ``table=accepted`` and ``table=quarantined`` Parquet tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._accepted = self.folder / "table=accepted"
        self._quarantined = self.folder / "table=quarantined"

    def sort(self, raw_df: DataFrame) -> None:
        """Write both tables in one pass, so each document is parsed once and routed to only one."""
        target_table = when(size("faults") == 0, "accepted").otherwise("quarantined")
        validated_df = with_faults(raw_df).withColumn("table", target_table)
        validated_df.write.partitionBy("table").parquet(self.folder.path)
        self._accepted.create()
        self._quarantined.create()

    def accepted(self) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(self._accepted.path)

    def quarantined(self) -> DataFrame:
        """Read the invalid documents with their payload and validation errors (``faults``)."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self._quarantined.path)

    def faults(self) -> DataFrame:
        """Return one row per quarantined document and validation error."""
        return self.quarantined().select("doc_id", "batch_id", inline("faults"))
