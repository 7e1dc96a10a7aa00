"""Ingest raw documents into a landing table that other jobs can replay."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tagtally.sources.documents import RAW_SCHEMA
from tagtally.streaming.job import Locations, StreamJob


class LandingJob(StreamJob):
    """Writes each record, unchanged and exactly once, to a table partitioned by ``batch_id``."""

    input_table = "game_docs"
    input_columns = ("doc_id", "batch_id", "payload")

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.path = f"{locations.output}/landed_documents"

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        writer = source.select(*self.input_columns).writeStream.format("parquet")
        return {
            "landed_documents": writer.partitionBy("batch_id").option("path", self.path)
        }

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(RAW_SCHEMA)
            .parquet(self.path)
            .select(*self.input_columns)
        )
