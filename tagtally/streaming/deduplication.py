"""Deduplicated totals for a feed with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators import expand
from tagtally.operators.documents import decode
from tagtally.streaming.job import Locations, foreach_batch_writer
from tagtally.streaming.relay import TwoStageJob


class DeduplicatedTotalsJob(TwoStageJob):
    """Counts documents per whole tag, deduplicating by ``doc_id``.

    The first delivery containing a JSON object is used, so a truncated document is counted once
    it arrives intact. The first stage deduplicates within a batch, keeping the delivery with the
    lowest ``batch_id``, then the smallest payload. ``dropDuplicates`` alone would be
    nondeterministic and would shuffle all copies of a document to one task. The second stage
    keeps the seen IDs and the totals in Spark's state store, so no table lookup is needed.
    """

    input_table = "game_docs"
    input_columns = ("doc_id", "batch_id", "payload")
    default_period = "5 seconds"
    second_step = "deduplicated_totals"
    passed_schema = "doc_id bigint, tags array<string>"

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.totals = locations.keyed_table(
            "tag_totals", "tag string, documents bigint", ["tag"]
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries = decode(source, ("tags",)).filter("is_object")
        return {"first_deliveries": foreach_batch_writer(deliveries, self._condense)}

    def accumulating(self, staged_df: DataFrame) -> DataStreamWriter:
        tags = expand.distinct_tags(staged_df.dropDuplicates(["doc_id"]))
        totals = tags.groupBy("tag").agg(count("*").alias("documents"))
        return foreach_batch_writer(totals, self.totals.upsert)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _condense(self, deliveries: DataFrame, batch: int) -> None:
        first_tags = min_by("tags", struct("batch_id", "payload")).alias("tags")
        self.pass_on(deliveries.groupBy("doc_id").agg(first_tags), batch)
