"""Streaming heavy-hitter pairs, with bounded state regardless of key cardinality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    nth_value,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tagtally.operators import expand
from tagtally.sources.tables import LIST_COLUMNS
from tagtally.streaming.job import Locations, StreamJob, foreach_batch_writer


class HeavyPairsJob(StreamJob):
    """Tracks the most frequent publisher-tag pairs in a Misra-Gries summary.

    The summary holds at most ``counters`` keys, plus a null-publisher row with the total pair
    count N. Each batch adds its exact counts, keeps the top keys and subtracts the largest evicted
    count from them (Agarwal et al., "Mergeable Summaries", 2012). Regardless of batch boundaries,
    estimates never overcount, and undercount by at most N / (``counters`` + 1).
    """

    input_columns = LIST_COLUMNS
    counters = 8000

    # A key is reported if its estimate is at least the total pair count divided by this value.
    listed_one_in = 4000

    def __init__(self, locations: Locations):
        super().__init__(locations)
        self.summary = locations.batch_table(
            "heavy_pair_summary", "publisher string, tag string, estimate bigint"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "heavy_pairs": foreach_batch_writer(
                expand.pairs(source, "publisher"), self._merge
            )
        }

    def result(self) -> DataFrame:
        summary = self.summary.read()
        is_total = col("publisher").isNull()
        total = summary.filter(is_total).agg(F.max("estimate")).scalar()
        return (
            summary.filter(~is_total)
            .withColumn("total_pairs", total)
            .filter(col("estimate") >= col("total_pairs") / self.listed_one_in)
        )

    def _merge(self, pairs: DataFrame, batch: int) -> None:
        is_key = col("publisher").isNotNull()
        sort_order = [is_key, desc("estimate")]
        key_and_total = array(struct("publisher", "tag"), lit(None))
        top_estimates = (
            pairs.select(inline(key_and_total), lit(1).alias("estimate"))
            .unionByName(self.summary.read(before=batch))
            .groupBy("publisher", "tag")
            .agg(F.sum("estimate").alias("estimate"))
            .orderBy(*sort_order)
            .limit(self.counters + 2)
        )
        unbounded_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        max_evicted = zeroifnull(
            nth_value("estimate", self.counters + 2).over(unbounded_window)
        )
        decremented = col("estimate") - when(is_key, max_evicted).otherwise(0)
        self.summary.replace(
            top_estimates.withColumn("estimate", decremented).filter("estimate > 0"),
            batch,
        )
