"""An append table that uses compaction to limit the number of part directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagtally.operators.skew import broadcast_if_small
from tagtally.sinks.batch_table import RETENTION_SECONDS, BatchTable

MAX_PARTS = 32


class AppendTable:
    """A table that stores rows with their batch ID and compacts parts as they accumulate."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_parts: int = MAX_PARTS,
        retention: float = RETENTION_SECONDS,
    ):
        self.log = BatchTable(spark, path, f"{schema}, _batch bigint", retention)
        self.max_parts = max_parts

    def append(self, df: DataFrame, batch: int, since: int | None = None) -> None:
        """Append ``df``, replacing earlier writes of ``batch`` or of batches from ``since`` on."""
        since = batch if since is None else since
        if len(self.log.parts()) >= self.max_parts and since > self.log.last_batch:
            parts = self.log.parts_to_merge()
            merged_df = self.log.scan(parts).hint("rebalance")
            self.log.replace(merged_df, parts[-1].last, since=parts[0].first)
        self.log.replace(df.withColumn("_batch", lit(batch)), batch, since=since)

    def read(self) -> DataFrame:
        return self.log.read().drop("_batch")

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one preceding batch ``before``."""
        parts = self.log.parts(before)[-1:]
        is_latest = col("_batch").isin([part.last for part in parts])
        return self.log.scan(parts).filter(is_latest).drop("_batch")

    def read_newest_per(self, column: str) -> DataFrame:
        """For each value of ``column``, return its rows from the latest batch containing it.

        For low-cardinality columns, such as the period, a broadcast join avoids shuffling the rows.
        """
        df = self.log.read()
        latest_df = broadcast_if_small(
            df.groupBy(column).agg(F.max("_batch").alias("_batch"))
        )
        return df.join(latest_df, [column, "_batch"], "semi").select(df.columns[:-1])
