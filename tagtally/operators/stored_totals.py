"""Reconciliation and deduplication of totals tables written by earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, zeroifnull


def get_latest_totals(appended_totals: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate append-only totals, keeping the row with the highest ``row_id`` per key.

    That row may not have the highest ``count``, since a later run may have restarted from zero.
    """
    return appended_totals.groupBy(keys).agg(
        max_by("count", "row_id").cast("bigint").alias("count"),
        count("*").alias("copies"),
    )


def reconcile(stored: DataFrame, pairs: DataFrame, role: str) -> DataFrame:
    """Report per-studio discrepancies between the ``stored`` totals and a recount of ``pairs``.

    Aggregating the union of both inputs avoids a join and treats null tags as equal.
    """
    comparison = (
        pairs.select(role, "tag", lit(1).alias("recount"))
        .unionByName(
            stored.withColumnRenamed("count", "stored"), allowMissingColumns=True
        )
        .groupBy(role, "tag")
        .agg(F.sum("recount").alias("recount"), F.max("stored").alias("stored"))
    )
    recount = col("recount")
    stored_count = col("stored")
    return comparison.groupBy(role).agg(
        count_if(recount == stored_count).alias("equal_keys"),
        count_if(recount != stored_count).alias("wrong_keys"),
        count_if(stored_count.isNull()).alias("missing_keys"),
        count_if(recount.isNull()).alias("stale_keys"),
        F.sum(F.abs(zeroifnull(recount) - zeroifnull(stored_count))).alias("gap"),
    )
