"""Ingestion metrics for late-arriving data and duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    unix_seconds,
    when,
)

from tagtally.functions.json_fields import json_object
from tagtally.storage import checkpoint

GRACE_HOURS = (0, 1, 3, 6, 12, 24, 48, 96)
SECONDS_PER_HOUR = 3600


def count_late_arrivals(
    games: DataFrame, grace_hours: Sequence[int] = GRACE_HOURS
) -> DataFrame:
    """Count timestamped ``games`` and how many would be late, per period and ``grace_hours``.

    A game is late if an earlier period has a game crawled at least ``grace_hours`` after the end
    of its hourly window. Games are pre-aggregated by period and hour before the comparison.
    """
    hour = floor(unix_seconds("crawled_at") / SECONDS_PER_HOUR).alias("hour")
    hourly_counts = checkpoint(
        games.filter("crawled_at IS NOT NULL").groupBy("batch_id", hour).count()
    )
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_watermarks = (
        hourly_counts.groupBy("batch_id")
        .agg(F.max("hour").alias("newest"))
        .select("batch_id", F.max("newest").over(preceding_window).alias("clock"))
    )
    is_late = col("hour") + col("grace_hours") < col("clock")
    return (
        hourly_counts.join(high_watermarks, "batch_id")
        .withColumn("grace_hours", explode(lit(list(grace_hours))))
        .groupBy("batch_id", "grace_hours")
        .agg(
            F.sum("count").alias("games"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_games"),
        )
    )


def deliveries(raw: DataFrame) -> DataFrame:
    """Count ``deliveries`` per period, split into ``new_documents``, ``repeats`` and ``broken``.

    A delivery is broken if its payload is not a JSON object. A document counts as new on its
    first valid delivery.
    """
    per_document = (
        raw.select(
            "doc_id",
            "batch_id",
            json_object("payload", ()).isNotNull().alias("is_whole"),
        )
        .groupBy("doc_id", "batch_id")
        .agg(count("*").alias("deliveries"), count_if("is_whole").alias("whole"))
    )
    # After aggregation, a document has one row per period regardless of duplicate deliveries.
    valid_batch_id = when(col("whole") > 0, col("batch_id"))
    is_new = col("batch_id") == F.min(valid_batch_id).over(Window.partitionBy("doc_id"))
    return (
        per_document.withColumn("is_new", is_new)
        .groupBy("batch_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count_if("is_new").alias("new_documents"),
            (F.sum("whole") - count_if("is_new")).alias("repeats"),
            (F.sum("deliveries") - F.sum("whole")).alias("broken"),
        )
    )
