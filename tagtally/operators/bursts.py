"""Sessionization of a game's changes into bursts that can be merged incrementally.

A burst has a ``game_id``, ``started_at``, ``ended_at``, a count of ``changes``, a count of
``writes`` (changes other than deletes), and ``tags``, each with the number of writes containing it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from tagtally.functions.lists import distinct_non_empty
from tagtally.operators.changes import DELETE

SCHEMA = (
    "game_id bigint, started_at timestamp, ended_at timestamp, changes bigint, writes bigint, "
    "tags array<struct<tag: string, holders: bigint>>"
)

# Session gap: more than 30 minutes of inactivity ends a burst.
GAP_MICROS = 30 * 60 * 1_000_000


def changes_to_bursts(changes: DataFrame) -> DataFrame:
    """Convert each change to a single-change burst."""
    is_write = col("op") != DELETE
    one = lit(1).cast("bigint")
    tags = transform(
        distinct_non_empty(when(is_write, col("tags"))),
        lambda tag: struct(tag.alias("tag"), one.alias("holders")),
    )
    return changes.select(
        "game_id",
        col("changed_at").alias("started_at"),
        col("changed_at").alias("ended_at"),
        one.alias("changes"),
        is_write.cast("bigint").alias("writes"),
        tags.alias("tags"),
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a game's ``bursts`` that overlap or are at most ``GAP_MICROS`` apart.

    Bursts that start in the same 30-minute bucket always merge, so they are pre-aggregated. The
    window then sees at most two rows per game per hour, regardless of the write rate.
    """
    start = unix_micros("started_at")
    end = unix_micros("ended_at")
    bucketed = _aggregate_bursts(bursts, start - pmod(start, lit(GAP_MICROS)))
    window = Window.partitionBy("game_id").orderBy("started_at")
    gap = start - F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = bucketed.withColumn("opens", gap > GAP_MICROS)
    return _aggregate_bursts(flagged, count_if("opens").over(window))


def burst_report(bursts: DataFrame) -> DataFrame:
    """Report each burst with ``contested_tags``, the number of tags in some but not all writes."""
    contested_count = size(
        F.filter("tags", lambda tag: tag.holders < col("writes"))
    ).cast("bigint")
    return bursts.withColumn("contested_tags", contested_count).drop("writes", "tags")


def _aggregate_bursts(bursts: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one burst per game and ``group_key``."""
    # Keep burst-level counts on the first exploded row only, to avoid double counting.
    first_row_flag = (coalesce("position", lit(0)) == 0).cast("int")
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("changes").alias("changes"),
        F.sum("writes").alias("writes"),
    ]
    entry = when(isnotnull("tag"), struct("tag", "holders"))
    return (
        bursts.withColumn("group", group_key)
        .select("*", posexplode_outer("tags").alias("position", "entry"))
        .withColumns(
            {name: col(name) * first_row_flag for name in ("changes", "writes")}
        )
        .groupBy("game_id", "group", col("entry.tag").alias("tag"))
        .agg(*agg_exprs, F.sum("entry.holders").alias("holders"))
        .groupBy("game_id", "group")
        .agg(*agg_exprs, collect_list(entry).alias("tags"))
        .drop("group")
    )
