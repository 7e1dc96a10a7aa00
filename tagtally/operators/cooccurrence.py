"""Tag co-occurrence counts and lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tagtally.functions.lists import slice_after, distinct_non_empty
from tagtally.operators.counts import games_per_tag

# Chunk size: one task pairs at most this many of a game's tags with the tags that follow them.
STRIP_TAGS = 256


def count_shared_games(games: DataFrame) -> DataFrame:
    """Count the ``games`` that have both ``tag_a`` and ``tag_b``, where ``tag_a < tag_b``.

    Pairs are generated per game and aggregated map-side, which avoids a self-join. Very long tag
    lists are first split into chunks and distributed across tasks.
    """
    tag_set = sort_array(distinct_non_empty("tags")).alias("tags")
    is_oversized = size("tags") > STRIP_TAGS
    chunks = (
        games.filter(is_oversized)
        .select(tag_set)
        .withColumn("start", explode(sequence(lit(0), size("tags"), lit(STRIP_TAGS))))
        .select(slice_after("tags", col("start") - 1).alias("tags"))
        .repartition(games.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        games.filter(~is_oversized)
        .select(tag_set)
        .union(chunks)
        .select(
            "tags",
            posexplode(F.slice("tags", 1, STRIP_TAGS)).alias("position", "tag_a"),
        )
        .select("tag_a", explode(slice_after("tags", col("position"))).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("games"))
    )


def tag_lifts(
    games: DataFrame, tag_counts: DataFrame, num_tagged_games: int
) -> DataFrame:
    """Add ``games_a``, ``games_b`` and ``lift`` to the output of ``count_shared_games``.

    Lift is the ratio of observed co-occurrences to those expected under independence. Only tags in
    ``tag_counts`` are kept. ``tag_counts`` and ``num_tagged_games`` are as returned by
    ``counts.games_per_tag``.
    """
    marginal_product = col("games_a").cast("double") * col("games_b")
    return (
        count_shared_games(games)
        .join(tag_counts.toDF("tag_a", "games_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "games_b"), "tag_b")
        .withColumn("lift", col("games") * float(num_tagged_games) / marginal_product)
    )


def cooccurrence(games: DataFrame) -> DataFrame:
    """Return every co-occurring tag pair with its count of shared ``games`` and its ``lift``."""
    return tag_lifts(games, *games_per_tag(games)).select(
        "tag_a", "tag_b", "games", "lift"
    )
