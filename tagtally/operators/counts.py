"""Counts of words, pairs and tags.

With map-side aggregation, even a hot word or studio sends only one row per task to its reducer.
Small studios do not benefit from partial aggregation, so their games are shuffled into tasks of
bounded size and counted there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tagtally.functions.lists import (
    has_non_empty_value,
    distinct_non_empty,
    add_subtotal_marker,
)
from tagtally.operators import expand
from tagtally.operators.skew import aggregate_with_skew_handling, detect_skew
from tagtally.storage import checkpoint


def word_counts(games: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each word (``tag``), grouped by ``group_cols``."""
    return expand.words(games, group_cols).groupBy(*group_cols, "tag").count()


def pair_counts(
    games: DataFrame, role: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each pair of studio and untokenized ``tag``, grouped by ``group_cols``."""
    keys = [*group_cols, role]
    studios = expand.explode_studios(games, role, group_cols)

    def count_pairs(df: DataFrame) -> DataFrame:
        return expand.explode_tags(df, keys).groupBy(*keys, "tag").count()

    return (
        count_pairs(studios)
        if games.isStreaming
        else aggregate_with_skew_handling(studios, keys, count_pairs)
    )


def pack_pairs(games: DataFrame, role: str) -> DataFrame:
    """Pack pairs into rows of a studio and ``tags``, where each tag represents ``count`` pairs.

    The result is safe to shuffle by studio: non-skewed studios have one row per game, and skewed
    studios are pre-aggregated to one row per tag.
    """
    studios = expand.explode_studios(games, role)
    is_skewed, _ = detect_skew(studios, [role])
    non_skewed = studios.filter(~is_skewed).withColumn("count", lit(1))
    skewed = (
        expand.explode_tags(studios.filter(is_skewed), [role])
        .groupBy(role, "tag")
        .count()
    )
    return non_skewed.unionByName(
        skewed.select(role, array("tag").alias("tags"), "count")
    )


def get_latest_period_counts(
    period_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest ``batch_id`` and its ``count`` for each key in ``period_counts``."""
    return period_counts.groupBy(*keys).agg(
        F.max("batch_id").alias("batch_id"), max_by("count", "batch_id").alias("count")
    )


def games_per_pair(games: DataFrame, role: str) -> DataFrame:
    """Count ``games`` per studio and ``tag``."""

    def count_games(df: DataFrame) -> DataFrame:
        pairs = expand.distinct_tags(df, [role])
        return pairs.groupBy(role, "tag").agg(count("*").alias("games"))

    studios = expand.explode_distinct_studios(games, role)
    return (
        count_games(studios)
        if games.isStreaming
        else aggregate_with_skew_handling(studios, [role], count_games)
    )


def games_per_tag(games: DataFrame) -> tuple[DataFrame, int]:
    """Count ``games`` per ``tag`` and the total number of tagged games in a single scan."""
    counts = checkpoint(
        games.select(posexplode(distinct_non_empty("tags")).alias("position", "tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("games"), count_if(col("position") == 0).alias("first_of")
        )
    )
    return counts.drop("first_of"), counts.agg(F.sum("first_of")).first()[0] or 0


def profiles(totals: DataFrame, role: str) -> DataFrame:
    """Collect each studio's pair ``totals`` into a ``profile`` array sorted by tag.

    The array grows with the studio's distinct tags, not with its games.
    """
    entries = collect_list(struct("tag", "count"))
    return totals.groupBy(role).agg(sort_array(entries).alias("profile"))


def studio_rollup(games: DataFrame) -> DataFrame:
    """Count distinct ``games`` by publisher, developer and tag, with subtotals at lower ``depth``.

    Each game is exploded into each of its groups exactly once, so a plain count equals a distinct
    count and no game key is shuffled.
    """
    levels = ("publisher", "developer", "tag")
    rows = games.filter(
        has_non_empty_value("publisher")
        & has_non_empty_value("developer")
        & has_non_empty_value("tags")
    ).select(
        distinct_non_empty("publisher").alias("publisher"),
        distinct_non_empty("developer").alias("developer"),
        distinct_non_empty("tags").alias("tag"),
    )

    parent_not_null = lit(True)
    for level in levels:
        groups = add_subtotal_marker(when(parent_not_null, col(level)))
        rows = rows.withColumn(level, groups if level == "tag" else explode(groups))
        parent_not_null = col(level).isNotNull()

    def count_games(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("tag", explode_outer("tag"))
        return exploded.groupBy(*levels).agg(F.sum("games").alias("games"))

    # This row ensures a grand total of 0 when no games pass the filter.
    zero_row = games.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("games")
    )
    rows = rows.withColumn("games", lit(1)).unionByName(
        zero_row, allowMissingColumns=True
    )
    depth = sum(col(level).isNotNull().cast("int") for level in levels)
    return aggregate_with_skew_handling(rows, levels[:-1], count_games).select(
        depth.alias("depth"), "*"
    )


def get_max_batch_id(games: DataFrame) -> int | None:
    """Return the maximum ``batch_id``, or ``None`` if there are no games."""
    return games.agg(F.max("batch_id")).first()[0]
