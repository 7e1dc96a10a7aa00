"""Explode games into lines, words and studio-tag pairs. None of these transforms shuffle.

Each transform accepts a batch or streaming DataFrame. ``keep_cols`` lists the game columns to
pass through, and ``role`` selects the studio array column: ``developer`` or ``publisher``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    explode_outer,
    size,
    when,
)

from tagtally.functions.lists import contains_empty_string, distinct_non_empty
from tagtally.functions.words import MARKUP, concat_tags, tokenize_tags

ROLES = ("developer", "publisher")


def drop_blank_games(games: DataFrame, filter_col: str = "developer") -> DataFrame:
    """Drop games whose ``filter_col`` array contains an empty string."""
    return games.filter(~contains_empty_string(filter_col))


def lines(
    games: DataFrame, keep_cols: Sequence[str] = (), markup: Sequence[str] = MARKUP
) -> DataFrame:
    """Concatenate each game's tags into one cleaned ``line``, dropping empty lines."""
    # A filter on the line would be pushed below the projection and clean every game twice.
    non_empty_lines = array_remove(array(concat_tags("tags", markup)), "")
    return games.filter("tags IS NOT NULL").select(
        *keep_cols, explode(non_empty_lines).alias("line")
    )


def words(
    games: DataFrame, keep_cols: Sequence[str] = (), markup: Sequence[str] = MARKUP
) -> DataFrame:
    """Tokenize tags into one row per word occurrence, in column ``tag``."""
    return games.select(*keep_cols, explode(tokenize_tags("tags", markup)).alias("tag"))


def explode_studios(
    games: DataFrame,
    role: str,
    keep_cols: Sequence[str] = (),
    filter_col: str = "developer",
) -> DataFrame:
    """Apply ``drop_blank_games``, then emit a row with ``tags`` per game and non-empty studio."""
    return (
        drop_blank_games(games, filter_col)
        .select(*keep_cols, explode(role).alias(role), "tags")
        .filter(col(role) != "")
    )


def explode_tags(games: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each game's tags into one row per element, in column ``tag``."""
    return games.select(*keep_cols, explode("tags").alias("tag"))


def pairs(
    games: DataFrame,
    role: str,
    keep_cols: Sequence[str] = (),
    filter_col: str = "developer",
) -> DataFrame:
    """Apply ``drop_blank_games``, then emit a row per game, non-empty studio and raw ``tag``.

    Arrays are not deduplicated: duplicates produce duplicate pairs. Null and empty tags are kept.
    """
    return explode_tags(
        explode_studios(games, role, keep_cols, filter_col), [*keep_cols, role]
    )


def explode_pairs_with_placeholder(
    games: DataFrame, role: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``pairs`` plus placeholders (null studio and tag), so every game has at least one row.

    This preserves periods that have games but no pairs in downstream aggregations.
    """
    studio = col(role)
    has_pairs = ~contains_empty_string("developer") & (size("tags") > 0)
    return (
        games.select(
            *keep_cols, explode_outer(when(has_pairs, studio)).alias(role), "tags"
        )
        .withColumn(role, when(studio != "", studio))
        .withColumn("tags", when(studio.isNotNull(), col("tags")))
        .select(*keep_cols, role, explode_outer("tags").alias("tag"))
    )


def distinct_tags(games: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per game and distinct non-empty ``tag``."""
    return games.select(*keep_cols, explode(distinct_non_empty("tags")).alias("tag"))


def explode_distinct_studios(
    games: DataFrame, role: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per game and distinct non-empty studio, with the game's ``tags``."""
    return games.select(
        *keep_cols, explode(distinct_non_empty(role)).alias(role), "tags"
    )


def explode_distinct_pairs(
    games: DataFrame, role: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each game's distinct (studio, ``tag``) pairs without applying ``drop_blank_games``."""
    return distinct_tags(
        explode_distinct_studios(games, role, keep_cols), [*keep_cols, role]
    )
