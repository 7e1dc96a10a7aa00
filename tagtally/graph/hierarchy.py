"""A browsable tag hierarchy, from broad to narrow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    size,
)

from tagtally.functions.lists import coalesce_to_empty_array
from tagtally.operators.cooccurrence import tag_lifts
from tagtally.operators.counts import games_per_tag
from tagtally.operators.expand import distinct_tags
from tagtally.operators.skew import HotKeys
from tagtally.storage import Workspace, materialize

MIN_SHARED_GAMES = 10


def build_tag_hierarchy(
    games: DataFrame, min_shared: int = MIN_SHARED_GAMES
) -> DataFrame:
    """Return ``parent``, ``root``, ``depth``, ``games`` and ``branch_games`` for each ``tag``.

    Tag A is broader than tag B if A has more games and they co-occur in at least half of B's games
    and at least ``min_shared`` games. The parent is the broader tag with the fewest games, with
    ties broken by ascending tag name. ``branch_games`` counts the games that have the tag or any
    of its descendants.
    """
    tag_counts, tagged_games = games_per_tag(games)
    pairs = tag_lifts(
        games, tag_counts.filter(col("games") >= min_shared), tagged_games
    )
    with Workspace() as workspace:
        parents = workspace.save(
            _find_parents(pairs.filter(col("games") >= min_shared))
        )
        ancestors = _find_ancestors(parents, workspace)

        game_tags = HotKeys(tag_counts, "tag", "games").join(
            distinct_tags(games, ["game_id"]), ancestors, "game_id", how="left"
        )
        path_to_root = array_prepend(coalesce_to_empty_array("ancestors"), col("tag"))
        branches = game_tags.select(
            "game_id", explode(path_to_root).alias("tag")
        ).distinct()
        return materialize(
            tag_counts.join(ancestors, "tag", "left")
            .join(branches.groupBy("tag").agg(count("*").alias("branch_games")), "tag")
            .select(
                "tag",
                get("ancestors", 0).alias("parent"),
                element_at(path_to_root, -1).alias("root"),
                (size(path_to_root) - 1).alias("depth"),
                "games",
                "branch_games",
            )
        )


def _find_parents(pairs: DataFrame) -> DataFrame:
    tags = [
        expr(f"named_struct('games', games_{side}, 'tag', tag_{side})") for side in "ab"
    ]
    narrow, broad = least(*tags), greatest(*tags)
    return (
        pairs.filter((broad.games > narrow.games) & (2 * col("games") >= narrow.games))
        .groupBy(narrow.tag.alias("tag"))
        .agg(F.min(broad).tag.alias("parent"))
    )


def _find_ancestors(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``ancestors`` of each non-root ``tag``, ordered from parent to root.

    Uses pointer jumping, which doubles the path length in each iteration.
    """
    paths = parents.selectExpr(
        "tag", "array(parent) AS ancestors", "parent AS open_end"
    )
    while not (frontier := paths.filter("open_end IS NOT NULL")).isEmpty():
        suffixes = paths.toDF("open_end", "further", "next_end")
        extended = HotKeys.of(frontier, "open_end").join(
            frontier, suffixes, "tag", how="left"
        )
        paths = workspace.save(
            paths.filter("open_end IS NULL").union(
                extended.select(
                    "tag",
                    concat("ancestors", coalesce_to_empty_array("further")),
                    "next_end",
                )
            )
        )
    return paths.drop("open_end")
