"""Recommendations of tags that a studio is likely to adopt next."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagtally.graph.weighted import explode_bidirectional_edges
from tagtally.operators.cooccurrence import count_shared_games
from tagtally.operators.counts import games_per_pair, games_per_tag, get_max_batch_id
from tagtally.operators.skew import HotKeys
from tagtally.operators.top_sums import top_n_weighted_sums
from tagtally.storage import Workspace

# Smoothing pseudo-count: added to each tag's game count to downweight rare tags.
PRIOR_GAMES = 10

# Sentinel source key for the catalog-wide prior. Tags are never blank, so it cannot collide.
_CATALOG = ""


def recommend_tags(history: DataFrame, role: str, n: int = 5) -> DataFrame:
    """Rank the top ``n`` unused tags for each studio that has tags in ``history``.

    Uses item-to-item collaborative filtering: each tag on each of a studio's games scores every
    other tag by the share of its games on which the two co-occur. Each tag's share of all games is
    added as a popularity prior, so a studio gets fewer than ``n`` only if it has nearly all tags.
    """
    tag_counts, num_tagged_games = games_per_tag(history)
    with Workspace() as workspace:
        used_tags = workspace.save(
            games_per_pair(history, role).toDF("item", "tag", "weight")
        )
        pairs = workspace.save(
            count_shared_games(history).withColumnRenamed("games", "shared")
        )
        edges = pairs.select(explode_bidirectional_edges("tag_a", "tag_b"), "shared")
        edge_counts = HotKeys.of(edges, "node").join(
            edges, tag_counts.toDF("node", "games"), "neighbour"
        )
        scores = edge_counts.selectExpr(
            "node", "neighbour", f"shared / (games + {PRIOR_GAMES})"
        ).union(
            tag_counts.select(
                lit(_CATALOG), "tag", col("games") / max(num_tagged_games, 1)
            )
        )
        weights = used_tags.union(
            used_tags.select("item", lit(_CATALOG), lit(1)).distinct()
        )
        top_tags = top_n_weighted_sums(
            weights.toDF("item", "source", "weight"),
            scores.toDF("source", "tag", "value"),
            n,
            excluded=used_tags,
        )
    return top_tags.withColumnRenamed("item", role)


def evaluate_recommendations(games: DataFrame, role: str, n: int = 5) -> DataFrame:
    """Recommend tags with the latest period held out, and flag those ``adopted`` in that period."""
    is_history = col("batch_id") < lit(get_max_batch_id(games))
    return (
        recommend_tags(games.filter(is_history), role, n)
        .join(games_per_pair(games.filter(~is_history), role), [role, "tag"], "left")
        .select(role, "rank", "tag", col("games").isNotNull().alias("adopted"))
    )
