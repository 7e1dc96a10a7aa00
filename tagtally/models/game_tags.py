"""Tag suggestions for games, based on title tokens, developers and publishers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from tagtally.functions.lists import (
    has_non_empty_value,
    distinct_non_empty,
    add_subtotal_marker,
)
from tagtally.operators.counts import games_per_tag, get_max_batch_id
from tagtally.operators.skew import split_by_skew
from tagtally.operators.top_sums import top_n_weighted_sums
from tagtally.storage import ScratchTable, Workspace, materialize

# Smoothing pseudo-count: adds this many average games to each feature to downweight rare ones.
PRIOR_GAMES = 20

# Number of most frequent tags whose shares are broadcast. The rest use a shuffle join.
COMMON_TAGS = 4096

# Sentinel for the bias feature that every game in the catalog has.
_CATALOG = 0


def _hashed_features() -> Column:
    """Hash a game's title tokens, developers and publishers into a feature array."""
    sources = {
        "title": regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        "developer": col("developer"),
        "publisher": col("publisher"),
    }

    def hash_values(source: str) -> Column:
        return transform(
            distinct_non_empty(sources[source]),
            lambda text: xxhash64(lit(source), text),
        )

    return concat(*map(hash_values, sources))


def _count_feature_tags(
    known: DataFrame, required_features: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count ``games`` per feature (``clue``) and ``tag``, with the feature's total in ``seen``.

    Each game's tags are shuffled as one array. Non-skewed features are counted only if they are
    in ``required_features``.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("clue", explode(add_subtotal_marker("tags")).alias("tag"))
        return pairs.groupBy("clue", "tag").agg(count("*").alias("games"))

    tag_sets = known.withColumn("tags", distinct_non_empty("tags"))
    features = tag_sets.select("tags", explode(_hashed_features()).alias("clue"))
    non_skewed, skewed = split_by_skew(features, ["clue"])
    feature_total = F.max("games").over(Window.partitionBy("clue"))
    non_skewed = count_pairs(
        non_skewed.join(required_features.hint("shuffle_hash"), "clue", "semi")
    )
    skewed = workspace.save(count_pairs(skewed))
    skewed_totals = broadcast(
        skewed.filter("tag IS NULL").selectExpr("clue", "games AS seen")
    )
    counts = non_skewed.withColumn("seen", feature_total).unionByName(
        skewed.join(skewed_totals, "clue")
    )
    return workspace.save(counts.filter("tag IS NOT NULL"))


def _compute_excess_shares(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each tag's smoothed ``excess`` share per feature, keeping only positive values."""
    common_shares = broadcast(shares.orderBy(desc("share"), "tag").limit(COMMON_TAGS))
    excess = (col("games") - col("seen") * col("share")) / (col("seen") + PRIOR_GAMES)
    return (
        counts.join(common_shares, "tag")
        .unionByName(counts.join(common_shares, "tag", "anti").join(shares, "tag"))
        .select("clue", "tag", excess.alias("excess"))
        .filter("excess > 0")
    )


def suggest_game_tags(
    known: DataFrame, target_games: DataFrame, n: int = 5
) -> DataFrame:
    """Rank the ``n`` most likely tags for each of ``target_games``, training on ``known`` games.

    A tag's score is its share of all training games plus its excess share for each of the game's
    features. A game with only unseen features falls back to the most frequent tags. The tags of
    ``target_games`` are never read.
    """
    tag_counts, num_tagged_games = games_per_tag(known)
    shares = tag_counts.select(
        "tag", (col("games") / lit(num_tagged_games)).alias("share")
    )
    features = explode(array_append(_hashed_features(), lit(_CATALOG).cast("bigint")))
    weights = target_games.select("game_id", features, lit(1)).toDF(
        "item", "source", "weight"
    )
    with Workspace() as workspace:
        counts = _count_feature_tags(
            known, weights.selectExpr("source AS clue").distinct(), workspace
        )
        scores = _compute_excess_shares(counts, shares).union(
            shares.select(lit(_CATALOG), "tag", "share")
        )
        top_tags = top_n_weighted_sums(
            weights, scores.toDF("source", "tag", "value"), n
        )
    return top_tags.withColumnRenamed("item", "game_id")


def evaluate_game_tags(games: DataFrame, n: int = 5) -> DataFrame:
    """Suggest tags for untagged games and games in the latest period, training on the rest.

    ``hit`` indicates whether the game actually has the suggested tag.
    """
    is_train = (col("batch_id") < lit(get_max_batch_id(games))) & has_non_empty_value(
        "tags"
    )
    with ScratchTable(games.filter(~is_train)) as holdout:
        actual = holdout.select("game_id", distinct_non_empty("tags").alias("actual"))
        return materialize(
            suggest_game_tags(games.filter(is_train), holdout.drop("tags"), n)
            .join(actual, "game_id")
            .select(
                "game_id",
                "rank",
                "tag",
                array_contains("actual", col("tag")).alias("hit"),
            )
        )
