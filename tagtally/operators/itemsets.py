"""Frequent itemset mining and association rules over game tags."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tagtally.functions.lists import (
    slice_after,
    has_non_empty_value,
    distinct_non_empty,
)
from tagtally.operators.skew import broadcast_if_small
from tagtally.storage import ScratchTable, checkpoint

MIN_GAMES = 10
MIN_SHARE = Fraction(5, 1000)

# Number of itemset sizes between checkpoints of the matches. Keeps plans short for large itemsets.
SIZES_PER_CHECKPOINT = 3


def find_frequent_itemsets(
    games: DataFrame, min_games: int = MIN_GAMES, min_support: Fraction = MIN_SHARE
) -> tuple[DataFrame, int]:
    """Return frequent itemsets (``tags``) with their ``games`` counts, and the tagged game count.

    An itemset must occur in at least ``min_games`` games and a ``min_support`` fraction of tagged
    games. As in Apriori, each pass extends only frequent itemsets, by one tag. A pass scans the
    distinct tag lists and shuffles only partial counts. FP-growth would instead build a tree of
    all games with a popular tag in a single task.
    """
    transactions = ScratchTable(
        games.filter(has_non_empty_value("tags"))
        .select(sort_array(distinct_non_empty("tags")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("games"))
    )
    tagged_game_count = transactions.rows.agg(F.sum("games")).first()[0] or 0
    min_count = max(min_games, math.ceil(min_support * tagged_game_count))

    # A match is an itemset (`tags`) in a transaction, plus the suffix (`rest`) that may extend it.
    matches = transactions.rows.withColumn("tags", array().cast("array<string>"))
    levels, frequent_itemsets = [], None
    while not levels or not levels[-1].isEmpty():
        candidates = matches.select(
            "*", posexplode("rest").alias("position", "tag")
        ).select(
            concat("tags", array("tag")).alias("tags"), "rest", "position", "games"
        )
        if frequent_itemsets is not None:
            # Apriori pruning: the itemset without its first tag must also be frequent.
            is_suffix_frequent = slice_after("tags", lit(0)) == col("known")
            candidates = candidates.join(frequent_itemsets, is_suffix_frequent, "semi")
        counts = candidates.groupBy("tags").agg(F.sum("games").alias("games"))
        levels.append(checkpoint(counts.filter(col("games") >= min_count)))

        frequent_itemsets = broadcast_if_small(
            levels[-1].select(col("tags").alias("known"))
        )
        matches = candidates.join(
            frequent_itemsets, col("tags") == col("known"), "semi"
        ).select("tags", slice_after("rest", col("position")).alias("rest"), "games")
        if len(levels) % SIZES_PER_CHECKPOINT == 0:
            matches = checkpoint(matches.filter(size("rest") > 0))

    transactions.remove()
    return reduce(DataFrame.union, levels), tagged_game_count


def association_rules(
    itemsets: DataFrame, tagged_game_count: int, min_confidence: float = 0.5
) -> DataFrame:
    """Derive ``antecedent`` -> ``consequent`` rules from the output of ``find_frequent_itemsets``.

    Every subset of a frequent itemset is frequent, so there is no need to rescan the games.
    """
    antecedents = itemsets.toDF("antecedent", "antecedent_games")
    consequents = itemsets.filter(size("tags") == 1).select(
        col("tags")[0].alias("consequent"), col("games").alias("consequent_games")
    )
    confidence = col("games") / col("antecedent_games")
    return (
        itemsets.withColumn("consequent", explode("tags"))
        .withColumn("antecedent", array_remove("tags", col("consequent")))
        .join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "games",
            confidence.alias("confidence"),
            (confidence * tagged_game_count / col("consequent_games")).alias("lift"),
        )
    )
