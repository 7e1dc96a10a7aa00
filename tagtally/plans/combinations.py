"""Queries for tag co-occurrence, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators.cooccurrence import cooccurrence
from tagtally.operators.itemsets import association_rules, find_frequent_itemsets
from tagtally.plans import sql_parts as sql
from tagtally.sources.tables import read_games

_TAGGED_GAMES_SQL = f"(SELECT count(DISTINCT game_id) FROM {sql.GAME_TAGS})"


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of tags that share a game."""
    return cooccurrence(read_games(spark, data_dir))


TAG_COOCCURRENCE_SQL = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY tag) AS holders FROM {sql.GAME_TAGS})
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games,
           count(*) * {_TAGGED_GAMES_SQL} / any_value(a.holders * b.holders) AS lift
    FROM held a JOIN held b ON a.game_id = b.game_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tag itemsets with a support of at least 10 games and 0.5% of tagged games."""
    itemsets, _ = find_frequent_itemsets(read_games(spark, data_dir))
    return itemsets


FREQUENT_TAG_SETS_SQL = f"""
    WITH RECURSIVE held AS {sql.GAME_TAGS},
    needed AS (SELECT greatest(10, {_TAGGED_GAMES_SQL} / 200)),
    matches AS (
        SELECT game_id, [tag] AS tags FROM held
        QUALIFY count(*) OVER (PARTITION BY tag) >= (SELECT * FROM needed)
        UNION ALL
        SELECT m.game_id, list_append(m.tags, h.tag)
        FROM matches m JOIN held h ON m.game_id = h.game_id AND h.tag > m.tags[-1]
        QUALIFY count(*) OVER (PARTITION BY m.tags, h.tag) >= (SELECT * FROM needed))
    SELECT tags, count(*) AS games FROM matches GROUP BY tags"""


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules from a tag set to a single tag with a confidence of at least 0.5."""
    return association_rules(*find_frequent_itemsets(read_games(spark, data_dir)))


TAG_ASSOCIATION_RULES_SQL = f"""
    WITH sets AS MATERIALIZED ({FREQUENT_TAG_SETS_SQL}),
    rules AS (
        SELECT games, consequent, [x FOR x IN tags IF x <> consequent] AS antecedent
        FROM (SELECT *, unnest(tags) AS consequent FROM sets))
    SELECT antecedent, consequent, r.games, r.games / a.games AS confidence,
           confidence / (c.games / {_TAGGED_GAMES_SQL}) AS lift
    FROM rules r JOIN sets a ON a.tags = r.antecedent JOIN sets c ON c.tags = [r.consequent]
    WHERE confidence >= 0.5"""
