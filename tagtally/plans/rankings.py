"""Ranking and profiling queries for tags, words and studios."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import popularity, studios
from tagtally.plans import sql_parts as sql
from tagtally.plans.counts import (
    developer_tag_counts,
    period_tag_counts,
    publisher_tag_counts,
)
from tagtally.sources.tables import read_games


def whole_tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank whole (untokenized) tags by game count."""
    return popularity.rank_tags(read_games(spark, data_dir))


WHOLE_TAG_RANKING_SQL = f"""
    WITH game_tags AS {sql.GAME_TAGS}
    SELECT tag, count(*) AS games,
           count(*) / (SELECT count(DISTINCT game_id) FROM game_tags) AS share,
           rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM game_tags GROUP BY tag"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's top ten words by share gain over the previous period."""
    return popularity.find_trending_words(period_tag_counts(spark, data_dir))


TRENDING_WORDS_SQL = f"""
    WITH counts AS (SELECT batch_id, tag, count(*) AS count FROM {sql.words()} GROUP BY ALL),
    periods AS (
        SELECT batch_id, sum(count) AS words,
               lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch,
               lag(sum(count)) OVER (ORDER BY batch_id) AS previous_words
        FROM counts GROUP BY batch_id),
    compared AS (
        SELECT c.*, coalesce(b.count, 0) AS previous_count, words * previous_words AS denominator,
               c.count * previous_words - coalesce(b.count, 0) * words AS numerator
        FROM counts c JOIN periods p USING (batch_id)
        LEFT JOIN counts b ON b.batch_id = p.previous_batch AND b.tag = c.tag)
    SELECT batch_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY numerator DESC, tag)::INT AS rank,
           tag, count, previous_count, numerator / denominator AS gain
    FROM compared WHERE numerator > 0 QUALIFY rank <= 10"""


def top_tags_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's ten most frequent tags and their share of its total tag count."""
    return studios.top_tags(publisher_tag_counts(spark, data_dir), "publisher")


TOP_TAGS_PER_PUBLISHER_SQL = f"""
    SELECT publisher, row_number() OVER commonest_first::INT AS rank, tag, count,
           count / sum(count) OVER (PARTITION BY publisher) AS share
    FROM {sql.pair_totals("publisher")}
    WINDOW commonest_first AS (PARTITION BY publisher ORDER BY count DESC, tag NULLS FIRST)
    QUALIFY rank <= 10"""


def top_developers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten developers for each tag by count."""
    return studios.top_studios(developer_tag_counts(spark, data_dir), "developer")


TOP_DEVELOPERS_PER_TAG_SQL = f"""
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY count DESC, developer)::INT AS rank,
           developer, count
    FROM {sql.pair_totals("developer")} QUALIFY rank <= 10"""


def developer_signature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each developer's top three tags by lift relative to the catalog."""
    return studios.signature_tags(developer_tag_counts(spark, data_dir), "developer")


DEVELOPER_SIGNATURE_TAGS_SQL = f"""
    WITH lifts AS (
        SELECT *, count * sum(count) OVER () / (
            sum(count) OVER (PARTITION BY developer) * sum(count) OVER (PARTITION BY tag)) AS lift
        FROM {sql.pair_totals("developer")})
    SELECT developer, row_number() OVER highest_first::INT AS rank, tag, count, lift
    FROM lifts WHERE count >= 3
    WINDOW highest_first AS (PARTITION BY developer ORDER BY lift DESC, tag NULLS FIRST)
    QUALIFY rank <= 3"""


def publisher_tag_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each publisher's tag diversity as distinct and effective tag counts."""
    return studios.tag_breadth(publisher_tag_counts(spark, data_dir), "publisher")


PUBLISHER_TAG_BREADTH_SQL = f"""
    SELECT publisher, sum(count)::BIGINT AS pairs, count(*) AS distinct_tags,
           exp(-sum(share * ln(share))) AS effective_tags
    FROM (SELECT *, count / sum(count) OVER (PARTITION BY publisher) AS share
          FROM {sql.pair_totals("publisher")})
    GROUP BY publisher"""


def tag_publisher_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's publisher concentration (Herfindahl index) and top publisher."""
    return studios.tag_concentration(publisher_tag_counts(spark, data_dir), "publisher")


TAG_PUBLISHER_CONCENTRATION_SQL = f"""
    SELECT tag, count(*) AS publishers, first(publisher ORDER BY count DESC, publisher) AS leader,
           max(share) AS leader_share, sum(share * share) AS concentration
    FROM (SELECT *, count / sum(count) OVER (PARTITION BY tag) AS share
          FROM {sql.pair_totals("publisher")})
    GROUP BY tag"""


def developer_publisher_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count and most frequent tag for each developer-publisher pair."""
    return studios.partnerships(read_games(spark, data_dir))


DEVELOPER_PUBLISHER_LINKS_SQL = f"""
    WITH links AS (
        SELECT * FROM {sql.members("developer", "developer")}
        JOIN {sql.members("publisher", "publisher")} USING (game_id)),
    top_tags AS (
        SELECT developer, publisher, first(tag ORDER BY games DESC, tag) AS top_tag
        FROM (SELECT developer, publisher, tag, count(*) AS games
              FROM links JOIN {sql.GAME_TAGS} USING (game_id) GROUP BY ALL)
        GROUP BY ALL)
    SELECT developer, publisher, count(*) AS games, any_value(top_tag) AS top_tag
    FROM links LEFT JOIN top_tags USING (developer, publisher) GROUP BY ALL"""
