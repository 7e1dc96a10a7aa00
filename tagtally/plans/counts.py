"""Batch queries that recompute counts over the full catalog."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators.counts import (
    get_latest_period_counts,
    pair_counts,
    profiles,
    studio_rollup,
    word_counts,
)
from tagtally.plans import sql_parts as sql
from tagtally.sources.tables import read_games


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the tags."""
    return word_counts(read_games(spark, data_dir))


TAG_COUNTS_SQL = f"SELECT * FROM {sql.WORD_TOTALS}"


def developer_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each untokenized tag per developer."""
    return pair_counts(read_games(spark, data_dir), "developer")


DEVELOPER_TAG_COUNTS_SQL = f"SELECT * FROM {sql.pair_totals('developer')}"


def publisher_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each untokenized tag per publisher."""
    return pair_counts(read_games(spark, data_dir), "publisher")


PUBLISHER_TAG_COUNTS_SQL = f"SELECT * FROM {sql.pair_totals('publisher')}"


def period_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per arrival period (``batch_id``)."""
    return word_counts(read_games(spark, data_dir), ["batch_id"])


PERIOD_TAG_COUNTS_SQL = (
    f"SELECT batch_id, tag, count(*) AS count FROM {sql.words()} GROUP BY ALL"
)


def latest_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest-period table: each word's most recent period and its count in it."""
    return get_latest_period_counts(period_tag_counts(spark, data_dir), ["tag"])


LATEST_PERIOD_COUNTS_SQL = f"""
    SELECT tag, batch_id, count FROM ({PERIOD_TAG_COUNTS_SQL})
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY tag)"""


def period_developer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each untokenized tag per developer and arrival period."""
    return pair_counts(read_games(spark, data_dir), "developer", ["batch_id"])


PERIOD_DEVELOPER_COUNTS_SQL = f"""
    SELECT batch_id, developer, tag, count(*) AS count FROM {sql.pairs("developer")} GROUP BY ALL"""


def period_publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each untokenized tag per publisher and arrival period."""
    return pair_counts(read_games(spark, data_dir), "publisher", ["batch_id"])


PERIOD_PUBLISHER_COUNTS_SQL = f"""
    SELECT batch_id, publisher, tag, count(*) AS count FROM {sql.pairs("publisher")} GROUP BY ALL"""


def publisher_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per publisher with an array of its tags and their counts."""
    return profiles(publisher_tag_counts(spark, data_dir), "publisher")


PUBLISHER_TAG_PROFILE_SQL = f"""
    SELECT publisher, list(struct_pack(tag, count) ORDER BY tag NULLS FIRST) AS profile
    FROM {sql.pair_totals("publisher")} GROUP BY publisher"""


def publisher_developer_tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up game counts by publisher, developer and tag, with subtotals for drill-down."""
    return studio_rollup(read_games(spark, data_dir))


PUBLISHER_DEVELOPER_TAG_ROLLUP_SQL = f"""
    SELECT (3 - bit_count(grouping(publisher, developer, tag)))::INT AS depth,
           publisher, developer, tag, count(DISTINCT game_id) AS games
    FROM {sql.members("publisher", "publisher")}
    JOIN {sql.members("developer", "developer")} USING (game_id)
    JOIN {sql.GAME_TAGS} USING (game_id)
    GROUP BY ROLLUP (publisher, developer, tag)"""
