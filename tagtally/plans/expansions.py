"""Queries that expose the filtered and exploded rows before they are aggregated into counts."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import expand
from tagtally.plans import sql_parts as sql
from tagtally.sources.tables import LIST_COLUMNS, read_table


def filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games used for pair counts, filtering out those with a blank developer."""
    return expand.drop_blank_games(read_table(spark, data_dir, "games")).select(
        "game_id", *LIST_COLUMNS
    )


FILTER_DOCUMENTS_SQL = """
    SELECT game_id, developer, publisher, tags FROM games
    WHERE NOT coalesce(list_contains(developer, ''), false)"""


def tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each game's tags into one cleaned line of text."""
    return expand.lines(read_table(spark, data_dir, "games"), ["game_id"])


TAG_LINES_SQL = f"SELECT game_id, line FROM {sql.lines()}"


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each game's tags into one row per word occurrence."""
    return expand.words(read_table(spark, data_dir, "games"), ["game_id"])


TAG_TOKENS_SQL = f"SELECT game_id, tag FROM {sql.words()}"


def developer_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode games into one row per game, developer and untokenized tag."""
    return expand.pairs(read_table(spark, data_dir, "games"), "developer", ["game_id"])


DEVELOPER_TAG_PAIRS_SQL = (
    f"SELECT game_id, developer, tag FROM {sql.pairs('developer')}"
)


def publisher_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode games into one row per game, publisher and untokenized tag."""
    return expand.pairs(read_table(spark, data_dir, "games"), "publisher", ["game_id"])


PUBLISHER_TAG_PAIRS_SQL = (
    f"SELECT game_id, publisher, tag FROM {sql.pairs('publisher')}"
)
