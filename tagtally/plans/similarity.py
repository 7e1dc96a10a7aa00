"""Approximate nearest neighbour queries for games and publishers."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators.neighbours import find_nearest_games, find_nearest_studios
from tagtally.sources.tables import read_games


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's five approximate nearest neighbours by tag similarity."""
    return find_nearest_games(read_games(spark, data_dir))


def similar_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's five approximate nearest neighbours by tag profile."""
    return find_nearest_studios(read_games(spark, data_dir), "publisher")
