"""Queries that fit a model to the catalog and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.models.embeddings import compute_tag_embeddings
from tagtally.models.game_tags import evaluate_game_tags
from tagtally.models.segments import cluster_studios
from tagtally.models.studio_tags import evaluate_recommendations
from tagtally.models.topics import GenreModel
from tagtally.sources.tables import read_games


def cluster_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster developers into 16 segments by tag profile similarity."""
    return cluster_studios(read_games(spark, data_dir), "developer")


def recommend_publisher_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags per publisher and evaluate them against the latest period."""
    return evaluate_recommendations(read_games(spark, data_dir), "publisher")


def predict_game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five tags for each untagged or newly arrived game from its title and studios."""
    return evaluate_game_tags(read_games(spark, data_dir))


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each frequent tag, for similarity search."""
    return compute_tag_embeddings(read_games(spark, data_dir))


def game_tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged game's topic (genre) distribution and its dominant topic's top tags."""
    games = read_games(spark, data_dir)
    return GenreModel(games).game_genres(games)


def topic_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag distribution of each latent topic (genre)."""
    return GenreModel(read_games(spark, data_dir)).genre_tags()
