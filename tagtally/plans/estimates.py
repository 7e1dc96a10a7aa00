"""Approximate queries that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import sketches
from tagtally.plans.counts import developer_tag_counts
from tagtally.sources.tables import read_games


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct developers and publishers per tag."""
    return sketches.tag_reach(read_games(spark, data_dir))


def approx_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate developer-tag key growth per period to size the state for running totals."""
    return sketches.key_growth(read_games(spark, data_dir), "developer")


def approx_tag_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the per-developer counts for each tag."""
    return sketches.count_quantiles(developer_tag_counts(spark, data_dir), "developer")
