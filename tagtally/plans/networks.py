"""Graph queries on studio and tag networks, where edges represent shared games."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.graph.communities import detect_communities
from tagtally.graph.components import find_studio_networks
from tagtally.graph.hierarchy import build_tag_hierarchy
from tagtally.graph.pagerank import pagerank
from tagtally.graph.weighted import WeightedGraph
from tagtally.operators.cooccurrence import count_shared_games
from tagtally.sources.tables import read_games


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of developers and publishers linked by shared games."""
    return find_studio_networks(read_games(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the tag co-occurrence graph, with edges weighted by shared game count."""
    with WeightedGraph(count_shared_games(read_games(spark, data_dir))) as graph:
        return pagerank(graph).withColumnRenamed("node", "tag")


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently co-occurring tags, which represent related genres."""
    with WeightedGraph(count_shared_games(read_games(spark, data_dir))) as graph:
        return detect_communities(graph).withColumnRenamed("node", "tag")


def tag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tag hierarchy from general to specific, with the game count for each subtree."""
    return build_tag_hierarchy(read_games(spark, data_dir))
