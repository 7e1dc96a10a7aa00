"""K-means clustering of studios by tag profile, with one dimension per tag."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    transform,
)

from tagtally.models.matrices import column_sums, build_vector, vector_sum
from tagtally.operators import kernels
from tagtally.operators.blocks import RowBlocks
from tagtally.operators.counts import games_per_pair
from tagtally.storage import Workspace, materialize

BLOCK_STUDIOS = 32_768
MAX_PASSES = 30

# Stop once an iteration reduces the mean squared distance to the centroids by less than this.
CONVERGENCE_TOLERANCE = 0.001

_SUMS_SCHEMA = "tag string, vector array<double>"


def cluster_studios(games: DataFrame, role: str, num_clusters: int = 16) -> DataFrame:
    """Assign each studio that has tags to a 0-based ``cluster``.

    A studio's feature vector is its L2-normalized game count per tag. Centroids are stored as one
    row per tag, holding the sum over each cluster's members. They are initialized to one-hot
    vectors for the highest-weighted tags, so the result is deterministic. Studios stay in the same
    blocks across iterations.
    """
    with Workspace() as workspace:
        studios = workspace.save(_build_unit_vectors(games_per_pair(games, role), role))
        blocks = RowBlocks(
            studios, "name", explode("tags").alias("tag"), BLOCK_STUDIOS, workspace
        )
        entries = studios.select(
            inline(arrays_zip("tags", "values")).alias("tag", "value")
        )
        sums = workspace.save(_init_centroids(entries, num_clusters))
        sizes = squared_norms = column_sums(sums, num_clusters)
        model, objective = None, 0.0
        for _ in range(MAX_PASSES):
            prev_model, model, centroid_stats = model, sums, (sizes, squared_norms)
            partial_sums = blocks.apply(
                kernels.segment_sums, model, _SUMS_SCHEMA, *centroid_stats
            )
            sums = workspace.save(
                partial_sums.groupBy("tag").agg(vector_sum(num_clusters)), prev_model
            )
            sizes = column_sums(sums.filter("tag IS NULL"), num_clusters)
            squared_norms = column_sums(
                sums.filter("tag IS NOT NULL"), num_clusters, "pow(vector[{0}], 2)"
            )
            prev_objective, objective = (
                objective,
                (squared_norms / np.maximum(sizes, 1)).sum(),
            )
            if objective - prev_objective <= CONVERGENCE_TOLERANCE * sizes.sum():
                break
        assignments = blocks.apply(
            kernels.segment_members, model, "name string, cluster int", *centroid_stats
        )
        return materialize(assignments.toDF(role, "cluster"))


def _build_unit_vectors(counts: DataFrame, role: str) -> DataFrame:
    """Build a sparse unit vector of ``tags`` and ``values`` for each studio (``name``)."""
    # Divide before taking the square root so proportional counts produce identical vectors.
    values = transform(
        "entries.games", lambda count: sqrt(F.pow(count, 2) / col("squares"))
    )
    return (
        counts.groupBy(role)
        .agg(
            collect_list(struct("tag", "games")).alias("entries"),
            F.sum(F.pow("games", 2)).alias("squares"),
        )
        .select(role, "entries.tag", values)
        .toDF("name", "tags", "values")
    )


def _init_centroids(entries: DataFrame, num_clusters: int) -> DataFrame:
    weights = entries.groupBy("tag").agg(F.round(F.sum("value"), 6).alias("weight"))
    top_tags = [
        row.tag for row in weights.orderBy(desc("weight"), "tag").take(num_clusters)
    ]
    cluster_index = array_position(lit(top_tags).cast("array<string>"), col("tag")) - 1
    one_hot = build_vector(
        num_clusters, lambda index: (index == cluster_index).cast("double")
    )
    return weights.select("tag", one_hot.alias("vector"))
