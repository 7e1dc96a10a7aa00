"""Low-dimensional tag embeddings that place co-occurring tags close together."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from tagtally.functions.hashing import hash_to_uniform
from tagtally.graph.weighted import explode_bidirectional_edges
from tagtally.models.matrices import SparseMatrix, build_vector, vector_sum
from tagtally.operators.cooccurrence import tag_lifts
from tagtally.operators.counts import games_per_tag
from tagtally.operators.skew import with_group_stats
from tagtally.storage import Workspace, materialize

DIMENSIONS = 32
MIN_GAMES = 20
NUM_ITERATIONS = 10

# Self-loop weight. It favours eigenvectors in which adjacent tags agree over those in which they
# have opposite signs, and ensures that isolated tags also get a vector.
SELF_WEIGHT = 0.2


def compute_tag_embeddings(
    games: DataFrame, dimensions: int = DIMENSIONS, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute a unit ``vector`` for each ``tag`` with at least ``min_games`` games.

    The vectors span the leading eigenvectors of the positive pointwise mutual information (PPMI)
    matrix, found by block power iteration. Initialization uses tag hashes for reproducibility.
    """
    tag_counts, num_tagged_games = games_per_tag(games)
    frequent_tags = tag_counts.filter(col("games") >= min_games)
    with Workspace() as workspace:
        edges = workspace.save(
            _build_ppmi_edges(tag_lifts(games, frequent_tags, num_tagged_games))
        )
        self_loops = frequent_tags.select("tag", "tag", lit(SELF_WEIGHT))
        matrix = SparseMatrix(
            workspace.save(_normalize_by_degree(edges).union(self_loops)),
            "other",
            "tag",
        )

        initial_vector = build_vector(
            dimensions, lambda axis: hash_to_uniform("tag", axis) - 0.5
        )
        basis, vectors = (
            frequent_tags.select("tag", initial_vector.alias("vector")),
            None,
        )
        for _ in range(NUM_ITERATIONS):
            product = matrix.times(basis, dimensions).toDF("tag", "vector")
            vectors = workspace.save(product, replacing=vectors)
            basis = _orthonormalize(vectors, dimensions)

        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        unit_vector = transform("vector", lambda x: x / col("length")).alias("vector")
        return materialize(
            vectors.withColumn("length", norm).select("tag", unit_vector)
        )


def _build_ppmi_edges(lifts: DataFrame) -> DataFrame:
    """Build bidirectional edges for tag pairs with lift > 1, weighted by PMI * sqrt(games)."""
    weight = log("lift") * sqrt("games")
    return (
        lifts.filter("lift > 1")
        .select(explode_bidirectional_edges("tag_a", "tag_b"), weight)
        .toDF("tag", "other", "value")
    )


def _normalize_by_degree(edges: DataFrame) -> DataFrame:
    """Normalize edges by their endpoints' weighted degrees so frequent tags do not dominate."""
    with_src_degree = with_group_stats(edges, ["tag"], ["other"], own=F.sum("value"))
    with_degrees = with_group_stats(
        with_src_degree, ["other"], ["tag"], others=F.sum("value")
    )
    return with_degrees.selectExpr(
        "tag", "other", "value / sqrt(own * others) AS value"
    )


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Multiply ``vectors`` by the inverse square root of their small Gram matrix."""
    gram = np.zeros((dimensions, dimensions))
    by_axis = vectors.select("vector", posexplode("vector").alias("axis", "x")).groupBy(
        "axis"
    )
    for axis, row in by_axis.agg(vector_sum(dimensions, "x * vector[{0}]")).collect():
        gram[axis] = row
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > 1e-12 * eigvals[-1]
    whitening = eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]) @ eigvecs[:, nonzero].T

    def dot(weights):
        terms = zip_with("vector", weights, lambda x, weight: x * weight)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    whitening_rows = from_json(lit(str(whitening.tolist())), "array<array<double>>")
    return vectors.select("tag", transform(whitening_rows, dot).alias("vector"))
