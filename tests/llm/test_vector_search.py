import math
import random

import numpy as np
from pyspark.sql.functions import col, lit

from tagtally.llm.kernels.approximations import Approximations
from tagtally.llm.queries import nearest_embeddings
from tagtally.llm.sql import NEAREST_EMBEDDINGS_SQL
from tagtally.llm.vector_search import ApproximationFile, to_fixed_point
from tests.llm.corpus import assert_matches_sql, table
from tests.support import assert_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_id, query, candidates, k: int) -> list[tuple]:
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    ]
    return [
        (query_id, 1 + rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k])
    ]


def test_bounds_contain_all_scores_and_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 16)).astype(np.int64)
    approximations = Approximations.load(Approximations.of(vectors).stored())
    lower_bounds, upper_bounds = approximations.bounds(vectors[:50])
    scores = vectors[:50] @ vectors.T
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert (upper_bounds >= np.sort(scores)[:, [-10]]).mean() < 0.1


def test_multi_block_search_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-3, 3) for _ in range(5)]) for n in range(-50, 250)]
    rows += [(n, [3, 3, 3, 3, 3]) for n in range(250, 400)]
    rows += [
        (400, []),
        (410, [9]),
        (420, [0] * 6 + [7]),
        (430, [0] * 5),
        (440, [1, 2, 3, 4, 5]),
    ]
    rows += [
        (440, [1, 2, 3, 4, 5]),
        (450, [2**30, 1, 0, 0, 0]),
        (451, [2**30, 2, 0, 0, 0]),
    ]
    vectors = table(spark, [*rows, (460, None), (None, [9] * 5)], SCHEMA)

    index = ApproximationFile.build(vectors, block_vectors=16)
    assert_rows(
        index.neighbours(col("vec_id") % 10 == 0, 10, chunk=8),
        [
            result
            for i, row in enumerate(rows)
            if row[0] % 10 == 0
            for result in brute_force_top_k(*row, rows[:i] + rows[i + 1 :], 10)
        ],
    )
    external_query = (7, [5, -1, 0, 2, 1, 0, 3, 8])
    assert_rows(
        index.search(table(spark, [external_query], SCHEMA), 3),
        brute_force_top_k(*external_query, rows, 3),
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    index = ApproximationFile.build(table(spark, [(0, [1]), (1, [-4])], SCHEMA))
    assert_rows(index.neighbours(col("vec_id") == 0, 10), [(0, 1, 1, -4)])


def test_empty_index_returns_no_neighbours(spark):
    assert (
        ApproximationFile.build(table(spark, [], SCHEMA))
        .neighbours(lit(True), 1)
        .count()
        == 0
    )


def test_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.0001], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame([(e,) for e in embeddings], "embedding array<float>")
    converted = [
        row[0] for row in df.select(to_fixed_point("embedding", 1024)).collect()
    ]
    assert converted == [[512, -1], None, None, None, None, None]


def test_nearest_embeddings_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        nearest_embeddings(spark, small_dir), NEAREST_EMBEDDINGS_SQL, small_dir
    )
