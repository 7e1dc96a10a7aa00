"""Tests for similarity search against brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tagtally.operators import kernels
from tagtally.operators.neighbours import find_nearest_games, find_nearest_studios
from tagtally.plans import similarity
from tagtally.sources.tables import read_games
from tests.support import (
    assert_rows,
    make_game,
    read_games_as_sets,
    group_ranked_rows,
    count_tags_by_studio,
    write_tables,
)


def assert_near_optimal(rows, vectors: dict, metric, min_ratio: float) -> None:
    """Assert that similarities are exact and sum to at least ``min_ratio`` of the optimal total."""
    item_index = {name: i for i, name in enumerate(vectors)}
    tag_index = {tag: i for i, tag in enumerate(set().union(*vectors.values()))}
    matrix = np.zeros((len(tag_index), len(item_index)))
    for name, counts in vectors.items():
        matrix[[tag_index[tag] for tag in counts], item_index[name]] = list(
            counts.values()
        )
    squared_norms = (matrix**2).sum(axis=0)

    neighbours = group_ranked_rows(rows, rows[0].__fields__[0])
    actual_sum = 0.0
    optimal_sum = 0.0
    assert neighbours.keys() <= vectors.keys()
    for name, counts in vectors.items():
        dots = (
            np.array(list(counts.values())) @ matrix[[tag_index[tag] for tag in counts]]
        )
        exact = metric(dots, squared_norms[item_index[name]], squared_norms)
        exact[item_index[name]] = 0
        neighbour_indices = [item_index[row[2]] for row in neighbours.get(name, [])]
        scores = [row.similarity for row in neighbours.get(name, [])]

        assert len(set(neighbour_indices)) == len(neighbour_indices) <= 5
        assert scores == sorted(scores, reverse=True) and all(
            exact[neighbour_indices] > 0
        )
        assert np.allclose(scores, exact[neighbour_indices], rtol=1e-12, atol=0)
        actual_sum += sum(scores)
        optimal_sum += np.sort(exact)[-5:].sum()
    assert actual_sum >= min_ratio * optimal_sum


def jaccard(dots, own, others):
    return dots / (own + others - dots)


def cosine(dots, own, others):
    return dots / np.sqrt(own * others)


def tags_by_game(data_dir):
    return {
        row["game_id"]: Counter(row["tags"])
        for row in read_games_as_sets(data_dir)
        if row["tags"]
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_similar_games(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = similarity.similar_games(spark, data_dir).collect()
    assert_near_optimal(rows, tags_by_game(data_dir), jaccard, 0.95)
    for neighbours in group_ranked_rows(rows, "game_id").values():
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.similarity, row.similar_id)
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_similar_publishers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = similarity.similar_publishers(spark, data_dir).collect()
    assert_near_optimal(
        rows,
        count_tags_by_studio(read_games_as_sets(data_dir), "publisher"),
        cosine,
        0.95,
    )


def test_reduced_dimension_search_scores_studios_on_all_tags(spark, small_dir):
    rows = find_nearest_studios(
        read_games(spark, small_dir), "developer", width=64
    ).collect()
    assert_near_optimal(
        rows,
        count_tags_by_studio(read_games_as_sets(small_dir), "developer"),
        cosine,
        0.85,
    )


def test_finds_similar_studio_sharing_only_rare_tags(spark, tmp_path):
    common, rare = ([f"{kind} {n}" for n in range(1200)] for kind in ("common", "rare"))
    studio_tags = [("Giant", common), ("Giant", common + rare), ("Niche", rare)]
    games = [make_game(i, tags, [name]) for i, (name, tags) in enumerate(studio_tags)]
    actual = find_nearest_studios(
        read_games(spark, write_tables(tmp_path, games=games)), "developer"
    )
    assert_rows(
        actual, [("Giant", 1, "Niche", 5**-0.5), ("Niche", 1, "Giant", 5**-0.5)]
    )


def test_similar_games_are_deterministic_regardless_of_partitioning(spark, small_dir):
    games = read_games(spark, small_dir)
    first, second = (
        find_nearest_games(games.repartition(n), block_items=16).collect()
        for n in (2, 7)
    )
    assert sorted(first) == sorted(second)


def test_games_with_duplicate_tag_sets_each_get_five_neighbours(spark, tmp_path):
    games = [make_game(i, ["a", "b"]) for i in range(3000)] + [
        make_game(-1, ["a", "b", "c"])
    ]
    data_dir = write_tables(tmp_path, games=games)
    rows = find_nearest_games(read_games(spark, data_dir), block_items=16).collect()
    assert Counter(row.similarity for row in rows) == {1.0: 5 * 3000, 2 / 3: 5}


def test_feature_lists_longer_than_a_chunk_are_compared_in_full():
    size = 3 * kernels.CHUNK_FEATURES
    features = [list(range(size)), list(range(1, size + 1))]
    block = pa.table({"number": [1, 2], "item": [1, 2], "features": features})
    nearest = kernels.find_nearest_in_block(block, n=5)
    assert nearest["similarity"].to_pylist() == [(size - 1) / (size + 1)] * 2


def test_blocks_preserve_row_order_and_merge_remainder():
    batches = [
        pa.record_batch({"n": range(start, start + 7)}) for start in range(0, 35, 7)
    ]
    blocks = [block["n"].to_pylist() for block in kernels.blocks(batches, 8)]
    assert [len(block) for block in blocks] == [8, 8, 8, 11]
    assert [value for block in blocks for value in block] == list(range(35))
