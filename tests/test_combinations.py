"""Tests for tag pairs and frequent itemsets against brute-force enumeration."""

from collections import Counter
from itertools import combinations

from tagtally.operators.cooccurrence import STRIP_TAGS, count_shared_games
from tagtally.plans.combinations import frequent_tag_sets
from tagtally.sources.tables import read_games
from tests.support import (
    assert_rows,
    make_game,
    read_games_as_sets,
    count_tag_cooccurrences,
    write_tables,
)


def test_counts_all_pairs_in_long_tag_lists(spark, tmp_path):
    sizes = [STRIP_TAGS, STRIP_TAGS + 1, 2 * STRIP_TAGS, 2 * STRIP_TAGS + 5]
    games = [make_game(size, [f"t{i}" for i in range(size)]) for size in sizes]
    games += [
        make_game(1, ["t1", "t2"] * STRIP_TAGS),
        make_game(2, ["", None] * STRIP_TAGS),
    ]
    data_dir = write_tables(tmp_path, games=games)

    expected = [
        (*pair, count)
        for pair, count in count_tag_cooccurrences(read_games_as_sets(data_dir)).items()
    ]
    assert_rows(count_shared_games(read_games(spark, data_dir)), expected)


def test_long_itemsets_and_min_support_boundary(spark, tmp_path):
    """With 2,201 tagged games, the 0.5% minimum support is just over 11 games."""
    game_counts = {"abcdefg": 12, "pq": 11, "pr": 1, "z": 2177, "": 500}
    tag_lists = [
        list(tags) for tags, count in game_counts.items() for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path, games=[make_game(*args) for args in enumerate(tag_lists)]
    )

    subset_counts = Counter(
        subset
        for tags in tag_lists
        for size in range(1, 8)
        for subset in combinations(tags, size)
    )
    expected = [
        (list(subset), count) for subset, count in subset_counts.items() if count >= 12
    ]
    assert len(expected) == 2**7 - 1 + 2
    assert_rows(frequent_tag_sets(spark, data_dir), expected)
