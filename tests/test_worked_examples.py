"""Test queries on ties, nulls and boundaries against results computed by hand or in plain Python.

All games, changes and documents are synthetic, including the malformed payloads.
"""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tagtally.cli import discover_queries
from tagtally.sinks.migration import Migration
from tagtally.sources.tables import read_table
from tests import awkward
from tests.support import assert_rows, at, make_game, write_tables

QUERIES = discover_queries()

# Eleven studios tie on eleven tags, so every top-10 query must break a tie at the cutoff.
MANY_NAMES = [f"crowd {number}" for number in range(11)]
GAMES = awkward.GAMES + [
    make_game(200 + n, [None, *MANY_NAMES[1:]], MANY_NAMES, MANY_NAMES, 10)
    for n in range(3)
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_change(
    change_id, game_id, hours, tags=None, publisher=None, op="replace", batch_id=0
):
    return (change_id, game_id, batch_id, at(hours), op, None, publisher, tags)


def make_games_with_letter_tags(**counts: int) -> list[tuple]:
    """Build the given number of games for each keyword, using its letters as the tags."""
    return [
        make_game(game_id, list(letters))
        for game_id, letters in enumerate(Counter(counts).elements())
    ]


def pair_counts(role: str) -> tuple[dict, dict]:
    """Count studio-tag pairs in ``GAMES``, returning tag counts by studio and studio counts by tag."""
    by_studio, by_tag = {}, {}
    for *_, developers, publishers, tags in GAMES:
        studios = developers if role == "developer" else publishers
        for studio in (
            filter(None, studios or []) if "" not in (developers or []) else ()
        ):
            for tag in tags or []:
                by_studio.setdefault(studio, Counter())[tag] += 1
                by_tag.setdefault(tag, Counter())[studio] += 1
    return by_studio, by_tag


def rank_top_n(scores: dict, n: int) -> list[tuple]:
    ranked_keys = sorted(scores, key=lambda key: (-scores[key], key is not None, key))
    return list(enumerate(ranked_keys[:n], 1))


def test_top_n_rankings(run):
    assert_rows(
        run("top_tags_per_publisher", games=GAMES),
        [
            (studio, rank, tag, tag_counts[tag], tag_counts[tag] / tag_counts.total())
            for studio, tag_counts in pair_counts("publisher")[0].items()
            for rank, tag in rank_top_n(tag_counts, 10)
        ],
    )
    assert_rows(
        run("top_developers_per_tag", games=GAMES),
        [
            (tag, rank, studio, studio_counts[studio])
            for tag, studio_counts in pair_counts("developer")[1].items()
            for rank, studio in rank_top_n(studio_counts, 10)
        ],
    )


def test_signature_tags(run):
    by_studio, by_tag = pair_counts("developer")
    total = sum(studio_counts.total() for studio_counts in by_tag.values())
    expected = []
    for studio, tag_counts in by_studio.items():
        lifts = {
            tag: Fraction(count * total, tag_counts.total() * by_tag[tag].total())
            for tag, count in tag_counts.items()
            if count >= 3
        }
        expected += [
            (studio, rank, tag, tag_counts[tag], float(lifts[tag]))
            for rank, tag in rank_top_n(lifts, 3)
        ]
    assert_rows(run("developer_signature_tags", games=GAMES), expected)


def test_breadth_and_concentration(run):
    def shares(counts: Counter) -> list[float]:
        return [count / counts.total() for count in counts.values()]

    by_studio, by_tag = pair_counts("publisher")
    assert_rows(
        run("publisher_tag_breadth", games=GAMES),
        [
            (
                studio,
                counts.total(),
                len(counts),
                math.prod(p**-p for p in shares(counts)),
            )
            for studio, counts in by_studio.items()
        ],
    )
    assert_rows(
        run("tag_publisher_concentration", games=GAMES),
        [
            (
                tag,
                len(counts),
                rank_top_n(counts, 1)[0][1],
                max(shares(counts)),
                sum(p * p for p in shares(counts)),
            )
            for tag, counts in by_tag.items()
        ],
    )


SHARED_TAG_GAMES = [
    make_game(
        1, ["b", "a", "a", None], ["D", "D", ""], ["P", "P"], title="T", batch_id=3
    ),
    make_game(2, ["b", "a", "c"], ["D"], ["P"], title="T", batch_id=1),
    make_game(3, [""], ["E"], ["P"], title="T", batch_id=1),
    make_game(4, None, [""], ["Q"], title="T"),
    make_game(5, None, [None], None, title="T"),
    make_game(6, None, ["D"], None, title="T", batch_id=1),
]
SPELLING_VARIANT_GAMES = [
    make_game(1, ["Co-op", "co-op ", "co op", awkward.COMPOSED], [" ", "\t"], ["P"]),
    make_game(2, ["co-op ", awkward.DECOMPOSED], None, ["p"]),
]
MULTI_PERIOD_GAMES = [
    make_game(1, ["a a b c"], publisher=["P"], batch_id=1, crawled_at=at(6)),
    make_game(2, [], publisher=["Q"], batch_id=2, crawled_at=at(0)),
    make_game(3, [None, "d"], publisher=["P", "P", "Q"], batch_id=4),
]
STORED_TOTALS = [("P", None, 2**31 - 1), ("P", "d", 2), ("P", "", 4)]
GAME_CHANGES = [
    make_change(2, 1, 5, ["b"], ["Q", "R"]),
    make_change(1, 1, 5, ["a", "c"], ["P"], batch_id=1),
    make_change(3, 1, 6, ["a"], ["P"]),
    make_change(3, 1, 6, ["a"], ["P"]),
    make_change(4, 1, 7, ["a"], ["Q"], batch_id=1),
    make_change(5, 2, 1, ["a"], ["Z"], op="delete"),
    make_change(6, 2, 2, None, ["Q"]),
]
ORIGINAL_GAMES = [
    make_game(1, ["a"], publisher=["P"]),
    make_game(2, ["a"], publisher=["P"]),
]

EXAMPLES = {
    "whole_tag_ranking": (
        {"games": SHARED_TAG_GAMES},
        [("a", 2, 1.0, 1), ("b", 2, 1.0, 1), ("c", 1, 0.5, 3)],
    ),
    "developer_publisher_links": (
        {"games": SHARED_TAG_GAMES},
        [("D", "P", 2, "a"), ("E", "P", 1, None)],
    ),
    "blank_developer_losses": (
        {"games": SHARED_TAG_GAMES},
        [("P", 1, 8, 4), ("Q", 1, 0, 0)],
    ),
    "relisted_games": ({"games": SHARED_TAG_GAMES}, [(1, 2), (6, 2)]),
    "publisher_developer_tag_rollup": (
        {"games": SHARED_TAG_GAMES},
        [(0, None, None, None, 2), (1, "P", None, None, 2), (2, "P", "D", None, 2)]
        + [(3, "P", "D", "a", 2), (3, "P", "D", "b", 2), (3, "P", "D", "c", 1)],
    ),
    "word_source_tags": (
        {"games": [make_game(1, ["Documentary", "ary  ary", None, "[]"])]},
        [
            ("ary", "Documentary", 1, True),
            ("ary", "ary  ary", 2, False),
            ("null", None, 1, False),
        ],
    ),
    "name_spelling_variants": (
        {"games": SPELLING_VARIANT_GAMES},
        [("tags", "Co-op", 1, "co-op "), ("tags", "co-op ", 2, "co-op ")]
        + [
            ("tags", name, 1, awkward.DECOMPOSED)
            for name in (awkward.COMPOSED, awkward.DECOMPOSED)
        ]
        + [("publisher", "P", 1, "P"), ("publisher", "p", 1, "P")],
    ),
    "folded_publisher_tag_counts": (
        {"games": SPELLING_VARIANT_GAMES},
        [("p", "co-op", 2), ("p", "co op", 1), ("p", awkward.COMPOSED.lower(), 2)],
    ),
    "trending_words": (
        {"games": MULTI_PERIOD_GAMES},
        [(4, 1, "d", 1, 0, 0.5), (4, 2, "null", 1, 0, 0.5)],
    ),
    "stream_sliding_word_counts": (
        {"games": MULTI_PERIOD_GAMES},
        [
            (at(hours), *word_count)
            for hours in (-12, -6, 0, 6)
            for word_count in Counter("aabc").items()
        ],
    ),
    "stream_word_leaderboard": (
        {"games": MULTI_PERIOD_GAMES},
        [
            (period, *row)
            for period in (1, 2, 4)
            for row in [(1, "a", 2), (2, "b", 1), (3, "c", 1)]
        ]
        + [(4, 4, "d", 1), (4, 5, "null", 1)],
    ),
    "stream_new_publisher_tags": (
        {"games": MULTI_PERIOD_GAMES},
        [("P", None, 4, 2), ("P", "d", 4, 2)],
    ),
    "stream_warm_start": (
        {"games": MULTI_PERIOD_GAMES, "stored_publisher_tags": STORED_TOTALS},
        [("P", None, 2**31 + 1), ("P", "d", 4), ("P", "", 4), ("P", "a a b c", 1)]
        + [("Q", None, 1), ("Q", "d", 1)],
    ),
    "reconcile_publisher_totals": (
        {"games": MULTI_PERIOD_GAMES, "stored_publisher_tags": STORED_TOTALS},
        [("P", 1, 1, 1, 1, 2**31 + 2), ("Q", 0, 0, 2, 0, 2)],
    ),
    "repair_developer_table": (
        {"stored_developer_tags": awkward.TABLES["stored_developer_tags"]},
        [("Ash", "Action", 1, 3), ("Ash", None, 3, 2), ("Ash", "", 2, 1)],
    ),
    "tag_association_rules": (
        {"games": make_games_with_letter_tags(ab=10, ac=9, a=1, b=11)},
        [(["a"], "b", 10, 0.5, 0.5 * 31 / 21)],
    ),
    "game_tag_intervals": (
        {"games": ORIGINAL_GAMES, "game_changes": GAME_CHANGES},
        [(1, "a", 1, None, at(5)), (1, "a", 2, at(6), None), (1, "b", 1, at(5), at(6))]
        + [(1, "c", 1, at(5), at(5)), (2, "a", 1, None, at(1))],
    ),
    "daily_tag_totals": (
        {"games": ORIGINAL_GAMES, "game_changes": GAME_CHANGES},
        [("a", None, 2, 0, 2), ("a", at(0).date(), 1, 2, 1)]
        + [(tag, at(0).date(), 1, 1, 0) for tag in "bc"],
    ),
    "stream_corrected_totals": (
        {"games": ORIGINAL_GAMES, "game_changes": GAME_CHANGES},
        [("Q", "a", 1)],
    ),
    "publisher_transfers": (
        {"games": ORIGINAL_GAMES, "game_changes": GAME_CHANGES},
        [
            ("P", "Q", 2, 1, 1),
            ("P", "R", 1, 1, 0),
            ("Q", "P", 1, 1, 0),
            ("R", "P", 1, 1, 0),
        ],
    ),
    "stream_edit_bursts": (
        {
            "game_changes": [
                make_change(1, 1, 1, ["a", "b"]),
                make_change(2, 1, 2, ["a", "c", "c"]),
                make_change(3, 1, 2.51, ["z"]),
                make_change(4, 1, 1.5, ["x"], op="delete", batch_id=1),
                make_change(5, 1, 0.5, ["a", ""], batch_id=2),
                make_change(5, 1, 0.5, ["a", ""], batch_id=2),
            ]
        },
        [(1, at(0.5), at(2), 4, 2), (1, at(2.51), at(2.51), 1, 0)],
    ),
    "stream_deduplicated_totals": (
        {
            "game_docs": [
                (1, 0, '{"tags": ["cut'),
                (1, 1, '{"tags": ["b"]}'),
                (1, 1, '{"tags": ["a", "a", ""]}'),
                (1, 2, '{"tags": ["A"]}'),
                (2, 0, "{}"),
                (2, 1, '{"tags": "late"}'),
                (3, 2, '{"tags": "a"}'),
            ]
        },
        [("a", 2)],
    ),
    "tag_hierarchy": (
        {
            "games": make_games_with_letter_tags(
                dc=10, d=10, cb=11, ba=11, a=12, xy=10, za=9
            )
        },
        [
            ("a", None, "a", 0, 32, 63),
            ("b", "a", "a", 1, 22, 42),
            ("c", "b", "a", 2, 21, 31),
        ]
        + [("d", "c", "a", 3, 20, 20), ("z", None, "z", 0, 9, 9)]
        + [("x", None, "x", 0, 10, 10), ("y", None, "y", 0, 10, 10)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(run, name):
    tables, expected = EXAMPLES[name]
    assert_rows(run(name, **tables), expected)


def test_migration_recovers_fields_and_is_idempotent(spark, tmp_path):
    malformed_documents = [(4, 0, "<html>"), (4, 0, "<html>"), (4, 1, None)]
    documents = [
        (1, 0, '{"tags": ["old"]}'),
        (1, 1, '{"tags": ["b"]}'),
        (
            1,
            1,
            '{"tags": ["a", null, 7], "Tags": "unused", "developer": null, "Developer": "x"}',
        ),
        (1, 2, '{"tags": ["cut'),
        (
            2,
            0,
            '{"developer": {"name": null, "id": 1}, "publisher": {}, "tags": {"z":1,"a":[]}}',
        ),
        (3, 0, '{"Tags": null, "publisher": true}'),
        (5, 0, '{"Developer": {"name": 7}}'),
        *malformed_documents,
    ]
    raw_df = read_table(spark, write_tables(tmp_path, game_docs=documents), "game_docs")
    for _ in range(2):
        migration = Migration(spark, f"{tmp_path}/migrated")
        migration.run(raw_df)
        assert_rows(migration.quarantine.read(), malformed_documents)
        assert_rows(
            migration.catalog.read(),
            [
                (1, 1, None, None, ["a", None, "7"], False),
                (2, 0, [None], [], ["a", "z"], True),
                (3, 0, None, ["true"], None, True),
                (5, 0, ["7"], None, None, True),
            ],
        )


def test_game_is_late_when_behind_watermark_from_earlier_periods(run):
    crawls = [
        (0, 10),
        (0, 2),
        (0, None),
        (3, 10),
        (3, 9.99),
        (3, 8.5),
        (3, 3),
        (4, None),
        (7, 6.5),
    ]
    games = [
        make_game(
            game_id,
            [],
            batch_id=period,
            crawled_at=None if hours is None else at(hours),
        )
        for game_id, (period, hours) in enumerate(crawls)
    ]
    grace_hours = (0, 1, 3, 6, 12, 24, 48, 96)
    timestamped_counts = {0: 2, 3: 4, 7: 1}
    late_counts = {
        (3, 0): 3,
        (3, 1): 2,
        (3, 3): 1,
        (3, 6): 1,
        (7, 0): 1,
        (7, 1): 1,
        (7, 3): 1,
    }
    assert_rows(
        run("late_arrival_report", games=games),
        [
            (period, grace, count, late_counts.get((period, grace), 0))
            for period, count in timestamped_counts.items()
            for grace in grace_hours
        ],
    )


def test_document_counts_as_new_on_first_valid_delivery(run):
    documents = [
        *[(1, 0, "{}"), (1, 0, "{}"), (1, 2, '{"tags": {}}')],
        *[(2, 0, '{"tags": ["cut'), (2, 2, '{"tags": ["cut"]}'), (2, 2, "")],
        *[(3, 2, "[]"), (3, 5, None)],
    ]
    assert_rows(
        run("redelivery_report", game_docs=documents),
        [(0, 3, 1, 1, 1), (2, 4, 1, 1, 2), (5, 1, 0, 0, 1)],
    )
