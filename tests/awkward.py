"""Small edge-case tables. All names and payloads, including malformed ones, are synthetic."""

import json

from tests.support import at, make_game

COMPOSED = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Cafe\N{COMBINING ACUTE ACCENT}"

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
FULLWIDTH_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER R}"
EMOJI = "\N{GAME DIE}"

COPIES = range(100, 112)

# Periods -1 and 5 have no words or pairs, and the period IDs are not contiguous.
GAMES = [
    make_game(1, None, None, None, -1),
    make_game(2, ["Action", "Open World"], ["Ash"], ["North"], 0, "Tide", at(0)),
    make_game(3, ["Action"], ["Ash", "Birch"], ["North", "South"], 0, "Tide", at(12)),
    make_game(
        4, ["Documentary", None], ["Ash", ""], ["North", "North"], 0, "Tide", at(5.5)
    ),
    make_game(
        5,
        ["[40,000]", "tagsDocument=", "Docu,ment"],
        [],
        ["South", "", None],
        0,
        "",
        at(-0.5),
    ),
    make_game(6, ["Action", "", "Action", ""], ["Birch"], [], 2, None, at(5.99)),
    make_game(7, ["action", None, "null"], ["Cedar", None], ["North"], 2, "Fog", at(6)),
    make_game(
        8,
        [" Open  World ", "Open\N{NO-BREAK SPACE}World\t"],
        [" "],
        ["north "],
        2,
        "Fog",
    ),
    make_game(
        0,
        [COMPOSED, DECOMPOSED],
        ["Birch", "Ash", "Ash"],
        ["East"],
        2,
        "Tide",
        at(11.5),
    ),
    make_game(10, [], ["Cedar"], ["West"], 5, "Fog", at(40)),
    make_game(11, ["", ",", " "], [None, ""], ["Lost"], 5, "Fog", at(30)),
    make_game(
        12,
        [EMOJI, FULLWIDTH_LETTER, 'a "b"\nc'],
        [EMOJI, FULLWIDTH_LETTER],
        ["West"],
        10,
        "Tide 2",
        at(33.9),
    ),
    make_game(
        13, ["Action", "Open World", None], None, ["East", "North"], 10, "Tide", at(34)
    ),
    make_game(14, None, ["Elm"], None, 10, "Moss", at(48)),
    *[
        make_game(n, ["Action", "Co-op", "Solo"], ["Oak"], ["Oak"], 2, "Copy", at(9))
        for n in COPIES
    ],
]

_VALID_PAYLOAD = (
    '{"developer": ["Ash"], "publisher": ["North"], "tags": ["Action", "Open World"]}'
)

GAME_DOCS = [
    (1, 0, _VALID_PAYLOAD),
    (1, 0, _VALID_PAYLOAD),
    (2, 0, _VALID_PAYLOAD[:30]),
    (3, 0, '{"developer": "", "publisher": ["South"], "tags": ["b"]}'),
    (3, 0, '{"developer": "", "publisher": ["South"], "tags": ["a", "a"]}'),
    (4, 0, "{}"),
    (5, 1, None),
    (6, 1, ""),
    (7, 1, "<html>\n</html>"),
    (8, 1, f"[{_VALID_PAYLOAD}]"),
    (9, 1, f"{_VALID_PAYLOAD} and more"),
    (10, 1, "null"),
    (2, 3, _VALID_PAYLOAD),
    (4, 3, '{"tags": ["late"]}'),
    (
        11,
        3,
        '{"developer": ["Ash", null], "publisher": 7, "tags": [7, true, null, ""]}',
    ),
    (
        12,
        3,
        '{"developer":{"name":""},"publisher":"North","tags":"Open World","price":1.5}',
    ),
    (
        13,
        3,
        '{"developer": null, "Tags": ["x"], "addons": [{"tags": ["y"]}], "free": false}',
    ),
    (
        14,
        3,
        json.dumps(
            {"developer": [COMPOSED], "publisher": [], "tags": [EMOJI]}, indent=1
        ),
    ),
]

GAME_CHANGES = [
    (10, 2, 20, at(101), "replace", ["Ash"], ["North"], ["Action", "Racing"]),
    (10, 2, 20, at(101), "replace", ["Ash"], ["North"], ["Action", "Racing"]),
    (11, 2, 20, at(101), "replace", ["Ash"], ["South"], ["Open World", None]),
    (12, 3, 20, at(103), "delete", None, None, None),
    (13, 999, 20, at(103), "delete", None, None, None),
    (14, 4, 20, at(104), "replace", ["Ash"], ["North"], ["Documentary"]),
    (30, 3, 21, at(102), "replace", ["Ash"], ["North"], ["Outdated"]),
    (31, 999, 21, at(102), "insert", ["Ash"], ["North"], ["Outdated"]),
    (15, 2, 23, at(105), "delete", ["Ash"], ["North"], ["Ignored"]),
    (16, 2, 23, at(106), "insert", ["Ash"], ["North"], ["Action", "Action"]),
    (17, 500, 23, at(106), "insert", None, ["New"], ["Action", ""]),
    (18, 13, 23, at(107), "replace", None, None, None),
    (19, 7, 23, at(107), "replace", [""], ["North"], ["action"]),
]

TABLES = {
    "games": GAMES,
    "game_docs": GAME_DOCS,
    "game_changes": GAME_CHANGES,
    "stored_word_counts": [("Action", 100), ("", 3), ("null", 9), ("gone", 4)],
    "stored_publisher_tags": [
        ("North", "Action", 2**31 - 1),
        ("North", None, 5),
        ("North", "", 6),
        ("South", "Action", 1),
        ("Gone", None, 0),
    ],
    "stored_developer_tags": [
        (1, "Ash", "Action", 4),
        (2, "Ash", None, 1),
        (3, "Ash", "Action", 9),
        (4, "Ash", "", 2),
        (5, "Ash", "Action", 1),
        (6, "Ash", None, 3),
    ],
}
