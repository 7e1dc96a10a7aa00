"""Tests for the counting rules against hand-computed results."""

import pytest

from tagtally.operators import expand
from tagtally.operators.counts import profiles
from tagtally.sources.tables import read_table
from tagtally.streaming.document_counts import WordJob
from tagtally.streaming.replay import backfill
from tests.support import assert_rows, write_tables

DOCUMENTS = [
    (
        1,
        0,
        '{"developer":["Ash"],"publisher":["North"],"tags":["Action","Open World"]}',
    ),
    (
        2,
        0,
        '{"developer":["Ash","Birch"],"publisher":["North","South"],"tags":["Action"]}',
    ),
    (3, 0, '{"developer":["Ash",""],"publisher":["North"],"tags":["Documentary"]}'),
    (4, 1, '{"developer":"","publisher":["South"],"tags":["Action"]}'),
    (5, 1, '{"developer":[],"publisher":["South",""],"tags":["[40,000]"]}'),
    (6, 1, '{"developer":["Birch"],"publisher":[],"tags":["Action","","Action",""]}'),
    (7, 2, '{"developer":["Cedar"],"publisher":["North"],"tags":[]}'),
    (8, 2, '{"developer":["Cedar"],"publisher":["North"],"tags":["action",null]}'),
    (9, 2, '{"developer":["Ash","Ash"],"publisher":["North"],"tags":["Action"]}'),
]
WORDS_SEEN_ONCE = ["Open", "World", "ary", "40000", "", "action", "null"]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), game_docs=DOCUMENTS)
    return read_table(spark, data_dir, "game_docs")


def test_period_count_is_retained_until_word_reappears(raw, locations):
    expected = [("Action", 6, 1), *[(word, 1, 1) for word in WORDS_SEEN_ONCE]]
    assert_rows(backfill(WordJob(locations), raw), expected)


@pytest.mark.parametrize(
    ("tags", "words"),
    [
        ([" a", "b ", "c", "", " "], ["", "a", "b", "", "c"]),
        (["", ",", "{}"], []),
        (["a\tb\nc"], ["a\tb\nc"]),
        (["DocuDocumentment"], ["Document"]),
        (["tagsDocument=x"], ["x"]),
        (["Docutags=ment", "tags,="], ["Document", "tags="]),
        (["document", "TAGS="], ["document", "TAGS="]),
    ],
)
def test_tokenizes_tag_list(spark, tags, words):
    games = spark.createDataFrame([(tags,)], "tags array<string>")
    assert [row.tag for row in expand.words(games).collect()] == words
