"""Tests for parsing and validating raw documents. The malformed payloads are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from tagtally.functions.folding import normalize_text
from tagtally.sinks.quarantine import Quarantine
from tagtally.sources.documents import RAW_SCHEMA, read_documents
from tagtally.sources.tables import read_table
from tests import awkward
from tests.support import assert_rows

INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "503",
    '"gone"',
    '[{"tags": ["a"]}]',
    '{"tags": ["a"',
    '{"tags": ["a"]',
    '{"tags": ["a",]}',
    '{"tags": ["a"]} text',
    '{"tags": ["a"]}]',
    '{"tags": ["a"]},',
    '{"tags": ["a"]}{"tags": ["b"]}',
    '{"tags": ["a"]},{"tags": ["b"]}',
    '{"tags": ["a"]},{"_seal": 0}]',
    "{'tags': ['a']}",
    '{"tags": ["a"], "price": NaN}',
    '{"tags": ["a"], "price": 01}',
    '{"tags": ["a"], "about": "raw\nline break"}',
    '{"tags": ["a"], "about": "bad \\escape"}',
]

TAGS_BY_PAYLOAD = {
    '{"tags": ["a", null, "a", ""]}': ["a", None, "a", ""],
    '{"tags": []}': [],
    '{"tags": ""}': [""],
    '{"tags": "[\\"a\\"]"}': ['["a"]'],
    '{"tags": "{"}': ["{"],
    '{"tags": -7}': ["-7"],
    '{"tags": false}': ["false"],
    '{"tags": [7, true, "null"]}': ["7", "true", "null"],
    '\n {"tags" : ["a\\n\\"b\\""], "_seal": {}} \t': ['a\n"b"'],
    '{"about": {"x": 1, "x": 2}, "tags": ["a"]}': ["a"],
    '{"tags": null}': None,
    '{"Tags": ["a"], "addons": {"tags": ["b"]}}': None,
}


def raw_documents(spark, payloads):
    return spark.createDataFrame([(1, 0, payload) for payload in payloads], RAW_SCHEMA)


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    quarantine = Quarantine(spark, str(tmp_path / "checked"))
    quarantine.sort(read_table(spark, awkward_dir, "game_docs"))

    assert sorted(row.doc_id for row in quarantine.accepted().collect()) == [
        1,
        1,
        2,
        14,
    ]
    combined_df = quarantine.accepted().union(quarantine.quarantined().drop("faults"))
    assert_rows(combined_df, awkward.GAME_DOCS)


def test_read_documents_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "games.json").write_text(
        '{"game_id": 1, "developer": "", "tags": ["a"]}\n'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_documents(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  Open\t\N{NO-BREAK SPACE}World\N{IDEOGRAPHIC SPACE}", "open world"),
        (awkward.DECOMPOSED.upper(), awkward.COMPOSED.lower()),
        ("Open-World", "open-world"),
        ("a\N{ZERO WIDTH SPACE}b\x1f", "a\N{ZERO WIDTH SPACE}b\x1f"),
        ("\n", ""),
    ],
)
def test_normalize_text(text, expected):
    assert normalize_text(text) == expected
