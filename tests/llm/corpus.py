"""Synthetic test corpus and pure-Python reference tokenizers."""

import os
import random
import re
import string

import duckdb
import pyarrow.parquet as pq

from tests.support import assert_rows, to_tuples

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "words",
    "size",
    "start",
    "node",
    "count",
    "score",
    "key",
    "copy",
    "kept",
    "rank",
)

# Null, empty and whitespace-only texts, a null ID, an ID with two texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without any id at all"),
    (9004, "one id with this text"),
    (9004, "one id with quite another text"),
    (9005, "ÄÖ the same row twice 😀"),
    (9005, "ÄÖ the same row twice 😀"),
]


def generate_text(seed, num_words: int) -> str:
    """Generate ``num_words`` random words that are unlikely to recur with another ``seed``."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = generate_text(f"{seed} {index}", 1)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def table(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a DataFrame from ``rows`` with all ``CONFLICTING_COLUMNS`` added."""
    extra_exprs = [f"'clash' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(rows, schema)
        .selectExpr("*", *extra_exprs)
        .coalesce(3)
        .checkpoint()
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def assert_matches_sql(actual, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for file in os.listdir(data_dir):
            if file.endswith(".parquet"):
                table_name = file.removesuffix(".parquet")
                connection.sql(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{file}'"
                )
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows(actual, to_tuples(expected))


def assert_no_python_udfs(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
