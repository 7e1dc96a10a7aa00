"""Helpers for building test tables and comparing results."""

import math
import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_STRING_LIST_TYPE = pa.list_(pa.string())
_LIST_COLUMNS = {
    "developer": _STRING_LIST_TYPE,
    "publisher": _STRING_LIST_TYPE,
    "tags": _STRING_LIST_TYPE,
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TAG_COUNT_COLUMNS = {"tag": pa.string(), "count": pa.int32()}

COLUMNS = {
    "games": {
        "game_id": pa.int64(),
        "batch_id": pa.int64(),
        "crawled_at": _TIMESTAMP_TYPE,
    }
    | {"title": pa.string(), **_LIST_COLUMNS},
    "game_docs": {"doc_id": pa.int64(), "batch_id": pa.int64(), "payload": pa.string()},
    "game_changes": {
        "change_id": pa.int64(),
        "game_id": pa.int64(),
        "batch_id": pa.int64(),
    }
    | {"changed_at": _TIMESTAMP_TYPE, "op": pa.string(), **_LIST_COLUMNS},
    "stored_word_counts": _TAG_COUNT_COLUMNS,
    "stored_publisher_tags": {"publisher": pa.string(), **_TAG_COUNT_COLUMNS},
    "stored_developer_tags": {
        "row_id": pa.int64(),
        "publisher": pa.string(),
        **_TAG_COUNT_COLUMNS,
    },
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after an arbitrary fixed midnight (UTC)."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_game(
    game_id,
    tags,
    developer=None,
    publisher=None,
    batch_id=0,
    title=None,
    crawled_at=None,
):
    """Build a row for the ``games`` table."""
    return (game_id, batch_id, crawled_at, title, developer, publisher, tags)


def write_rows(path, table: str, rows) -> None:
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(folder, **rows_by_table) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for table in COLUMNS:
        write_rows(f"{folder}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def by_period(table: str, rows) -> list[list[tuple]]:
    """Group ``rows`` by ``batch_id``, in ascending ``batch_id`` order."""
    batch_id_index = list(COLUMNS[table]).index("batch_id")
    periods = sorted({row[batch_id_index] for row in rows})
    return [
        [row for row in rows if row[batch_id_index] == period] for period in periods
    ]


def write_in_order(folder, table: str, batches) -> None:
    """Write one file per batch, with increasing mtimes so that a stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    start = time.time() - len(batches)
    for i, rows in enumerate(batches):
        write_rows(f"{folder}/{i}.parquet", table, rows)
        os.utime(f"{folder}/{i}.parquet", (start + i, start + i))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in COLUMNS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows(actual, expected) -> None:
    """Assert that a DataFrame has the ``expected`` rows in any order (float ``rel_tol`` 1e-9)."""

    def non_float_key(row) -> str:
        return repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in row
                if not isinstance(value, float)
            ]
        )

    actual_rows = sorted(to_tuples(actual.toArrow()), key=non_float_key)
    expected_rows = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual_rows)) == list(
        map(non_float_key, expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(value, float):
                assert math.isclose(value, expected_value, rel_tol=1e-9), (
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(actual, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, to_tuples(expected))


def read_games_as_sets(data_dir: str) -> list[dict]:
    """Read ``games``, converting each list column to a set without nulls or empty strings."""
    games = pq.read_table(f"{data_dir}/games.parquet").to_pylist()
    return [
        row | {name: set(filter(None, row[name] or [])) for name in _LIST_COLUMNS}
        for row in games
    ]


def count_tags_by_studio(games: list[dict], role: str) -> dict[str, Counter]:
    """Count games per tag for each studio, omitting studios with no tags."""
    counts = {}
    for row in games:
        for studio in row[role] if row["tags"] else ():
            counts.setdefault(studio, Counter()).update(row["tags"])
    return counts


def count_tag_cooccurrences(games: list[dict]) -> Counter:
    """Count the games in which each sorted pair of tags co-occurs."""
    return Counter(
        pair for row in games for pair in combinations(sorted(row["tags"]), 2)
    )


def group_ranked_rows(rows, key: str) -> dict:
    """Group rows by ``key`` in rank order, asserting that ranks are consecutive from 1."""
    groups = {}
    for row in sorted(rows, key=lambda row: row["rank"]):
        groups.setdefault(row[key], []).append(row)
        assert row["rank"] == len(groups[row[key]])
    return groups


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()
