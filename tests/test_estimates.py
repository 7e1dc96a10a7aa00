"""Tests that approximate aggregates stay within their error bounds relative to exact counts."""

import math
from collections import defaultdict

import pytest

from tagtally.operators import sketches
from tagtally.plans import counts, estimates
from tests.support import read_games_as_sets, run_sql, to_tuples

DATA_DIR_FIXTURES = ["awkward_dir", "medium_dir"]


def within_tolerance(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_tag_reach(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    games_by_tag = defaultdict(list)
    for game in read_games_as_sets(data_dir):
        for tag in game["tags"]:
            games_by_tag[tag].append(game)

    rows = estimates.approx_tag_reach(spark, data_dir).collect()
    assert sorted(row.tag for row in rows) == sorted(games_by_tag)
    for row in rows:
        assert row.games == len(games_by_tag[row.tag])
        for role in ("developer", "publisher"):
            exact = len(set().union(*[game[role] for game in games_by_tag[row.tag]]))
            assert row[f"{role}s"] == (within_tolerance(exact) if exact else 0)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_state_growth(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals = to_tuples(run_sql(counts.PERIOD_DEVELOPER_COUNTS_SQL, data_dir))

    rows = sorted(estimates.approx_state_growth(spark, data_dir).collect())
    periods = sorted({game["batch_id"] for game in read_games_as_sets(data_dir)})
    assert [row.batch_id for row in rows] == periods
    seen_keys = set()
    for row in rows:
        period_counts = {
            (name, tag): n for period, name, tag, n in totals if period == row.batch_id
        }
        seen_keys |= period_counts.keys()
        assert row.pairs == sum(period_counts.values())
        assert (row.batch_keys, row.total_keys) == (
            within_tolerance(len(period_counts)),
            within_tolerance(len(seen_keys)),
        )


def assert_quantiles(row, values):
    values = sorted(values)
    assert row.developers == len(values)
    for percentile in (50, 90, 99):
        min_rank = max(math.floor((percentile - 0.5) / 100 * len(values)), 1)
        max_rank = math.ceil((percentile + 0.5) / 100 * len(values))
        assert row[f"p{percentile}"] in values[min_rank - 1 : max_rank]
    assert row.p50 <= row.p90 <= row.p99


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_count_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_tag = defaultdict(list)
    for _, tag, count in to_tuples(run_sql(counts.DEVELOPER_TAG_COUNTS_SQL, data_dir)):
        counts_by_tag[tag].append(count)

    rows = estimates.approx_tag_count_quantiles(spark, data_dir).collect()
    assert len(rows) == len(counts_by_tag)
    for row in rows:
        assert_quantiles(row, counts_by_tag[row.tag])


def test_quantiles_of_high_cardinality_counts(spark):
    totals = (
        spark.range(200_000).selectExpr("'a' AS tag", "id AS count").repartition(16)
    )
    assert_quantiles(
        sketches.count_quantiles(totals, "developer").first(), range(200_000)
    )
