"""Tests for running totals aggregated incrementally in the sink table."""

import random
from collections import Counter
from pathlib import Path

import pytest

from tagtally.operators import skew
from tagtally.plans import streams
from tagtally.session import SHUFFLE_PARTITIONS, temporary_settings
from tagtally.sinks import totals_table
from tagtally.sinks.totals_table import BUCKET_SETTINGS, TotalsTable
from tagtally.sources.tables import read_table
from tagtally.streaming.document_counts import DeveloperJob, PublisherJob
from tagtally.streaming.replay import backfill
from tagtally.streaming.totals import AllTotalsJob
from tests.support import assert_matches_sql, assert_rows
from tests.test_volumes import count_shuffled_rows

SCHEMA = "studio string, tag string, count bigint"


@pytest.fixture(autouse=True)
def two_buckets(spark):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


@pytest.fixture
def open_table(spark, tmp_path):
    path = f"{tmp_path}/studio's totals"
    return lambda **options: TotalsTable(
        spark, path, SCHEMA, ["studio", "tag"], **options
    )


def add(table, increments_df, batch_id, batch_size):
    table.add(table.dealt(increments_df, batch_size), batch_id, batch_size)
    return table.read()


def test_totals_are_correct_across_replays_and_compactions(spark, open_table):
    rng = random.Random(1)
    expected = Counter()
    names = [None, "", "null", "a"]
    for batch_id, batch_size in enumerate([20, 20, 10**9, 20]):
        keys = [(rng.choice(names), rng.choice(names)) for _ in range(20)]
        increments_df = spark.createDataFrame(
            [(*key, 2**31) for key in keys], SCHEMA
        ).coalesce(1)
        for _ in range(1 + (batch_id == 2)):
            totals = add(open_table(max_parts=2), increments_df, batch_id, batch_size)
        expected.update(keys)
        assert_rows(totals, [(*key, count * 2**31) for key, count in expected.items()])
    assert len(open_table().log.parts()) == 2


def test_existing_totals_are_not_shuffled_or_rewritten(spark, open_table, monkeypatch):
    monkeypatch.setattr(totals_table, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(totals_table, "BUCKET_ROWS", 10_000)
    initial_df = spark.range(50_000).selectExpr(
        "string(id % 9) studio", "string(id) tag", "1 count"
    )
    add(open_table(), initial_df, 0, 50_000)
    increments_df = initial_df.filter("int(tag) < 100")

    assert (
        count_shuffled_rows(spark, lambda: open_table().read().filter("count > 1")) == 0
    )
    with temporary_settings(spark, BUCKET_SETTINGS):
        assert (
            count_shuffled_rows(spark, lambda: add(open_table(), increments_df, 1, 100))
            == 100
        )
    assert open_table().log.buckets == 5
    assert_rows(
        open_table().last_changes(), [(str(n % 9), str(n), 2) for n in range(100)]
    )


def test_all_totals_with_skewed_studios_use_no_per_key_state(
    spark, small_dir, locations, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 5)
    monkeypatch.setattr(totals_table, "SMALL_BATCH_ROWS", 0)
    games = read_table(spark, small_dir, "games")
    totals = backfill(
        AllTotalsJob(locations), games.withColumn("batch_id", games.game_id % 3)
    )
    assert_matches_sql(totals, streams.ALL_TOTALS_JOB_SQL, small_dir)
    assert not list(Path(locations.checkpoint).rglob("*.changelog"))


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (DeveloperJob, streams.DEVELOPER_TAG_JOB_SQL),
        (PublisherJob, streams.PUBLISHER_TAG_JOB_SQL),
    ],
    ids=["developer", "publisher"],
)
def test_studio_totals_use_no_per_key_state(
    spark, awkward_dir, locations, job_class, sql
):
    totals = backfill(job_class(locations), read_table(spark, awkward_dir, "game_docs"))
    assert_matches_sql(totals, sql, awkward_dir)
    assert not list(Path(locations.checkpoint).rglob("*.changelog"))
