"""Tests for the shuffle volume of expensive operators and their large-group code paths."""

import random

import pytest
from pyspark import SparkContext

from tagtally.models import game_tags, topics
from tagtally.models.segments import cluster_studios
from tagtally.models.studio_tags import recommend_tags
from tagtally.operators import neighbours, skew, studios, top_sums
from tagtally.operators.counts import pair_counts, studio_rollup
from tagtally.plans import counts, rankings, streams
from tagtally.session import temporary_settings
from tagtally.sinks import keyed_table
from tagtally.sinks.append_table import AppendTable
from tagtally.sources.tables import read_games
from tagtally.storage import Workspace, materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_game,
    to_tuples,
    write_tables,
)
from tests.test_scaling import large_data_plans

GAMES, TAGS_PER_GAME = 1500, 30
PAIRS = GAMES * TAGS_PER_GAME


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Return a catalog with 30 of 100 possible tags per game and two games per studio."""
    rng = random.Random(1)
    tags = [f"tag {i}" for i in range(100)]
    games = [
        make_game(
            n, rng.sample(tags, TAGS_PER_GAME), [f"d{n // 2}"], [f"p{n // 2}"], n % 5
        )
        for n in range(GAMES)
    ]
    return read_games(
        spark, write_tables(tmp_path_factory.mktemp("catalog"), games=games)
    )


def count_shuffled_rows(spark, build_df) -> int:
    """Count the shuffle records written while calling ``build_df`` and collecting its result."""
    scala_sc = spark.sparkContext._jsc.sc()

    def get_latest_stage_id() -> int:
        spark.range(1).collect()
        scala_sc.listenerBus().waitUntilEmpty()
        return scala_sc.statusStore().jobsList(None).head().stageIds().head()

    start_id = get_latest_stage_id()
    with large_data_plans(spark):
        build_df().collect()
    # Long sessions evict skipped stages from the status store; those stages wrote no records.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_id, get_latest_stage_id()),
    )
    return sum(
        scala_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


def test_nearest_studios_do_not_shuffle_a_row_per_candidate_and_tag(spark, catalog):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: neighbours.find_nearest_studios(catalog, "publisher")
    )
    assert shuffled_rows < 7 * PAIRS


def test_nearest_studios_are_unchanged_when_tag_list_limit_is_exceeded(
    spark, catalog, monkeypatch
):
    expected = to_tuples(
        neighbours.find_nearest_studios(catalog, "publisher").toArrow()
    )
    monkeypatch.setattr(neighbours, "LISTED_TAGS", 51)
    assert_rows(neighbours.find_nearest_studios(catalog, "publisher"), expected)


def test_recommendations_do_not_shuffle_partial_scores(spark, catalog):
    assert (
        count_shuffled_rows(spark, lambda: recommend_tags(catalog, "publisher"))
        < 5 * PAIRS
    )


def test_recommendations_are_independent_of_leading_tag_limit(
    spark, catalog, monkeypatch
):
    expected = to_tuples(recommend_tags(catalog, "publisher").toArrow())
    monkeypatch.setattr(top_sums, "LEADING_TAGS", 8)
    assert_rows(recommend_tags(catalog, "publisher"), expected)


def test_clustering_does_not_shuffle_studios_every_iteration(spark, catalog):
    assert (
        count_shuffled_rows(spark, lambda: cluster_studios(catalog, "developer"))
        < 2 * PAIRS
    )


def test_suggestions_do_not_shuffle_a_row_per_feature_and_tag(spark, catalog):
    assert (
        count_shuffled_rows(spark, lambda: game_tags.evaluate_game_tags(catalog))
        < PAIRS
    )


def test_suggestions_are_unchanged_with_skewed_features_and_rare_tags(
    spark, catalog, monkeypatch
):
    expected = to_tuples(game_tags.evaluate_game_tags(catalog).toArrow())
    monkeypatch.setattr(skew, "SIZE_BUCKETS", 12)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    monkeypatch.setattr(game_tags, "COMMON_TAGS", 50)
    assert_rows(game_tags.evaluate_game_tags(catalog), expected)


def test_snapshots_are_read_without_shuffling_rows_by_period(spark, tmp_path):
    history = AppendTable(spark, str(tmp_path), "period bigint, id bigint")
    for batch in range(3):
        history.append(
            spark.range(5000).selectExpr(f"{batch // 2} AS period", "id"), batch
        )
    assert history.read_newest_per("period").count() == 10_000
    assert count_shuffled_rows(spark, lambda: history.read_newest_per("period")) < 1000


def test_genre_model_does_not_shuffle_games_every_iteration(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(topics, "SETTLED_SHARE", 0)
    monkeypatch.setattr(topics, "MAX_PASSES", 6)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: topics.GenreModel(catalog).game_genres(catalog)
    )
    assert shuffled_rows < 6 * GAMES


def test_genre_model_replication_is_bounded_for_large_catalog(spark, monkeypatch):
    games = spark.range(300_000).selectExpr(
        "id AS game_id", "array(string(id % 100)) AS tags"
    )
    tag_vectors = spark.range(100).selectExpr(
        "string(id) AS tag", "array(1.0) AS vector"
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with Workspace() as workspace:
        assert (
            topics._GameBlocks(games, workspace).parts(tag_vectors).count() <= 4 * 100
        )


@pytest.fixture
def many_keys(monkeypatch):
    """Simulate lookups with too many keys for predicate pushdown or a broadcast join."""
    monkeypatch.setattr(keyed_table, "PUSHED_KEYS", 0)
    monkeypatch.setattr(keyed_table, "broadcast_if_small", lambda df: df)


def test_lookup_does_not_shuffle_superseded_array_values(spark, tmp_path, many_keys):
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), "key bigint, list array<int>", ["key"]
    )
    keys_df = spark.range(1000, numPartitions=1).selectExpr("nullif(id, 0) AS key")
    for batch in range(8):
        table.upsert(keys_df.selectExpr("key", f"array({batch}) AS list"))
    assert_rows(table.lookup(keys_df), [(key or None, [7]) for key in range(1000)])
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert count_shuffled_rows(spark, lambda: table.lookup(keys_df)) < 6000


def test_developer_profiles_match_sql_with_many_keys(spark, awkward_dir, many_keys):
    profiles = streams.stream_developer_profiles(spark, awkward_dir)
    assert_matches_sql(profiles, streams.STREAM_DEVELOPER_PROFILES_SQL, awkward_dir)


def test_lookup_with_many_keys_does_not_shuffle_table(spark, tmp_path, many_keys):
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), "key bigint, count bigint", ["key"]
    )
    table.initialize(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS count")
    )
    keys_df = spark.range(-10, 500).selectExpr("int(nullif(id, 0)) AS key")
    assert_rows(
        table.lookup(keys_df.union(keys_df)), [(key or None, key) for key in range(500)]
    )
    assert count_shuffled_rows(spark, lambda: table.lookup(keys_df)) < 5000


def test_corrected_totals_match_sql_with_saturated_bloom_filter(
    spark, awkward_dir, many_keys, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    totals = streams.stream_corrected_totals(spark, awkward_dir)
    assert_matches_sql(totals, streams.STREAM_CORRECTED_TOTALS_SQL, awkward_dir)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Treat some groups in a small catalog as skewed and spread the rest across many tasks."""
    monkeypatch.setattr(skew, "TASK_ROWS", 40)
    monkeypatch.setattr(skew, "SIZE_BUCKETS", 32)


def test_partnerships_shuffle_games_instead_of_exploded_tags(spark, catalog):
    assert count_shuffled_rows(spark, lambda: studios.partnerships(catalog)) < 2 * GAMES


def test_partnership_counts_include_skewed_and_unskewed_groups(
    spark, small_dir, tiny_tasks
):
    links = rankings.developer_publisher_links(spark, small_dir)
    assert_matches_sql(links, rankings.DEVELOPER_PUBLISHER_LINKS_SQL, small_dir)


def test_rollup_partition_count_scales_with_input_size(
    spark, small_dir, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "SIZE_BUCKETS", 1024)
    rollup = counts.publisher_developer_tag_rollup(spark, small_dir)
    assert rollup.rdd.getNumPartitions() > 25
    assert_matches_sql(rollup, counts.PUBLISHER_DEVELOPER_TAG_ROLLUP_SQL, small_dir)


def test_rollup_shuffles_games_instead_of_exploded_tags(spark, catalog):
    assert count_shuffled_rows(spark, lambda: studio_rollup(catalog)) < 5 * GAMES


def test_signature_tags_compute_totals_once(spark, catalog):
    totals = materialize(pair_counts(catalog, "developer"))
    repartitioned = totals.repartition(2, "developer")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: studios.signature_tags(repartitioned, "developer")
    )
    assert shuffled_rows < 1.5 * totals.count()


def test_pair_counts_do_not_shuffle_exploded_pairs(spark, catalog):
    assert (
        count_shuffled_rows(
            spark, lambda: pair_counts(catalog, "developer", ["batch_id"])
        )
        < 3 * GAMES
    )


def test_studio_counts_include_skewed_and_unskewed_groups(spark, small_dir, tiny_tasks):
    actual = counts.period_developer_counts(spark, small_dir)
    assert_matches_sql(actual, counts.PERIOD_DEVELOPER_COUNTS_SQL, small_dir)
