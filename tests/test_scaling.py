"""Tests for query plan efficiency and the correctness of skew-handling operators."""

import re
from contextlib import contextmanager

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id

from tagtally.models import topics
from tagtally.operators.ranking import with_row_number
from tagtally.operators.skew import HotKeys, broadcast_if_small, with_group_stats
from tagtally.plans import counts, expansions, rankings
from tagtally.session import temporary_settings
from tagtally.sources.documents import RAW_SCHEMA, stream_documents
from tagtally.sources.tables import read_game_docs, read_games
from tagtally.storage import Workspace
from tagtally.streaming.document_counts import WordJob
from tagtally.streaming.job import foreach_batch_writer
from tagtally.streaming.replay import Replay
from tests.support import assert_rows, get_final_plan, to_tuples


@contextmanager
def large_data_plans(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(20_000).selectExpr("id", "if(id % 2 = 0, null, id % 500) AS key")


def largest_task_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "shuffles", "columns"),
    [
        (expansions.tag_tokens, 0, ["game_id", "tags"]),
        (expansions.developer_tag_pairs, 0, ["game_id", "developer", "tags"]),
        (counts.tag_counts, 1, ["tags"]),
        (counts.developer_tag_counts, 1, ["developer", "tags"]),
        (
            counts.period_publisher_counts,
            1,
            ["batch_id", "developer", "publisher", "tags"],
        ),
        (counts.publisher_developer_tag_rollup, 1, ["developer", "publisher", "tags"]),
    ],
)
def test_plan_has_one_pruned_scan_and_no_python_udfs(
    spark, small_dir, query, shuffles, columns
):
    plan = get_final_plan(query(spark, small_dir))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == columns
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_final_plan(rankings.top_developers_per_tag(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("query", [rankings.top_tags_per_publisher])
def test_query_reusing_counts_scans_at_most_once(spark, small_dir, query):
    with large_data_plans(spark):
        assert get_final_plan(query(spark, small_dir)).count("FileScan") <= 1


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (8, False)])
def test_table_is_repartitioned_only_when_it_has_too_few_files(
    spark, tmp_path, monkeypatch, files, is_shuffled
):
    games = spark.range(300_000).selectExpr(
        "id AS game_id", "array(md5(string(id))) AS tags"
    )
    games.repartition(files).write.parquet(f"{tmp_path}/games.parquet")
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    plan = get_final_plan(read_games(spark, str(tmp_path)).filter("game_id = 1"))
    assert ("Exchange" in plan) == is_shuffled


def test_group_stats_match_window_and_avoid_skew(spark, skewed):
    expected = skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    with large_data_plans(spark):
        actual = with_group_stats(skewed, ["key"], ["id"], total=F.sum("id"))
        assert_rows(actual, to_tuples(expected.toArrow()))
        assert largest_task_share(actual) < 0.25


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_and_avoid_skew(spark, skewed, keys):
    order_by = [desc("id")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = skewed.withColumn("n", row_number().over(window))
    with large_data_plans(spark):
        actual = with_row_number(skewed, keys, order_by, "n")
        assert_rows(actual, to_tuples(expected.toArrow()))
        assert largest_task_share(actual.filter("n > 0")) < 0.45


def test_hot_key_join_matches_plain_join_and_reduces_skew(spark, skewed):
    df = skewed.fillna(7)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    with large_data_plans(spark):
        plain_join = df.join(lookup_df, "key", "left")
        skew_join = HotKeys.of(df, "key").join(df, lookup_df, "id", how="left")
        assert_rows(skew_join, to_tuples(plain_join.toArrow()))
        assert (
            largest_task_share(plain_join) > 0.5 and largest_task_share(skew_join) < 0.3
        )


def test_genre_model_avoids_skew_on_tag_shared_by_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(topics, "BLOCK_GAMES", 1)
    games = spark.range(10_000).selectExpr("id AS game_id", "array('Indie') AS tags")
    tag_vectors = spark.range(1).selectExpr("'Indie' AS tag", "array(1.0) AS vector")
    with large_data_plans(spark), Workspace() as workspace:
        blocks = topics._GameBlocks(games, workspace)
        parts = blocks.parts(tag_vectors)
        assert_rows(
            parts.select("block"),
            to_tuples(blocks.games[["block"]].distinct().toArrow()),
        )
        assert largest_task_share(parts) < 0.4


def test_small_batch_is_written_as_single_file(spark, small_dir, tmp_path, locations):
    read_game_docs(spark, small_dir).write.parquet(f"{tmp_path}/inbox")
    job = WordJob(locations)
    job.run(stream_documents(spark, f"{tmp_path}/inbox", RAW_SCHEMA), once=True)
    assert job.latest.read().count() > 100
    assert len(job.latest.read().inputFiles()) == 1


def test_single_file_period_is_split_across_tasks(spark):
    df = spark.range(200_000, numPartitions=1)
    df = df.selectExpr("0L AS batch_id", "sha2(string(id), 256) AS payload")
    settings = {"spark.sql.files.minPartitionNum": "4"}
    shares = []
    with Replay(df) as replay, temporary_settings(spark, settings):
        replay.deliver(0)
        source = replay.stream()
        writer = foreach_batch_writer(
            source, lambda batch_df, _: shares.append(largest_task_share(batch_df))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    [share] = shares
    assert share < 0.5


def test_broadcast_if_small_respects_size_limit(spark, skewed):
    keys_df = spark.range(100).toDF("key")
    with large_data_plans(spark):
        assert "Broadcast" in get_final_plan(
            skewed.join(broadcast_if_small(keys_df), "key")
        )
        oversized_df = broadcast_if_small(keys_df, limit=1000)
        assert "Broadcast" not in get_final_plan(skewed.join(oversized_df, "key"))
