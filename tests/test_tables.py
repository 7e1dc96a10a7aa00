"""Tests for result tables under upserts, batch replays, failed writes and compaction."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tagtally.plans.maintenance import APPLY_GAME_CHANGES_SQL
from tagtally.session import temporary_settings
from tagtally.sinks.append_table import AppendTable
from tagtally.sinks.batch_table import BatchTable
from tagtally.sinks.catalog import CatalogReplica
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.tables import read_table
from tagtally.storage import Workspace, new_scratch_folder, get_shared_path
from tests.support import assert_matches_sql, assert_rows

SCHEMA = "studio string, tag string, count bigint"
KEYS = ["studio", "tag"]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: KeyedTable(
        spark, str(tmp_path / "totals"), SCHEMA, KEYS, **options
    )


def test_upsert_is_idempotent_and_null_safe(open_table, rows):
    table = open_table()
    table.initialize(rows(("a", None, 1), ("a", "", 2), ("a", "null", 3)))
    for _ in range(2):
        table.upsert(rows(("a", None, 10), ("b", None, None)))
        expected = [("a", None, 10), ("a", "", 2), ("a", "null", 3), ("b", None, None)]
        assert_rows(open_table().read(), expected)


def test_repeated_initialization_is_ignored(open_table, rows):
    open_table().initialize(rows(("a", "x", 1)))
    open_table().initialize(rows(("b", "y", 2)))
    assert_rows(open_table().read(), [("a", "x", 1)])


def test_replayed_batch_overwrites_first_attempt(open_table, rows):
    open_table().upsert(rows(("a", "x", 1)), batch=0)
    open_table().upsert(rows(("a", "x", 2), ("b", "x", 1)), batch=1)

    table = open_table()
    assert_rows(table.read(before=1), [("a", "x", 1)])
    table.upsert(rows(("a", "x", 3)), batch=1)
    assert_rows(table.read(), [("a", "x", 3)])


@pytest.mark.parametrize(
    "stored", [[("a", "0", 1)], []], ids=["later write", "first write"]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, open_table, rows, stored
):
    if stored:
        open_table().initialize(rows(*stored))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "'a' AS studio",
        "string(id) AS tag",
        "if(id < 7, id, raise_error('disk full')) AS count",
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        open_table().upsert(failing_df, batch=0)
    assert_rows(open_table().read(), stored)

    open_table().upsert(rows(("b", "0", 2)), batch=0)
    assert_rows(open_table().read(), [*stored, ("b", "0", 2)])


def test_uncommitted_files_are_not_read(open_table, rows):
    table = open_table()
    table.upsert(rows(("a", "x", 1)))
    table.upsert(rows(("a", "x", 2)))
    uncommitted_path = table.log.path_of(table.log.parts()[-1])
    Path(uncommitted_path, "_SUCCESS").unlink()

    assert_rows(open_table().read(), [("a", "x", 1)])
    assert open_table().log.obsolete_paths() == [uncommitted_path]


def test_table_rejects_out_of_sequence_batches(open_table, rows):
    for batch in (0, 1):
        open_table().upsert(rows(("a", "x", 1)), batch)
    with pytest.raises(ValueError, match="needs a new output location"):
        open_table().upsert(rows(("a", "x", 1)), batch=0)
    with pytest.raises(ValueError, match="needs a new checkpoint"):
        open_table().upsert(rows(("a", "x", 1)), batch=3)


def test_random_upserts_and_deletes_match_reference_dict(open_table, rows, tmp_path):
    rng = random.Random(1)
    expected = {("bulk", str(i)): 1 for i in range(5000)}
    table = open_table(max_parts=3, retention=0)
    table.initialize(rows(*[(*key, count) for key, count in expected.items()]))

    for batch in range(8):
        changes = {
            ("bulk", tag): rng.randrange(3) for tag in rng.sample([None, *"0123"], 3)
        }
        previous_rows = [
            (*key, count) for key, count in expected.items() if key in changes
        ]
        expected = {key: count for key, count in (expected | changes).items() if count}
        changes_df = rows(*[(*key, count) for key, count in changes.items()])
        table.upsert(changes_df, batch, delete_if="count = 0")

        assert len(table.log.parts()) <= 3
        assert_rows(table.lookup(changes_df, before=batch), previous_rows)

    assert_rows(open_table().read(), [(*key, count) for key, count in expected.items()])
    assert table.log.parts()[0].serial == 0, "small changes must not rewrite the bulk"
    assert len(list((tmp_path / "totals").iterdir())) < 9


def test_point_lookup_scans_small_fraction_of_large_table(spark, open_table, rows):
    table = open_table()
    base_df = spark.range(1_000_000, numPartitions=2)
    table.initialize(
        base_df.selectExpr("'a' AS studio", "string(id) AS tag", "id AS count")
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = table.lookup(rows(("a", "4711", 0)))
        assert actual.collect() == [("a", "4711", 4711)]
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "parquet" in scan.nodeName()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_append_table_compacts_parts_and_preserves_batch_ids(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, max_parts=3, retention=0)
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]:
        previous_rows = [("a", str((batch - 1) // 5), batch - 1)] if batch else []
        table.append(rows(("a", str(batch // 5), batch)), batch)
        assert_rows(table.read_newest(before=batch), previous_rows)
        assert len(table.log.parts()) <= 3 and len(list(tmp_path.iterdir())) <= 6

    assert_rows(table.read(), [("a", str(batch // 5), batch) for batch in range(10)])
    assert_rows(table.read_newest_per("tag"), [("a", "0", 4), ("a", "1", 9)])


def test_workspace_deletes_replaced_tables_immediately_and_others_on_exit(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with Workspace() as workspace:
        first_df = workspace.save(spark.range(3))
        second_df = workspace.save(first_df, replacing=first_df)
        assert exists(second_df) and not exists(first_df)
    assert not exists(second_df)


def test_obsolete_parts_from_previous_run_are_not_deleted(spark, rows, tmp_path):
    first_run = BatchTable(spark, str(tmp_path), SCHEMA, retention=0)
    first_run.replace(rows(("a", "x", 0)), 0)
    first_run_path = first_run.path_of(first_run.parts()[0])

    second_run = BatchTable(spark, str(tmp_path), SCHEMA, retention=0)
    for batch in range(1, 6):
        second_run.replace(rows(("a", "x", batch)), batch)

    assert_rows(second_run.read(), [("a", "x", 5)])
    assert len(list(tmp_path.iterdir())) < 6
    assert first_run_path in second_run.obsolete_paths()


def test_applying_changes_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    changes_df = read_table(spark, awkward_dir, "game_changes")
    catalog = CatalogReplica(spark, str(tmp_path))
    catalog.initialize(read_table(spark, awkward_dir, "games"))
    for predicate in ["batch_id = 23", "batch_id = 20", "batch_id = 21", "true"]:
        catalog.apply(changes_df.filter(predicate))
    assert_matches_sql(catalog.games(), APPLY_GAME_CHANGES_SQL, awkward_dir)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "trial").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="shared by all executors"):
        get_shared_path(SimpleNamespace(conf={}, sparkContext=cluster_context))
