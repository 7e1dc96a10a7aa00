"""Queries that upsert into, repair and reconcile stored tables. They write to copies only."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import expand
from tagtally.operators.changes import daily_totals, studio_transfers, tag_intervals
from tagtally.operators.stored_totals import get_latest_totals, reconcile
from tagtally.plans import sql_parts as sql
from tagtally.plans.counts import publisher_tag_counts, tag_counts
from tagtally.sinks.catalog import CatalogReplica
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.tables import read_games, read_table
from tagtally.storage import new_scratch_folder


def _create_keyed_table(rows: DataFrame, name: str, keys: list[str]) -> KeyedTable:
    spark = rows.sparkSession
    table = KeyedTable(
        spark, new_scratch_folder(spark, name).path, rows.schema.toDDL(), keys
    )
    table.initialize(rows)
    return table


def upsert_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed word totals into the stored totals, keeping unmatched stored rows."""
    stored = read_table(spark, data_dir, "stored_word_counts")
    table = _create_keyed_table(stored, "word_totals", ["tag"])
    table.upsert(tag_counts(spark, data_dir))
    return table.read()


UPSERT_WORD_TOTALS_SQL = f"""
    SELECT tag, coalesce(fresh.count, old.count) AS count
    FROM {sql.WORD_TOTALS} fresh FULL JOIN stored_word_counts old USING (tag)"""


def upsert_publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed publisher totals into the stored totals, with null-safe tag matching."""
    stored = read_table(spark, data_dir, "stored_publisher_tags")
    table = _create_keyed_table(stored, "publisher_totals", ["publisher", "tag"])
    table.upsert(publisher_tag_counts(spark, data_dir))
    return table.read()


_FRESH_AND_STORED_SQL = f"""(
    SELECT coalesce(f.publisher, s.publisher) AS publisher, coalesce(f.tag, s.tag) AS tag,
           f.count AS fresh, s.count AS old
    FROM {sql.pair_totals("publisher")} f FULL JOIN stored_publisher_tags s
    ON f.publisher = s.publisher AND f.tag IS NOT DISTINCT FROM s.tag)"""

UPSERT_PUBLISHER_TOTALS_SQL = f"""
    SELECT publisher, tag, coalesce(fresh, old) AS count FROM {_FRESH_AND_STORED_SQL}"""


def reconcile_publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, missing and stale keys in the stored totals per publisher."""
    stored = read_table(spark, data_dir, "stored_publisher_tags")
    return reconcile(
        stored, expand.pairs(read_games(spark, data_dir), "publisher"), "publisher"
    )


RECONCILE_PUBLISHER_TOTALS_SQL = f"""
    SELECT publisher,
           count(*) FILTER (fresh = old) AS equal_keys,
           count(*) FILTER (fresh <> old) AS wrong_keys,
           count(*) FILTER (old IS NULL) AS missing_keys,
           count(*) FILTER (fresh IS NULL) AS stale_keys,
           sum(abs(coalesce(fresh, 0) - coalesce(old, 0)))::BIGINT AS gap
    FROM {_FRESH_AND_STORED_SQL} GROUP BY publisher"""


def repair_developer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate developer totals into a keyed table and fix the misnamed ``publisher`` column."""
    keys = ["developer", "tag"]
    appended_totals = read_table(spark, data_dir, "stored_developer_tags")
    repaired = get_latest_totals(
        appended_totals.withColumnRenamed("publisher", "developer"), keys
    )
    return _create_keyed_table(repaired, "developer_totals", keys).read()


REPAIR_DEVELOPER_TABLE_SQL = """
    SELECT publisher AS developer, tag, arg_max(count, row_id)::BIGINT AS count, count(*) AS copies
    FROM stored_developer_tags GROUP BY ALL"""


def apply_game_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying the change feed's inserts, updates and deletes."""
    catalog = CatalogReplica(spark, new_scratch_folder(spark, "catalog").path)
    catalog.initialize(read_games(spark, data_dir))
    catalog.apply(read_table(spark, data_dir, "game_changes"))
    return catalog.games()


APPLY_GAME_CHANGES_SQL = f"SELECT * FROM {sql.CURRENT_GAMES}"


def game_tag_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validity intervals for each game's tags to support point-in-time totals."""
    return tag_intervals(
        read_games(spark, data_dir), read_table(spark, data_dir, "game_changes")
    )


GAME_TAG_INTERVALS_SQL = f"""
    WITH versions AS (
        SELECT *, row_number() OVER history AS version, lead(changed_at) OVER history AS ended_at
        FROM (SELECT DISTINCT game_id, changed_at, change_id, if(op = 'delete', NULL, tags) AS tags
              FROM game_changes
              UNION ALL SELECT game_id, NULL, NULL, tags FROM games)
        WINDOW history AS (PARTITION BY game_id ORDER BY changed_at NULLS FIRST, change_id)),
    held AS (
        SELECT *, version - row_number() OVER (PARTITION BY game_id, tag ORDER BY version) AS gaps
        FROM (SELECT *, unnest({sql.distinct_non_blank("tags")}) AS tag FROM versions))
    SELECT game_id, tag, row_number() OVER (PARTITION BY game_id, tag ORDER BY gaps)::INT AS run_no,
           first(changed_at ORDER BY version) AS added_at,
           last(ended_at ORDER BY version) AS removed_at
    FROM held GROUP BY game_id, tag, gaps"""


def daily_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily additions, removals and running game counts per tag from the change feed."""
    return daily_totals(game_tag_intervals(spark, data_dir))


DAILY_TAG_TOTALS_SQL = f"""
    WITH runs AS MATERIALIZED (
        SELECT tag, timezone('UTC', added_at)::DATE AS added,
               timezone('UTC', removed_at)::DATE AS removed
        FROM ({GAME_TAG_INTERVALS_SQL})),
    days AS (
        SELECT tag, added AS day FROM runs
        UNION SELECT tag, removed FROM runs WHERE removed IS NOT NULL)
    SELECT tag, day, count(*) FILTER (added IS NOT DISTINCT FROM day) AS gained,
           count(*) FILTER (removed = day) AS lost,
           count(*) FILTER ((added IS NULL OR added <= day) AND (removed <= day) IS NOT TRUE)
               AS games
    FROM days JOIN runs USING (tag) GROUP BY tag, day"""


def publisher_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count game transfers between each pair of publishers and how many remain in effect."""
    games, changes = (
        read_table(spark, data_dir, name) for name in ("games", "game_changes")
    )
    return studio_transfers(games, changes, "publisher")
