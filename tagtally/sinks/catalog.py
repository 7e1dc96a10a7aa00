"""A persisted catalog replica maintained from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtally.operators.changes import get_latest_changes
from tagtally.sinks.keyed_table import KeyedTable
from tagtally.sources.tables import LIST_COLUMNS, LISTS_SCHEMA

SCHEMA = f"game_id bigint, {LISTS_SCHEMA}, changed_at timestamp, change_id bigint, deleted boolean"


class CatalogReplica:
    """The current version of each game, with the ID and timestamp of its latest change.

    Deleted games are kept as tombstones so that an older, late-arriving change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, SCHEMA, ["game_id"])

    def initialize(self, games_df: DataFrame) -> None:
        """Load ``games_df`` as the initial snapshot, unless the replica was already written."""
        defaults = {
            "changed_at": lit(None),
            "change_id": lit(None),
            "deleted": lit(False),
        }
        self.table.initialize(games_df.withColumns(defaults))

    def games(self) -> DataFrame:
        """Return non-deleted games. ``change_id`` is null for games that have never changed."""
        return (
            self.table.read()
            .filter(~col("deleted"))
            .select("game_id", *LIST_COLUMNS, "change_id")
        )

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, ignoring duplicate and stale changes."""
        self.table.upsert(self.updates(changes_df))

    def updates(self, changes_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows to upsert for ``changes_df``, each with its prior version in ``old``."""
        existing_df = self.table.lookup(changes_df.select("game_id").distinct(), before)
        # Null fields sort first, so any change to a new or never-changed game passes the filter.
        return (
            get_latest_changes(changes_df)
            .join(
                existing_df.selectExpr("game_id", "struct(*) AS old"), "game_id", "left"
            )
            .filter("(changed_at, change_id) > (old.changed_at, old.change_id)")
        )
