"""Transforms for a change data capture (CDC) feed with late and duplicate events.

A game's changes are ordered by ``changed_at``, then ``change_id``, regardless of arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
    when,
)

from tagtally.functions.lists import coalesce_to_empty_array, distinct_non_empty
from tagtally.operators.expand import distinct_tags
from tagtally.operators.ranking import with_row_number
from tagtally.operators.skew import HotKeys
from tagtally.sources.tables import LIST_COLUMNS

CHANGE_ORDER = ("changed_at", "change_id")
DELETE = "delete"
SECONDS_PER_DAY = 86_400


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each game. List columns are null for ``deleted`` games."""
    order_cols = ", ".join(CHANGE_ORDER)
    latest = expr(
        f"max_by(struct(op, {order_cols}, {', '.join(LIST_COLUMNS)}), struct({order_cols})) AS latest"
    )
    list_exprs = [
        f"if(op = '{DELETE}', null, {name}) AS {name}" for name in LIST_COLUMNS
    ]
    return (
        changes.groupBy("game_id")
        .agg(latest)
        .select("game_id", "latest.*")
        .selectExpr(
            "game_id", *list_exprs, *CHANGE_ORDER, f"op = '{DELETE}' AS deleted"
        )
    )


def tag_intervals(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one validity interval per game, tag and run of consecutive versions with the tag.

    ``added_at`` is null if the game had the tag before any change, and ``removed_at`` is null if
    it still has it. No step puts a game's whole history into one task, and unchanged games are
    never sorted.
    """
    unchanged = games.join(changes.select("game_id").distinct(), "game_id", "anti")
    unchanged_intervals = distinct_tags(unchanged, ["game_id"]).withColumn(
        "run_no", lit(1)
    )
    transitions = _diff_versions(games, changes, "tags").select(
        "game_id",
        "version",
        "changed_at",
        explode(concat("gained", "lost")).alias("tag"),
    )
    return _transitions_to_intervals(transitions).unionByName(
        unchanged_intervals, allowMissingColumns=True
    )


def studio_transfers(games: DataFrame, changes: DataFrame, role: str) -> DataFrame:
    """Count game transfers between each pair of studios, and how many of the games stayed.

    A change counts as a transfer from each studio it removes to each studio it adds. A game counts
    towards ``lasting_games`` if its latest version has the new studio but not the old one.
    """
    from_col, to_col = f"from_{role}", f"to_{role}"
    game_transfers = (
        _diff_versions(games, changes, role)
        .withColumn(from_col, explode("lost"))
        .withColumn(to_col, explode("gained"))
        .groupBy("game_id", from_col, to_col)
        .count()
    )
    latest_studios = get_latest_changes(changes).select(
        "game_id", distinct_non_empty(role).alias("last")
    )
    is_lasting = array_contains("last", col(to_col)) & ~array_contains(
        "last", col(from_col)
    )
    hot_keys = HotKeys.of(changes, "game_id")
    return (
        hot_keys.join(game_transfers, latest_studios, from_col, to_col)
        .groupBy(from_col, to_col)
        .agg(
            F.sum("count").alias("transfers"),
            count("*").alias("games"),
            count_if(is_lasting).alias("lasting_games"),
        )
    )


def daily_totals(intervals: DataFrame) -> DataFrame:
    """Count ``gained``, ``lost`` and end-of-day ``games`` per tag and UTC ``day`` with changes.

    The row with a null day holds the tag's baseline before any change. ``intervals`` is the output
    of ``tag_intervals``; it is aggregated to one row per tag and day before the running sum.
    """
    events = intervals.selectExpr(
        "tag", "stack(2, true, added_at, false, removed_at) AS (gain, at)"
    )
    day = date_from_unix_date(floor(unix_seconds("at") / SECONDS_PER_DAY).cast("int"))
    window = Window.partitionBy("tag").orderBy("day")
    return (
        events.filter("gain OR at IS NOT NULL")
        .groupBy("tag", day.alias("day"))
        .agg(count_if("gain").alias("gained"), count_if(~col("gain")).alias("lost"))
        .withColumn("games", F.sum(col("gained") - col("lost")).over(window))
    )


def _diff_versions(games: DataFrame, changes: DataFrame, array_col: str) -> DataFrame:
    """Return the ``array_col`` values ``gained`` and ``lost`` in each version of a changed game."""
    new_values = distinct_non_empty(when(col("op") != DELETE, col(array_col)))
    deduplicated = changes.select(
        "game_id", *CHANGE_ORDER, new_values.alias("held")
    ).distinct()
    initial_versions = games.select(
        "game_id", distinct_non_empty(array_col).alias("held")
    ).join(changes.select("game_id").distinct(), "game_id", "semi")
    versions = deduplicated.unionByName(initial_versions, allowMissingColumns=True)

    numbered = with_row_number(versions, ["game_id"], CHANGE_ORDER, "version")
    previous = numbered.selectExpr(
        "game_id", "version + 1 AS version", "held AS before"
    )
    prev_values = coalesce_to_empty_array("before")
    return numbered.join(previous, ["game_id", "version"], "left").withColumns(
        {
            "gained": array_except("held", prev_values),
            "lost": array_except(prev_values, "held"),
        }
    )


def _transitions_to_intervals(transitions: DataFrame) -> DataFrame:
    """Pair alternating adds and removes: an odd transition opens an interval, the next closes it."""
    is_start = col("flip") % 2 == 1
    run_no = expr("(flip + 1) div 2").cast("int")
    return (
        with_row_number(transitions, ["game_id", "tag"], ["version"], "flip")
        .groupBy("game_id", "tag", run_no.alias("run_no"))
        .agg(
            F.max(when(is_start, col("changed_at"))).alias("added_at"),
            F.max(when(~is_start, col("changed_at"))).alias("removed_at"),
        )
    )
