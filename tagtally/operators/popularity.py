"""Tag popularity rankings and trending words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit

from tagtally.operators.counts import games_per_tag
from tagtally.operators.ranking import rank_by_count, top_n_per_group
from tagtally.operators.skew import broadcast_if_small
from tagtally.storage import checkpoint


def rank_tags(games: DataFrame) -> DataFrame:
    """Return each untokenized tag's ``games`` count, ``share`` of tagged games and ``rank``."""
    tag_counts, tagged_game_count = games_per_tag(games)
    share = col("games") / lit(tagged_game_count)
    return rank_by_count(tag_counts, "games").select(
        "tag", "games", share.alias("share"), "rank"
    )


def _exact_product(left: str, right: str) -> Column:
    """Multiply two count columns exactly, using decimals to avoid bigint overflow."""
    return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")


def find_trending_words(period_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each period's top ``n`` words by ``gain`` in share over the previous period.

    ``period_counts`` has the columns ``batch_id``, ``tag`` and ``count``.
    """
    counts = checkpoint(period_counts)
    period_window = Window.orderBy("batch_id")
    period_totals = (
        counts.groupBy("batch_id")
        .agg(F.sum("count").alias("words"))
        .withColumn("previous_batch", lag("batch_id").over(period_window))
        .withColumn("previous_words", lag("words").over(period_window))
        .filter(col("previous_batch").isNotNull())
    )
    previous_counts = counts.withColumnsRenamed(
        {"batch_id": "previous_batch", "count": "previous_count"}
    )

    # Rank by the gain's integer numerator so that equal gains tie exactly.
    gain_numerator = _exact_product("count", "previous_words") - _exact_product(
        "previous_count", "words"
    )
    gain = col("lead").cast("double") / _exact_product("words", "previous_words").cast(
        "double"
    )
    trending = (
        counts.join(broadcast_if_small(period_totals), "batch_id")
        .join(previous_counts, ["previous_batch", "tag"], "left")
        .fillna({"previous_count": 0})
        .withColumn("lead", gain_numerator)
        .filter(col("lead") > 0)
    )
    return top_n_per_group(trending, ["batch_id"], [desc("lead"), "tag"], n).select(
        "batch_id", "rank", "tag", "count", "previous_count", gain.alias("gain")
    )
