"""Reports on studios and their tags.

``totals`` is a table of pair counts, with the columns ``role``, ``tag`` and ``count``: the result
of ``counts.pair_counts`` or the totals table of a streaming job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from tagtally.functions.lists import distinct_non_empty, add_subtotal_marker
from tagtally.operators.ranking import top_n_per_group
from tagtally.operators.skew import HotKeys, aggregate_with_skew_handling
from tagtally.storage import Workspace, materialize


def _pairs_per_studio(totals: DataFrame, role: str) -> DataFrame:
    return totals.groupBy(role).agg(F.sum("count").alias("studio_pairs"))


def top_tags(totals: DataFrame, role: str, n: int = 10) -> DataFrame:
    """Return each studio's ``n`` most frequent tags and their ``share`` of its total pair count."""
    share = col("count") / col("studio_pairs")
    return (
        top_n_per_group(totals, [role], [desc("count"), "tag"], n)
        .join(_pairs_per_studio(totals, role), role)
        .select(role, "rank", "tag", "count", share.alias("share"))
    )


def top_studios(totals: DataFrame, role: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` studios by count for each tag."""
    ranked = top_n_per_group(totals, ["tag"], [desc("count"), role], n)
    return ranked.select("tag", "rank", role, "count")


def signature_tags(
    totals: DataFrame, role: str, n: int = 3, min_count: int = 3
) -> DataFrame:
    """Return each studio's top ``n`` tags by ``lift`` (share within the studio / overall share).

    Tags that occur fewer than ``min_count`` times for a studio are excluded as likely noise.
    """
    with Workspace() as workspace:
        # Wrap the tag in a struct to make the join key null-safe.
        totals = workspace.save(totals).withColumn("key", struct("tag"))
        tag_stats = workspace.save(
            totals.groupBy("tag").agg(
                F.sum("count").alias("tag_pairs"),
                count_if(col("count") >= min_count).alias("candidates"),
            )
        ).select(struct("tag").alias("key"), "tag_pairs", "candidates")
        candidates = HotKeys(tag_stats, "key", "candidates").join(
            totals.filter(col("count") >= min_count),
            tag_stats.filter("candidates > 0"),
            role,
        )
        # Within a studio, this ratio is proportional to lift. A single division keeps ties exact.
        share_of_tag = col("count") / col("tag_pairs")
        total_pairs = tag_stats.agg(F.sum("tag_pairs").cast("double")).scalar()
        marginal_product = col("studio_pairs").cast("double") * col("tag_pairs")
        lift = col("count") * total_pairs / marginal_product
        return materialize(
            top_n_per_group(candidates, [role], [share_of_tag.desc(), "tag"], n)
            .join(_pairs_per_studio(totals, role), role)
            .select(role, "rank", "tag", "count", lift.alias("lift"))
        )


def tag_breadth(totals: DataFrame, role: str) -> DataFrame:
    """Compute tag diversity metrics for each studio.

    ``effective_tags`` is the number of equally used tags that would have the same entropy.
    """
    total_pairs = F.sum("count")
    distinct_tags = count("*")
    entropy = log(total_pairs) - F.sum(col("count") * log("count")) / total_pairs
    return totals.groupBy(role).agg(
        total_pairs.alias("pairs"),
        distinct_tags.alias("distinct_tags"),
        least(greatest(exp(entropy), lit(1.0)), distinct_tags).alias("effective_tags"),
    )


def tag_concentration(totals: DataFrame, role: str) -> DataFrame:
    """Return each tag's top studio and ``concentration`` (HHI: sum of squared studio shares)."""
    total_pairs = F.sum("count")
    return totals.groupBy("tag").agg(
        count("*").alias(f"{role}s"),
        F.min(struct(-col("count"), role))[role].alias("leader"),
        (F.max("count") / total_pairs).alias("leader_share"),
        (F.sum(F.pow("count", 2)) / F.pow(total_pairs, 2)).alias("concentration"),
    )


def partnerships(games: DataFrame) -> DataFrame:
    """Return the number of shared ``games`` and their ``top_tag`` per developer-publisher pair."""
    links = games.withColumn("developer", explode(distinct_non_empty("developer")))
    links = links.withColumn("publisher", explode(distinct_non_empty("publisher")))
    return aggregate_with_skew_handling(
        links, ["developer", "publisher"], _aggregate_games_and_top_tag
    )


def _aggregate_games_and_top_tag(links: DataFrame) -> DataFrame:
    tag_counts = (
        links.withColumn(
            "tag", explode(add_subtotal_marker(distinct_non_empty("tags")))
        )
        .groupBy("developer", "publisher", "tag")
        .count()
    )
    tag_sort_key = when(col("tag").isNotNull(), struct(-col("count"), "tag"))
    return tag_counts.groupBy("developer", "publisher").agg(
        F.max(when(col("tag").isNull(), col("count"))).alias("games"),
        F.min(tag_sort_key)["tag"].alias("top_tag"),
    )
