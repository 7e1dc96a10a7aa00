"""Approximate nearest neighbour search for games and studios.

Items are sorted by MinHash signatures of their tags. The more similar two items are, the more
likely their hashes match, so similar items sort close together. Each item is then compared with
the others in its block of the sorted list, and this is repeated for several orderings. Work per
item is constant. Blocks are split by row count, so a hot tag or a large group of identical items
is spread across tasks instead of causing skew. Every item is covered and results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtally.functions.hashing import hash_to_uniform
from tagtally.functions.lists import has_non_empty_value, distinct_non_empty
from tagtally.operators import kernels
from tagtally.operators.counts import games_per_pair
from tagtally.operators.ranking import with_row_number, top_n_per_group
from tagtally.operators.skew import HotKeys, broadcast_if_small
from tagtally.storage import Workspace, materialize

# More orderings and larger blocks improve recall, at a proportional cost.
ORDERS = 4
BLOCK_ITEMS = 256

# Number of sampled tags in a studio's signature, which is its sort key in an ordering.
PLACING_TAGS = 4

# Dimensions of the feature-hashed tag vector used to compare studios within a block.
PROJECTION_WIDTH = 4096

# Studios with at most this many tags store them inline and are scored within their blocks.
LISTED_TAGS = 2048

# Target number of studio-tag pairs per projection task.
TASK_PAIRS = 200_000


def _generate_candidates(
    items: DataFrame,
    count: int,
    sort_col: str,
    n: int,
    block_items: int,
    item_features: DataFrame | None = None,
) -> DataFrame:
    """Pair each of ``count`` items with its top in-block neighbours (``other``) in every ``order``.

    ``item_features`` is joined after the sort, which does not need those columns.
    """
    item_type = items.schema["item"].dataType.simpleString()
    # Merge any remainder into the last block.
    block_id = expr(
        f"least((number - 1) div {block_items}, {max(count // block_items - 1, 0)})"
    )
    numbered = with_row_number(items, ["order"], [sort_col, "item"], "number")
    if item_features is not None:
        numbered = numbered.drop(sort_col).join(item_features, "item")
    return (
        numbered.groupBy("order", block_id)
        .applyInArrow(
            lambda block: kernels.find_nearest_in_block(block, n),
            f"item {item_type}, other {item_type}, similarity double",
        )
        .repartition("item")
        .groupBy("item", "other")
        .agg(F.max("similarity").alias("similarity"))
    )


def find_nearest_games(
    games: DataFrame,
    n: int = 5,
    num_orderings: int = ORDERS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find up to ``n`` approximate nearest neighbours per game by Jaccard similarity of tags."""
    hashes = transform("tags", lambda tag: xxhash64("order", tag))
    tagged_games = games.filter(has_non_empty_value("tags"))
    items = (
        tagged_games.select(
            col("game_id").alias("item"), distinct_non_empty("tags").alias("tags")
        )
        .withColumn("order", explode(sequence(lit(1), lit(num_orderings))))
        .select("order", "item", sort_array(hashes).alias("features"))
    )
    candidates = _generate_candidates(
        items, tagged_games.count(), "features", n, block_items
    )
    return top_n_per_group(
        candidates, ["item"], [desc("similarity"), "other"], n
    ).select(
        col("item").alias("game_id"),
        "rank",
        col("other").alias("similar_id"),
        "similarity",
    )


def find_nearest_studios(
    games: DataFrame,
    role: str,
    n: int = 5,
    num_orderings: int = ORDERS,
    block_items: int = BLOCK_ITEMS,
    width: int = PROJECTION_WIDTH,
) -> DataFrame:
    """Find up to ``n`` approximate nearest competitors by cosine similarity of per-tag game counts.

    A large studio's tags would not fit in one row, so the search uses signed feature hashing into
    ``width`` dimensions, which preserves dot products in expectation. Candidates are then rescored
    on the original tags, so every similarity is exact. Rescoring happens within the block, or
    through a join if either studio has too many tags to store inline.
    """
    with Workspace() as workspace:
        counts = workspace.save(
            games_per_pair(games, role).toDF("name", "tag", "games")
        )
        studios = workspace.save(_project_studios(counts, num_orderings, width))
        items = studios.select("item", posexplode("places").alias("order", "place"))
        candidates = workspace.save(
            _generate_candidates(
                items, studios.count(), "place", n, block_items, studios.drop("places")
            )
        ).withColumnRenamed("similarity", "product")
        unscored = candidates.filter(isnull("product")).drop("product")
        join_scores = _score_candidates_by_join(unscored, counts, workspace)
        products = candidates.filter("product > 0").union(join_scores)
        cosine = col("product") / (col("item.length") * col("other.length"))
        similarities = products.select(
            col("item.name").alias(role),
            col("other.name").alias("competitor"),
            least(cosine, lit(1.0)).alias("similarity"),
        )
        top_competitors = top_n_per_group(
            similarities, [role], [desc("similarity"), "competitor"], n
        )
        return materialize(
            top_competitors.select(role, "rank", "competitor", "similarity")
        )


def _project_studios(counts: DataFrame, num_orderings: int, width: int) -> DataFrame:
    """Compute each studio's signature per ordering (``places``) and its projected unit vector.

    ``tags`` and their ``games`` counts are included in full, or left empty above ``LISTED_TAGS``.
    """

    def sample_feature(seed: int) -> Column:
        # The minimum exponential key selects a tag with probability proportional to its count squared.
        sampling_key = -log(hash_to_uniform("feature", lit(seed))) / col("square")
        return min_by("feature", sampling_key)

    signatures = [
        array(
            *[sample_feature(ordering * PLACING_TAGS + i) for i in range(PLACING_TAGS)]
        )
        for ordering in range(num_orderings)
    ]
    # Repartition once so all the aggregations and joins below share a single shuffle.
    counts = counts.repartition(counts.count() // TASK_PAIRS + 2, "name")
    hashed_counts = counts.select(
        "name",
        "games",
        xxhash64("tag").alias("feature"),
        F.pow("games", 2).alias("square"),
    )
    summaries = hashed_counts.groupBy("name").agg(
        F.count("*").alias("tags"),
        sqrt(F.sum("square")).alias("length"),
        array(*signatures).alias("places"),
    )
    inline_tags = (
        counts.join(summaries.filter(col("tags") <= LISTED_TAGS), "name", "semi")
        .groupBy("name")
        .agg(collect_list(struct("tag", "games")).alias("listed"))
    )
    signed_count = when(col("feature") < 0, -col("games")).otherwise(col("games"))
    return (
        hashed_counts.groupBy("name", pmod("feature", lit(width)).alias("dimension"))
        .agg(F.sum(signed_count).alias("sum"))
        .groupBy("name")
        .agg(sort_array(collect_list(struct("dimension", "sum"))).alias("entries"))
        .join(summaries, "name")
        .join(inline_tags, "name", "left")
        .select(
            struct("tags", "name", "length").alias("item"),
            col("entries.dimension").cast("array<int>").alias("features"),
            transform("entries.sum", lambda games: games / col("length")).alias(
                "weights"
            ),
            coalesce("listed.tag", array()).alias("tags"),
            coalesce("listed.games", array()).alias("games"),
            "places",
        )
    )


def _score_candidates_by_join(
    candidates: DataFrame, counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute each candidate pair's dot product by joining its smaller tag set to the larger."""
    product = col("narrow_games").cast("double") * col("wide_games")
    join_keys = {
        "narrow": least("item", "other")["name"],
        "wide": greatest("item", "other")["name"],
    }
    names = candidates.select(explode(array("item.name", "other.name")).alias("name"))
    counts = workspace.save(
        counts.join(broadcast_if_small(names.distinct()), "name", "semi")
    )
    narrow_counts = counts.toDF("narrow", "tag", "narrow_games")
    return (
        HotKeys.of(narrow_counts, "narrow")
        .join(narrow_counts, candidates.withColumns(join_keys), "tag")
        .join(counts.toDF("wide", "tag", "wide_games"), ["wide", "tag"])
        .groupBy("item", "other")
        .agg(F.sum(product).alias("product"))
    )
