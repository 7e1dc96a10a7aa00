"""Exact top-N tags by weighted sum over long lists, with early termination.

Each item has several sources, each a list of tags with values. A tag's score is the sum of its
values multiplied by the item's source weights. The leading tags (those with the highest total
value across all lists) are scored first, for blocks of items at a time. An item is resolved if no
other tag can reach its nth-highest score.

For unresolved items, the remaining tags are searched with the threshold algorithm: lists are
scanned in descending order until the item's nth-highest partial sum reaches the upper bound for
an unseen tag. The scan continues only for items that are still unresolved.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tagtally.operators import kernels
from tagtally.operators.blocks import RowBlocks
from tagtally.operators.ranking import with_row_number, top_n_per_group
from tagtally.operators.skew import HotKeys, broadcast_if_small
from tagtally.storage import Workspace, materialize

# Number of leading tags and of weights per block. Both affect performance only, not the result.
LEADING_TAGS = 1024
BLOCK_WEIGHTS = 1 << 19

# Page size in tags, and the factor by which the scan depth grows on each iteration.
PAGE_TAGS = 32
DEEPENING = 8

# Scores that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 9


def top_n_weighted_sums(
    weights: DataFrame, tag_values: DataFrame, n: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return up to ``n`` highest-scoring tags per ``item``, with their ``rank``.

    ``weights`` has a positive ``weight`` per ``item`` and ``source``, and ``tag_values`` a positive
    ``value`` per ``source`` and ``tag``. The (``item``, ``tag``) pairs in ``excluded`` are never
    returned. Sources shared by most items are salted to avoid skew.
    """
    with Workspace() as workspace:
        weights, tag_values = workspace.save(weights), workspace.save(tag_values)
        leading_tags = broadcast(workspace.save(_select_leading_tags(tag_values)))
        sums = workspace.save(
            _score_leading_tags(
                weights, tag_values, leading_tags, n, excluded, workspace
            )
        )
        scores = (
            sums.select(
                "item", inline(arrays_zip("columns", "scores")).alias("column", "sum")
            )
            .filter("sum > 0")
            .join(leading_tags, "column")
            .select("item", "tag", F.round("sum", _DECIMALS).alias("score"))
        )

        # Set the cutoff just below the nth score, since a tied tag can still win the tie-break.
        cutoff = greatest(element_at("scores", n) - 10.0**-_DECIMALS, lit(0.0))
        cutoffs = sums.filter(cutoff < col("unread")).select(
            "item", cutoff.alias("floor")
        )
        if not cutoffs.isEmpty():
            cutoffs = broadcast_if_small(cutoffs)
            weights = workspace.save(weights.join(cutoffs, "item", "semi"))
            tail_values = tag_values.join(leading_tags, "tag", "anti").join(
                weights, "source", "semi"
            )
            if excluded is not None:
                excluded = workspace.save(
                    excluded.join(leading_tags, "tag", "anti").join(
                        cutoffs, "item", "semi"
                    )
                )
            scores = scores.union(
                _threshold_scores(
                    weights,
                    workspace.save(tail_values),
                    cutoffs,
                    n,
                    excluded,
                    workspace,
                )
            )
        top_tags = top_n_per_group(scores, ["item"], [desc("score"), "tag"], n)
        return materialize(top_tags.select("item", "rank", "tag"))


def _select_leading_tags(tag_values: DataFrame) -> DataFrame:
    """Select the top tags by total value and assign ``column`` indices in ascending tag order."""
    totals = tag_values.groupBy("tag").agg(F.sum("value").cast("float").alias("total"))
    return (
        totals.orderBy(desc("total"), "tag")
        .limit(LEADING_TAGS)
        .agg(sort_array(collect_list("tag")).alias("tags"))
        .select(posexplode("tags").alias("column", "tag"))
    )


def _score_leading_tags(
    weights: DataFrame,
    tag_values: DataFrame,
    leading_tags: DataFrame,
    n: int,
    excluded: DataFrame | None,
    workspace: Workspace,
) -> DataFrame:
    """Return each item's top ``n`` leading tags and an upper bound (``unread``) for unscored tags."""
    is_leading = isnotnull("column")
    value = col("value").cast("double")
    source_vectors = (
        tag_values.join(leading_tags, "tag", "left")
        .groupBy("source")
        .agg(
            collect_list(when(is_leading, struct("column", value.alias("value")))),
            F.max(when(is_leading, 0.0).otherwise(value)),
        )
        .toDF("source", "head", "rest")
        .selectExpr("source", "head.column AS columns", "head.value AS values", "rest")
    )
    rows = weights.select(
        "item", "source", "weight", lit(None).cast("int").alias("barred")
    )
    if excluded is not None:
        excluded_indices = excluded.join(leading_tags, "tag").select(
            "item", col("column").alias("barred")
        )
        rows = rows.unionByName(excluded_indices, allowMissingColumns=True)

    item_type = weights.schema["item"].dataType.simpleString()
    schema = (
        f"item {item_type}, columns array<int>, scores array<double>, unread double"
    )
    blocks = RowBlocks(
        rows, "item", col("source"), BLOCK_WEIGHTS, workspace, reused=False
    )
    return blocks.apply(
        kernels.best_sums, source_vectors, schema, LEADING_TAGS, n, _DECIMALS
    )


def _threshold_scores(
    weights: DataFrame,
    tag_values: DataFrame,
    cutoffs: DataFrame,
    n: int,
    excluded: DataFrame | None,
    workspace: Workspace,
) -> DataFrame:
    """Find and score the tags that could exceed their item's cutoff and rank in its top ``n``."""
    ranked = workspace.save(
        with_row_number(tag_values, ["source"], [desc("value"), "tag"], "place")
    )
    reader = _RankedListReader(weights, ranked, workspace)

    pending_weights = weights
    num_pages = 1
    candidates = []
    while True:
        sums, upper_bounds = reader.read(pending_weights, num_pages)
        if excluded is not None:
            sums = sums.join(excluded, ["item", "tag"], "anti")
        sums = workspace.save(sums)
        nth_best = top_n_per_group(sums, ["item"], [desc("least")], n).filter(
            col("rank") == n
        )
        item_bounds = workspace.save(
            upper_bounds.join(cutoffs, "item")
            .join(nth_best, "item", "left")
            .select("item", "unread", greatest("least", "floor").alias("bar"))
        )
        can_reach_threshold = (
            F.round(col("unread") + col("lead") - col("bar"), _DECIMALS) >= 0
        )
        resolved = reader.hot_items.join(
            sums, item_bounds.filter("bar >= unread"), "tag"
        )
        candidates.append(resolved.filter(can_reach_threshold).select("item", "tag"))

        unresolved = item_bounds.filter("bar < unread")
        if unresolved.isEmpty():
            break
        pending_weights = workspace.save(
            reader.hot_items.join(weights, unresolved, "source", how="semi")
        )
        num_pages *= DEEPENING

    return _exact_scores(
        workspace.save(reduce(DataFrame.union, candidates)), weights, ranked
    )


class _RankedListReader:
    """Reads the first pages of the ``ranked`` lists to compute score bounds for each item."""

    def __init__(self, weights: DataFrame, ranked: DataFrame, workspace: Workspace):
        self.hot_items = HotKeys.of(weights, "item")
        self._hot_sources = HotKeys.of(weights, "source")
        self._pages = workspace.save(
            ranked.groupBy(
                "source", expr(f"(place - 1) div {PAGE_TAGS}").alias("page")
            ).agg(
                collect_list(struct("tag", "value")).alias("entries"),
                F.max("value").alias("top"),
            )
        )

    def read(self, weights: DataFrame, num_pages: int) -> tuple[DataFrame, DataFrame]:
        """Return partial sums and upper bounds from the first ``num_pages`` pages of each list.

        Per item and seen tag: a lower bound (``least``) and a margin over unseen tags (``lead``).
        Per item: the maximum score a tag can gain from the remaining pages (``unread``).
        """
        tail_bounds = self._pages.filter(col("page") == num_pages).selectExpr(
            "source", "top AS rest"
        )
        top_pages = self._pages.filter(col("page") < num_pages).join(
            tail_bounds, "source", "left"
        )
        weight = col("weight")
        tail_bound = coalesce("rest", lit(0.0))
        # Repartition by item before exploding the pages so that they are aggregated locally.
        sums = (
            self.hot_items.scatter(
                self._hot_sources.join(weights, top_pages, "item"), "source"
            )
            .repartition("item", "salt")
            .select("item", "weight", "rest", inline("entries"))
            .groupBy("item", "tag")
            .agg(
                F.sum(weight * col("value")).alias("least"),
                F.sum(weight * (col("value") - tail_bound)).alias("lead"),
            )
        )
        source_bounds = self._hot_sources.join(weights, tail_bounds, "item", how="left")
        return sums, source_bounds.groupBy("item").agg(
            F.sum(weight * tail_bound).alias("unread")
        )


def _exact_scores(
    candidates: DataFrame, weights: DataFrame, tag_values: DataFrame
) -> DataFrame:
    """Compute the exact ``score`` of each (``item``, ``tag``) pair in ``candidates``.

    Scoring needs the sources common to the item and the tag, so the side with fewer joins first.
    """
    item_counts = weights.groupBy("item").agg(count("*").alias("of_item"))
    tag_counts = tag_values.groupBy("tag").agg(count("*").alias("of_tag"))
    candidates_with_counts = candidates.join(item_counts, "item").join(
        tag_counts, "tag"
    )
    joined_by_item = (
        HotKeys(item_counts, "item", "of_item")
        .join(weights, candidates_with_counts.filter("of_item <= of_tag"), "source")
        .join(tag_values, ["source", "tag"])
    )
    joined_by_tag = (
        HotKeys(tag_counts, "tag", "of_tag")
        .join(tag_values, candidates_with_counts.filter("of_item > of_tag"), "source")
        .join(weights, ["item", "source"])
    )
    return (
        joined_by_item.unionByName(joined_by_tag)
        .groupBy("item", "tag")
        .agg(F.round(F.sum(col("weight") * col("value")), _DECIMALS).alias("score"))
    )
