"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from tagtally.functions.lists import distinct_non_empty, add_subtotal_marker
from tagtally.operators import expand

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use far less memory.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

PERCENTILES = (50, 90, 99)


def _distinct_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, HLL_LOG_REGISTERS)


def tag_reach(games: DataFrame) -> DataFrame:
    """Count ``games`` per tag exactly, and estimate distinct ``developers`` and ``publishers``."""
    # Zip the studio arrays to avoid a cross product. The marker gives every game a row at position 0.
    studios = arrays_zip(
        add_subtotal_marker(distinct_non_empty("developer")).alias("developer"),
        distinct_non_empty("publisher").alias("publisher"),
    )
    is_first = col("position") == 0
    exploded = (
        games.select("tags", posexplode(studios).alias("position", "of"))
        .select("tags", "position", "of.developer", "of.publisher")
        .filter(is_first | coalesce("developer", "publisher").isNotNull())
        .withColumn("tag", explode(distinct_non_empty("tags")))
    )
    return exploded.groupBy("tag").agg(
        count_if(is_first).alias("games"),
        hll_sketch_estimate(_distinct_sketch("developer")).alias("developers"),
        hll_sketch_estimate(_distinct_sketch("publisher")).alias("publishers"),
    )


def key_growth(games: DataFrame, role: str) -> DataFrame:
    """Count ``pairs`` per period exactly, and estimate per-period and cumulative distinct keys."""
    key_hash = when(col(role).isNotNull(), xxhash64(role, "tag", isnull("tag")))
    per_period = (
        expand.explode_pairs_with_placeholder(games, role, ["batch_id"])
        .groupBy("batch_id")
        .agg(count(role).alias("pairs"), _distinct_sketch(key_hash).alias("sketch"))
    )
    cumulative_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_period.select(
        "batch_id",
        "pairs",
        hll_sketch_estimate("sketch").alias("batch_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_keys"
        ),
    )


def count_quantiles(pair_totals: DataFrame, role: str) -> DataFrame:
    """Return each tag's exact studio count and approximate percentiles of its per-studio counts."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx("count", fractions, QUANTILE_ACCURACY)
    return pair_totals.groupBy("tag").agg(
        count("*").alias(f"{role}s"),
        *[
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(PERCENTILES)
        ],
    )
