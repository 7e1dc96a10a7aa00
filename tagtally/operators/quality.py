"""Data quality audits that show where dirty data distorts the counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tagtally.functions.folding import folded, normalize_elements
from tagtally.functions.lists import (
    contains_empty_string,
    has_non_empty_value,
    coalesce_to_empty_array,
    distinct_non_empty,
)
from tagtally.functions.words import NULL_WORD, strip_markup
from tagtally.operators.skew import with_group_stats
from tagtally.sources.tables import LIST_COLUMNS
from tagtally.storage import checkpoint


def dropped_game_losses(games: DataFrame) -> DataFrame:
    """Count games and pairs lost to a blank developer, and pairs kept, per affected publisher."""
    publisher_rows = games.select(
        contains_empty_string("developer").alias("dropped"),
        size(coalesce_to_empty_array("tags")).alias("pairs"),
        col("publisher").alias("publishers"),
        posexplode("publisher").alias("position", "publisher"),
    ).filter(col("publisher") != "")

    is_dropped = col("dropped")
    pair_count = col("pairs")
    is_first_occurrence = (
        array_position("publishers", col("publisher")) == col("position") + 1
    )
    return (
        publisher_rows.groupBy("publisher")
        .agg(
            count_if(is_dropped & is_first_occurrence).alias("lost_games"),
            F.sum(when(is_dropped, pair_count).otherwise(0)).alias("lost_pairs"),
            F.sum(when(is_dropped, 0).otherwise(pair_count)).alias("kept_pairs"),
        )
        .filter(col("lost_games") > 0)
    )


def word_sources(games: DataFrame) -> DataFrame:
    """Count each ``word`` by ``source_tag`` and flag whether cleaning ``altered`` the tag.

    Raw tags are aggregated first, so each distinct tag is cleaned and tokenized only once.
    """
    tag_counts = (
        games.select(explode("tags").alias("source_tag")).groupBy("source_tag").count()
    )
    text = coalesce("source_tag", lit(NULL_WORD))
    return (
        tag_counts.withColumn("cleaned", strip_markup(text))
        .withColumn("altered", col("cleaned") != text)
        .withColumn("word", explode(array_remove(split("cleaned", " "), "")))
        .groupBy("word", "source_tag")
        .agg(F.sum("count").alias("count"), bool_or("altered").alias("altered"))
    )


def find_spelling_variants(games: DataFrame) -> DataFrame:
    """Find spellings in a ``field`` that normalize to the same value, and the ``preferred`` one."""
    arrays_by_field = create_map(
        *[column for name in LIST_COLUMNS for column in (lit(name), col(name))]
    )
    spellings = checkpoint(
        games.select(explode(arrays_by_field).alias("field", "values"))
        .select("field", explode("values").alias("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("occurrences"))
        .withColumn("folded", folded("spelling"))
    ).filter(col("folded") != "")

    grouped = with_group_stats(
        spellings,
        ["field", "folded"],
        ["spelling"],
        spellings=count("*"),
        preferred=F.min(struct(-col("occurrences"), "spelling"))["spelling"],
    )
    return grouped.filter(col("spellings") > 1).select(
        "field", "spelling", "occurrences", "preferred"
    )


def normalize_array_columns(games: DataFrame, *array_cols: str) -> DataFrame:
    """Normalize every element of the given array columns."""
    return games.withColumns({name: normalize_elements(name) for name in array_cols})


def find_relisted_games(games: DataFrame) -> DataFrame:
    """Find duplicate games by title and developers, mapping each to the earliest (``original_id``)."""
    listings = games.filter(
        (col("title") != "") & has_non_empty_value("developer")
    ).select(
        "game_id",
        "batch_id",
        "title",
        sort_array(distinct_non_empty("developer")).alias("developers"),
    )
    dedup_keys = ["title", "developers"]
    earliest_id = F.min(struct("batch_id", "game_id"))["game_id"]
    return (
        with_group_stats(
            listings,
            dedup_keys,
            ["game_id"],
            copies=count("*"),
            original_id=earliest_id,
        )
        .filter((col("copies") > 1) & (col("game_id") != col("original_id")))
        .select("game_id", "original_id")
    )
