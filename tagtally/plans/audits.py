"""Data quality queries that measure how dirty, late and duplicate data affects the counts."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import feeds, quality
from tagtally.operators.counts import games_per_pair
from tagtally.plans import sql_parts as sql
from tagtally.sources.tables import read_game_docs, read_games, read_table


def blank_developer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games and pairs dropped per publisher because of a blank developer."""
    return quality.dropped_game_losses(read_games(spark, data_dir))


BLANK_DEVELOPER_LOSSES_SQL = """
    SELECT name AS publisher, count(DISTINCT game_id) FILTER (dropped) AS lost_games,
           sum(if(dropped, pairs, 0))::BIGINT AS lost_pairs,
           sum(if(dropped, 0, pairs))::BIGINT AS kept_pairs
    FROM (SELECT game_id, unnest(publisher) AS name, coalesce(len(tags), 0) AS pairs,
                 coalesce(list_contains(developer, ''), false) AS dropped
          FROM games)
    WHERE name <> '' GROUP BY name HAVING bool_or(dropped)"""


def word_source_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each counted word to its source tags to identify tags altered by tokenization."""
    return quality.word_sources(read_games(spark, data_dir))


WORD_SOURCE_TAGS_SQL = f"""
    WITH elements AS (
        SELECT source_tag, coalesce(source_tag, 'null') AS text,
               {sql.strip_markup("text")} AS cleaned
        FROM (SELECT unnest(tags) AS source_tag FROM games))
    SELECT word, source_tag, count(*) AS count, bool_or(cleaned <> text) AS altered
    FROM (SELECT *, unnest(string_split(cleaned, ' ')) AS word FROM elements)
    WHERE word <> '' GROUP BY ALL"""


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and tags with counts split across spellings and suggest a canonical spelling."""
    return quality.find_spelling_variants(read_games(spark, data_dir))


NAME_SPELLING_VARIANTS_SQL = f"""
    WITH elements AS (
        SELECT 'developer' AS field, unnest(developer) AS spelling FROM games
        UNION ALL SELECT 'publisher', unnest(publisher) FROM games
        UNION ALL SELECT 'tags', unnest(tags) FROM games),
    spellings AS (
        SELECT field, spelling, {sql.folded("spelling")} AS folded, count(*) AS occurrences
        FROM elements GROUP BY ALL)
    SELECT field, spelling, occurrences,
           first(spelling) OVER (alike ORDER BY occurrences DESC, spelling) AS preferred
    FROM spellings WHERE folded <> ''
    WINDOW alike AS (PARTITION BY field, folded)
    QUALIFY count(*) OVER alike > 1"""


def folded_publisher_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct games per normalized publisher and tag, excluding blank values."""
    games = quality.normalize_array_columns(
        read_games(spark, data_dir), "publisher", "tags"
    )
    return games_per_pair(games, "publisher")


FOLDED_PUBLISHER_TAG_COUNTS_SQL = f"""
    SELECT publisher, tag, count(DISTINCT game_id) AS games
    FROM (SELECT game_id, {sql.folded("p.name")} AS publisher, {sql.folded("t.name")} AS tag
          FROM games g, unnest(g.publisher) p(name), unnest(g.tags) t(name))
    WHERE publisher <> '' AND tag <> '' GROUP BY ALL"""


def relisted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate games stored under a different key, which every total double-counts."""
    return quality.find_relisted_games(read_games(spark, data_dir))


RELISTED_GAMES_SQL = f"""
    SELECT game_id, first(game_id) OVER earliest_first AS original_id
    FROM (SELECT *, list_sort({sql.distinct_non_blank("developer")}) AS developers FROM games)
    WHERE title <> '' AND len(developers) > 0
    WINDOW earliest_first AS (PARTITION BY title, developers ORDER BY batch_id, game_id)
    QUALIFY game_id <> original_id"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving games per batch to help choose the grace period for hourly counts."""
    return feeds.count_late_arrivals(read_table(spark, data_dir, "games"))


LATE_ARRIVAL_REPORT_SQL = f"""
    WITH clocks AS (
        SELECT batch_id, max(max(epoch(crawled_at))) OVER earlier AS clock
        FROM games GROUP BY batch_id
        WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT batch_id, grace_hours, count(*) AS games,
           count(*) FILTER ((floor(epoch(crawled_at) / 3600) + 1 + grace_hours) * 3600 <= clock)
               AS late_games
    FROM games JOIN clocks USING (batch_id), unnest({list(feeds.GRACE_HOURS)}) graces(grace_hours)
    WHERE crawled_at IS NOT NULL GROUP BY batch_id, grace_hours"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and malformed deliveries per batch."""
    return feeds.deliveries(read_game_docs(spark, data_dir))


REDELIVERY_REPORT_SQL = f"""
    SELECT batch_id, count(*) AS deliveries,
           count(*) FILTER (is_whole AND attempt = 1) AS new_documents,
           count(*) FILTER (is_whole AND attempt > 1) AS repeats,
           count(*) FILTER (NOT is_whole) AS broken
    FROM (SELECT batch_id, document IS NOT NULL AS is_whole,
                 row_number() OVER (PARTITION BY doc_id, is_whole ORDER BY batch_id) AS attempt
          FROM {sql.PARSED_DOCUMENTS})
    GROUP BY batch_id"""
