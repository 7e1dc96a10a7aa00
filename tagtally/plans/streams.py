"""Queries that backfill a streaming job from a stored table, one micro-batch per period.

Each query uses new scratch locations in the shared directory and returns the job's final output.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtally.plans import sql_parts as sql
from tagtally.sources.documents import FILES_PER_BATCH
from tagtally.sources.tables import read_game_docs, read_games, read_table
from tagtally.streaming.deduplication import DeduplicatedTotalsJob
from tagtally.streaming.document_counts import DeveloperJob, PublisherJob, WordJob
from tagtally.streaming.event_time import ClosedHourJob, SlidingWordCountJob
from tagtally.streaming.heavy_pairs import HeavyPairsJob
from tagtally.streaming.incremental import (
    CorrectedTotalsJob,
    DeveloperProfileJob,
    EditBurstJob,
)
from tagtally.streaming.job import Locations
from tagtally.streaming.landing import LandingJob
from tagtally.streaming.monitors import (
    DeveloperHistoryJob,
    LeaderboardJob,
    NewTagAlertJob,
    PreviewJob,
)
from tagtally.streaming.recovery import run_recovery_drill
from tagtally.streaming.replay import backfill
from tagtally.streaming.totals import AllTotalsJob, WarmStartJob


def tag_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the raw documents, overall and in the latest batch containing it."""
    return backfill(WordJob(Locations.scratch(spark)), read_game_docs(spark, data_dir))


TAG_WORD_JOB_SQL = f"""
    SELECT tag, sum(in_period)::BIGINT AS count, arg_max(in_period, batch_id) AS period_count
    FROM (SELECT batch_id, tag, count(*) AS in_period
          FROM {sql.words(sql.DECODED_DOCUMENTS)} GROUP BY ALL)
    GROUP BY tag"""


def developer_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per developer and whole tag from the raw documents."""
    return backfill(
        DeveloperJob(Locations.scratch(spark)), read_game_docs(spark, data_dir)
    )


DEVELOPER_TAG_JOB_SQL = (
    f"SELECT * FROM {sql.pair_totals('developer', sql.DECODED_DOCUMENTS)}"
)


def publisher_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per publisher and whole tag from the raw documents."""
    return backfill(
        PublisherJob(Locations.scratch(spark)), read_game_docs(spark, data_dir)
    )


PUBLISHER_TAG_JOB_SQL = (
    f"SELECT * FROM {sql.pair_totals('publisher', sql.DECODED_DOCUMENTS)}"
)


def tag_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the twenty most frequent words in each batch."""
    return backfill(PreviewJob(Locations.scratch(spark)), read_games(spark, data_dir))


TAG_PREVIEW_JOB_SQL = f"""
    SELECT batch_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, tag)::INT AS line_no,
           tag, count(*) AS count
    FROM {sql.words()} GROUP BY batch_id, tag QUALIFY line_no <= 20"""


def all_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, developer and publisher totals from a single catalog stream."""
    return backfill(AllTotalsJob(Locations.scratch(spark)), read_games(spark, data_dir))


ALL_TOTALS_JOB_SQL = f"""
    SELECT 'word' AS kind, NULL::VARCHAR AS studio, tag, count FROM {sql.WORD_TOTALS}
    UNION ALL SELECT 'developer', * FROM {sql.pair_totals("developer")}
    UNION ALL SELECT 'publisher', * FROM {sql.pair_totals("publisher")}"""


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals at a simulated failure halfway through the stream and after recovery."""
    return run_recovery_drill(read_games(spark, data_dir), Locations.scratch(spark))


STREAM_RESUME_SQL = f"""
    WITH first_run AS (
        SELECT batch_id FROM games GROUP BY batch_id QUALIFY ntile(2) OVER (ORDER BY batch_id) = 1)
    SELECT tag, count(*) FILTER (batch_id IN (SELECT * FROM first_run)) AS count_at_stop,
           count(*) AS count
    FROM {sql.words()} GROUP BY tag"""


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw record exactly once into a landing table that downstream jobs can replay."""
    raw_df = read_table(spark, data_dir, "game_docs")
    return backfill(LandingJob(Locations.scratch(spark)), raw_df, FILES_PER_BATCH)


STREAM_SCAN_SQL = "SELECT doc_id, batch_id, payload FROM game_docs"


def developer_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the running developer totals for each batch."""
    job = DeveloperHistoryJob(Locations.scratch(spark))
    return backfill(job, read_games(spark, data_dir))


DEVELOPER_TAG_HISTORY_SQL = f"""
    SELECT snapshot.batch_id, developer, tag, count(*) AS count
    FROM (SELECT DISTINCT batch_id FROM games) snapshot
    JOIN {sql.pairs("developer")} pair ON pair.batch_id <= snapshot.batch_id
    GROUP BY ALL"""


def stream_developer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per developer with all its running tag totals."""
    job = DeveloperProfileJob(Locations.scratch(spark))
    return backfill(job, read_games(spark, data_dir))


STREAM_DEVELOPER_PROFILES_SQL = f"""
    SELECT developer, list(struct_pack(tag, count) ORDER BY tag NULLS FIRST) AS profile
    FROM {sql.pair_totals("developer")} GROUP BY developer"""


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running publisher totals, using the stored totals as initial state."""
    job = WarmStartJob(Locations.scratch(spark))
    job.start_from(read_table(spark, data_dir, "stored_publisher_tags"))
    return backfill(job, read_games(spark, data_dir))


STREAM_WARM_START_SQL = f"""
    SELECT publisher, tag, sum(count)::BIGINT AS count
    FROM (SELECT publisher, tag, count FROM stored_publisher_tags
          UNION ALL {sql.pair_totals("publisher")})
    GROUP BY ALL"""


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain publisher totals as games are inserted, updated and deleted."""
    job = CorrectedTotalsJob(Locations.scratch(spark))
    job.start_from(read_games(spark, data_dir))
    return backfill(job, read_table(spark, data_dir, "game_changes"))


STREAM_CORRECTED_TOTALS_SQL = (
    f"SELECT * FROM {sql.pair_totals('publisher', sql.CURRENT_GAMES)}"
)


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per whole tag, deduplicating redelivered documents."""
    job = DeduplicatedTotalsJob(Locations.scratch(spark))
    return backfill(job, read_game_docs(spark, data_dir))


STREAM_DEDUPLICATED_TOTALS_SQL = f"""
    WITH counted AS (
        SELECT tags FROM {sql.DECODED_DOCUMENTS} WHERE document IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_id, payload) = 1)
    SELECT tag, count(*) AS documents
    FROM (SELECT unnest({sql.distinct_non_blank("tags")}) AS tag FROM counted) GROUP BY tag"""


def stream_word_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by cumulative count after each batch."""
    return backfill(
        LeaderboardJob(Locations.scratch(spark)), read_games(spark, data_dir)
    )


STREAM_WORD_LEADERBOARD_SQL = f"""
    SELECT board.batch_id, row_number() OVER commonest_first::INT AS rank, tag, count(*) AS count
    FROM (SELECT DISTINCT batch_id FROM games) board
    JOIN {sql.words()} word ON word.batch_id <= board.batch_id
    GROUP BY board.batch_id, tag
    WINDOW commonest_first AS (PARTITION BY board.batch_id ORDER BY count(*) DESC, tag)
    QUALIFY rank <= 10"""


def stream_new_publisher_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a previously seen publisher uses a tag for the first time."""
    return backfill(
        NewTagAlertJob(Locations.scratch(spark)), read_games(spark, data_dir)
    )


STREAM_NEW_PUBLISHER_TAGS_SQL = f"""
    SELECT publisher, tag, batch_id, count(*) AS count
    FROM {sql.pairs("publisher")} GROUP BY publisher, tag, batch_id
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY publisher, tag)
        AND batch_id > min(batch_id) OVER (PARTITION BY publisher)"""


def stream_sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over sliding 24-hour windows of crawl time, including late-arriving games."""
    job = SlidingWordCountJob(Locations.scratch(spark))
    return backfill(job, read_games(spark, data_dir))


STREAM_SLIDING_WORD_COUNTS_SQL = f"""
    SELECT to_timestamp((floor(epoch(crawled_at) / 21600) - slides) * 21600) AS window_start,
           tag, count(*) AS count
    FROM {sql.words()}, range(4) earlier(slides)
    WHERE crawled_at IS NOT NULL GROUP BY ALL"""


def stream_closed_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final game counts per hour and whole tag, dropping late data for closed windows."""
    return backfill(
        ClosedHourJob(Locations.scratch(spark)), read_games(spark, data_dir)
    )


STREAM_CLOSED_HOUR_COUNTS_SQL = f"""
    WITH cutoffs AS (
        SELECT batch_id, max(max(epoch(crawled_at))) OVER earlier - 6 * 3600 AS cutoff
        FROM games GROUP BY batch_id
        WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    counted AS (
        SELECT game_id, floor(epoch(crawled_at) / 3600) * 3600 AS start
        FROM games JOIN cutoffs USING (batch_id)
        WHERE crawled_at IS NOT NULL AND (cutoff IS NULL OR start + 3600 > cutoff))
    SELECT to_timestamp(start) AS hour_start, tag, count(*) AS games
    FROM counted JOIN {sql.GAME_TAGS} USING (game_id) GROUP BY ALL"""


def stream_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent publisher-tag pairs (heavy hitters) with bounded state."""
    return backfill(
        HeavyPairsJob(Locations.scratch(spark)), read_games(spark, data_dir)
    )


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's changes into bursts and count the tags that differ within each."""
    job = EditBurstJob(Locations.scratch(spark))
    return backfill(job, read_table(spark, data_dir, "game_changes"))


STREAM_EDIT_BURSTS_SQL = f"""
    WITH paused AS (
        SELECT *, changed_at - lag(changed_at) OVER in_order > INTERVAL 30 MINUTE AS opens
        FROM (SELECT DISTINCT change_id, game_id, changed_at, op, tags FROM game_changes)
        WINDOW in_order AS (PARTITION BY game_id ORDER BY changed_at)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_id ORDER BY changed_at) AS burst
        FROM paused),
    bursts AS (
        SELECT game_id, burst, min(changed_at) AS started_at, max(changed_at) AS ended_at,
               count(*) AS changes, count(*) FILTER (op <> 'delete') AS writes
        FROM numbered GROUP BY ALL),
    holders AS (
        SELECT game_id, burst, count(*) AS held
        FROM (SELECT *, unnest({sql.distinct_non_blank("tags")}) AS tag FROM numbered WHERE op <> 'delete')
        GROUP BY game_id, burst, tag)
    SELECT game_id, started_at, ended_at, changes, count(*) FILTER (held < writes) AS contested_tags
    FROM bursts LEFT JOIN holders USING (game_id, burst) GROUP BY ALL"""
