"""Tests for streaming jobs under crashes, restarts and different micro-batch boundaries."""

import threading
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tagtally.plans import counts, streams
from tagtally.session import SHUFFLE_PARTITIONS, run_concurrently, temporary_settings
from tagtally.sinks.batch_table import BatchTable
from tagtally.sources.documents import stream_documents
from tagtally.sources.tables import SCHEMAS, read_table
from tagtally.storage import Folder
from tagtally.streaming.deduplication import DeduplicatedTotalsJob
from tagtally.streaming.document_counts import DeveloperJob, PublisherJob, WordJob
from tagtally.streaming.event_time import ClosedHourJob, SlidingWordCountJob
from tagtally.streaming.heavy_pairs import HeavyPairsJob
from tagtally.streaming.incremental import (
    CorrectedTotalsJob,
    DeveloperProfileJob,
    EditBurstJob,
)
from tagtally.streaming.landing import LandingJob
from tagtally.streaming.monitors import (
    DeveloperHistoryJob,
    LeaderboardJob,
    NewTagAlertJob,
    PreviewJob,
)
from tagtally.streaming.replay import Replay, backfill, backfill_stored
from tagtally.streaming.totals import AllTotalsJob, WarmStartJob, WordTotalsJob
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    by_period,
    make_game,
    run_sql,
    to_tuples,
    write_in_order,
    write_tables,
)

EXPECTED_SQL = {
    WordJob: streams.TAG_WORD_JOB_SQL,
    DeveloperJob: streams.DEVELOPER_TAG_JOB_SQL,
    PublisherJob: streams.PUBLISHER_TAG_JOB_SQL,
    PreviewJob: streams.TAG_PREVIEW_JOB_SQL,
    LandingJob: streams.STREAM_SCAN_SQL,
    AllTotalsJob: streams.ALL_TOTALS_JOB_SQL,
    WarmStartJob: streams.STREAM_WARM_START_SQL,
    CorrectedTotalsJob: streams.STREAM_CORRECTED_TOTALS_SQL,
    DeduplicatedTotalsJob: streams.STREAM_DEDUPLICATED_TOTALS_SQL,
    DeveloperProfileJob: streams.STREAM_DEVELOPER_PROFILES_SQL,
    EditBurstJob: streams.STREAM_EDIT_BURSTS_SQL,
    DeveloperHistoryJob: streams.DEVELOPER_TAG_HISTORY_SQL,
    LeaderboardJob: streams.STREAM_WORD_LEADERBOARD_SQL,
    NewTagAlertJob: streams.STREAM_NEW_PUBLISHER_TAGS_SQL,
    SlidingWordCountJob: streams.STREAM_SLIDING_WORD_COUNTS_SQL,
    ClosedHourJob: streams.STREAM_CLOSED_HOUR_COUNTS_SQL,
}

# (job class, table name) pairs; a crash is injected right after the job writes that table.
CRASH_CASES = [
    (WordJob, "word_latest_period"),
    (DeveloperJob, "developer_totals"),
    (PublisherJob, "publisher_undecodable"),
    (PreviewJob, "word_previews"),
    (AllTotalsJob, "developer_totals"),
    (WarmStartJob, "publisher_totals"),
    (CorrectedTotalsJob, "current_games"),
    (CorrectedTotalsJob, "publisher_totals"),
    (DeduplicatedTotalsJob, "tag_totals"),
    (DeveloperProfileJob, "developer_profiles"),
    (EditBurstJob, "edit_bursts"),
    (DeveloperHistoryJob, "developer_history"),
    (LeaderboardJob, "word_leaderboards"),
    (NewTagAlertJob, "new_tag_alerts"),
    (SlidingWordCountJob, "sliding_word_counts"),
    (ClosedHourJob, "closed_hours"),
    (ClosedHourJob, "open_hours"),
]

INITIAL_TABLES = {WarmStartJob: "stored_publisher_tags", CorrectedTotalsJob: "games"}


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Make the first attempt at each batch fail right after it writes the given table."""

    def inject_crash(table_name: str) -> set[int]:
        original_replace = BatchTable.replace
        crashed_batches = set()

        def write_then_crash(table, df, batch, **options):
            original_replace(table, df, batch, **options)
            if (
                table.folder.path.endswith(table_name)
                and batch >= 0
                and batch not in crashed_batches
            ):
                crashed_batches.add(batch)
                raise InterruptedError("planned crash")

        monkeypatch.setattr(BatchTable, "replace", write_then_crash)
        return crashed_batches

    return inject_crash


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions, as jobs restart often and each start opens every state store."""
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


def run_with_restarts(create_job, df):
    """Replay each period of ``df``, creating a new job instance after every crash."""

    def retry_once(action):
        try:
            action()
        except (StreamingQueryException, InterruptedError) as error:
            assert "planned crash" in str(error)
            action()

    with Replay(df) as replay:
        for period in replay.periods:
            replay.deliver(period)
            retry_once(lambda: create_job().run(replay.stream(), once=True))
    retry_once(lambda: create_job().finish())
    return create_job()


def open_job(job_class, locations, data_dir):
    job = job_class(locations)
    if job_class in INITIAL_TABLES:
        job.start_from(read_table(locations.spark, data_dir, INITIAL_TABLES[job_class]))
    return job


@pytest.mark.parametrize(("job_class", "table_name"), CRASH_CASES)
def test_output_is_exactly_once_when_every_batch_crashes(
    spark, awkward_dir, locations, crash_after_writing, job_class, table_name
):
    crashed_batches = crash_after_writing(table_name)
    input_df = read_table(spark, awkward_dir, job_class.input_table)
    job = run_with_restarts(
        lambda: open_job(job_class, locations, awkward_dir), input_df
    )
    assert len(crashed_batches) >= 3
    assert_matches_sql(job.result(), EXPECTED_SQL[job_class], awkward_dir)


@pytest.mark.parametrize("job_class", EXPECTED_SQL)
def test_empty_batches_do_not_affect_results(
    spark, awkward_dir, locations, tmp_path, job_class
):
    table = job_class.input_table
    batches = by_period(table, awkward.TABLES[table])
    write_in_order(tmp_path / "inbox", table, [[], *batches[:2], [], *batches[2:]])

    job = open_job(job_class, locations, awkward_dir)
    source = stream_documents(
        spark, f"{tmp_path}/inbox", SCHEMAS[table], files_per_batch=1
    )
    job.run(source, once=True)
    job.finish()
    assert_matches_sql(job.result(), EXPECTED_SQL[job_class], awkward_dir)


def test_totals_are_independent_of_batch_boundaries(spark, small_dir, locations):
    rebatched = read_table(spark, small_dir, "games").withColumn(
        "batch_id", col("game_id") % 3
    )
    totals = backfill(AllTotalsJob(locations), rebatched)
    assert_matches_sql(totals, streams.ALL_TOTALS_JOB_SQL, small_dir)


def test_long_change_feed_is_applied_across_compactions_and_crashes(
    spark, small_dir, locations, crash_after_writing
):
    def create_job():
        job = CorrectedTotalsJob(locations)
        job.totals.max_parts = job.catalog.table.max_parts = 2
        job.start_from(read_table(spark, small_dir, "games"))
        return job

    crash_after_writing("publisher_totals")
    job = run_with_restarts(create_job, read_table(spark, small_dir, "game_changes"))
    assert len(job.totals.log.parts()) == 2
    assert_matches_sql(job.result(), streams.STREAM_CORRECTED_TOTALS_SQL, small_dir)


@pytest.mark.parametrize("atomic_moves", [True, False])
def test_multi_file_period_is_processed_as_one_batch(
    spark, awkward_dir, locations, monkeypatch, atomic_moves
):
    monkeypatch.setattr(Folder, "moves_atomically", lambda _: atomic_moves)
    job = PreviewJob(locations)
    previews = backfill(job, read_table(spark, awkward_dir, "games").repartition(5))
    assert len(job.shown.log.parts()) == 5
    assert_matches_sql(previews, streams.TAG_PREVIEW_JOB_SQL, awkward_dir)


def test_single_batch_table_rejects_new_checkpoint(spark, locations, tmp_path):
    def run_job(name, tags):
        write_in_order(tmp_path / name, "games", [[make_game(1, tags)]])
        job = WordTotalsJob(
            replace(locations, checkpoint=f"{locations.checkpoint}/{name}")
        )
        job.run(
            stream_documents(spark, f"{tmp_path}/{name}", SCHEMAS["games"]), once=True
        )

    run_job("first", ["Old Old Both"])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_job("second", ["Both"])
    assert_rows(WordTotalsJob(locations).result(), [("Old", 2), ("Both", 1)])


def test_interrupted_backfill_resumes_and_processes_new_periods(
    spark, awkward_dir, locations, crash_after_writing
):
    games = read_table(spark, awkward_dir, "games")
    crash_after_writing("word_totals").update({0, 2, 3, 4})
    with pytest.raises(StreamingQueryException, match="planned crash"):
        backfill(WordTotalsJob(locations), games.filter("batch_id < 5"), resumable=True)
    totals = backfill(WordTotalsJob(locations), games, resumable=True)
    assert_matches_sql(totals, counts.TAG_COUNTS_SQL, awkward_dir)


def test_partitioned_table_is_backfilled_in_place_and_resumed(
    spark, awkward_dir, locations, crash_after_writing, monkeypatch, tmp_path
):
    monkeypatch.setattr(Folder, "moves_atomically", lambda _: False)
    games = read_table(spark, awkward_dir, "games")
    path = f"{tmp_path}/games"
    games.filter("batch_id < 5").write.partitionBy("batch_id").parquet(path)
    crash_after_writing("word_totals").update({0, 2, 3, 4})
    with pytest.raises(StreamingQueryException, match="planned crash"):
        backfill_stored(WordTotalsJob(locations), path, resumable=True)

    games.filter("batch_id >= 5").write.partitionBy("batch_id").parquet(path, "append")
    totals = backfill_stored(WordTotalsJob(locations), path, resumable=True)
    assert_matches_sql(totals, counts.TAG_COUNTS_SQL, awkward_dir)
    assert not list(Path(locations.checkpoint).rglob("*.parquet"))
    with pytest.raises(ValueError, match="period folders"):
        backfill(WordTotalsJob(locations), games)


def test_each_period_partition_is_one_batch_in_numeric_order(
    spark, locations, tmp_path
):
    games = [
        make_game(game_id, ["x"], batch_id=9 + game_id % 2) for game_id in range(6)
    ]
    games_df = read_table(
        spark, write_tables(tmp_path, games=games), "games"
    ).repartition(3)
    games_df.write.partitionBy("batch_id").parquet(f"{tmp_path}/by_period")
    job = LeaderboardJob(locations)
    assert_rows(
        backfill_stored(job, f"{tmp_path}/by_period"), [(9, 1, "x", 3), (10, 1, "x", 6)]
    )
    assert job.boards.log.last_batch == 1


def test_copy_based_backfill_resumes_without_double_counting(
    spark, locations, tmp_path
):
    games = read_table(
        spark, write_tables(tmp_path, games=[make_game(1, ["x"])]), "games"
    )
    games.write.partitionBy("batch_id").parquet(f"{tmp_path}/by_period")
    backfill(WordTotalsJob(locations), games, resumable=True)
    totals = backfill_stored(
        WordTotalsJob(locations), f"{tmp_path}/by_period", resumable=True
    )
    assert_rows(totals, [("x", 1)])


def test_concurrent_actions_overlap_inherit_local_properties_and_propagate_errors(
    spark,
):
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=30)
    owners = []

    def record_owner():
        barrier.wait()
        owners.append(sc.getLocalProperty("owner"))

    def fail():
        barrier.wait()
        raise InterruptedError("planned crash")

    sc.setLocalProperty("owner", "caller")
    with pytest.raises(InterruptedError):
        run_concurrently(spark, record_owner, fail, record_owner)
    sc.setLocalProperty("owner", None)
    assert owners == ["caller", "caller"]


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [(LeaderboardJob, (5, 1, "x", 2)), (DeveloperHistoryJob, (5, "d", "x", 2))],
)
def test_multi_batch_period_has_one_snapshot(
    spark, locations, tmp_path, job_class, expected
):
    batches = [[make_game(game_id, ["x"], ["d"], batch_id=5)] for game_id in range(2)]
    write_in_order(tmp_path / "inbox", "games", batches)
    job = job_class(locations)
    source = stream_documents(
        spark, f"{tmp_path}/inbox", SCHEMAS["games"], files_per_batch=1
    )
    job.run(source, once=True)
    assert_rows(job.result(), [expected])


@pytest.mark.parametrize("job_class", [WordJob, DeduplicatedTotalsJob])
def test_each_document_is_read_once(spark, locations, tmp_path, job_class):
    write_in_order(tmp_path / "inbox", "game_docs", [awkward.GAME_DOCS])
    source = stream_documents(spark, f"{tmp_path}/inbox", SCHEMAS["game_docs"])
    with job_class(locations).running(source, once=True) as [query]:
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            awkward.GAME_DOCS
        )


def test_interrupted_multi_file_move_completes_on_restart(
    spark, awkward_dir, locations, monkeypatch
):
    original_move = Folder.move_to
    interrupted_dirs = set()

    def move_then_crash(source, target):
        original_move(source, target)
        target_dir = Path(target.path).parent
        if target.path.endswith(".parquet") and target_dir not in interrupted_dirs:
            interrupted_dirs.add(target_dir)
            raise InterruptedError("planned crash")

    monkeypatch.setattr(Folder, "moves_atomically", lambda _: False)
    monkeypatch.setattr(Folder, "move_to", move_then_crash)
    documents = read_table(spark, awkward_dir, "game_docs")
    job = run_with_restarts(lambda: PublisherJob(locations), documents)
    assert len(interrupted_dirs) == 3
    assert_matches_sql(job.result(), EXPECTED_SQL[PublisherJob], awkward_dir)


def test_small_backfill_limits_state_stores_and_restores_session_config(
    spark, awkward_dir, locations
):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        original_conf = spark.conf.getAll
        backfill(WordTotalsJob(locations), read_table(spark, awkward_dir, "games"))
        assert spark.conf.getAll == original_conf

    state_stores = {
        log.parent for log in Path(locations.checkpoint).rglob("*.changelog")
    }
    assert len(state_stores) == spark.sparkContext.defaultParallelism


def test_stream_resume_replays_only_the_interrupted_batch(
    spark, awkward_dir, monkeypatch
):
    original_save = WordTotalsJob.save
    saved_batches = []

    def record_and_save(job, changed, batch):
        saved_batches.append(batch)
        original_save(job, changed, batch)

    monkeypatch.setattr(WordTotalsJob, "save", record_and_save)
    streams.stream_resume(spark, awkward_dir)
    assert saved_batches == [0, 1, 2, 2, 3, 4]


def test_malformed_documents_are_recorded_and_each_batch_is_previewed(
    spark, awkward_dir, locations, capsys
):
    job = PublisherJob(locations)
    backfill(job, read_table(spark, awkward_dir, "game_docs"))

    malformed_ids = [
        (row.batch_id, row.doc_id) for row in job.undecodable.read().collect()
    ]
    assert sorted(malformed_ids) == [
        (0, 2),
        *[(1, doc_id) for doc_id in range(5, 11)],
        (3, 12),
    ]
    previews = capsys.readouterr().out.split("publisher counts of batch ")[1:]
    assert ["Open World" in preview for preview in previews] == [True, False, True]


def test_landing_limits_batch_size_and_ingests_only_new_files(
    spark, awkward_dir, locations
):
    with Replay(
        read_table(spark, awkward_dir, "game_docs"), files_per_batch=1
    ) as replay:
        source = replay.stream()
        batch_counts = []
        for new_periods in [replay.periods[:1], [], replay.periods[1:], []]:
            for period in new_periods:
                replay.deliver(period)
            with LandingJob(locations).running(source, once=True) as [query]:
                query.awaitTermination()
                batch_counts.append(
                    sum(progress.numInputRows > 0 for progress in query.recentProgress)
                )

    assert batch_counts == [1, 0, 2, 0]
    assert_rows(LandingJob(locations).result(), awkward.GAME_DOCS)


def test_emits_closed_hourly_windows_and_quarantines_late_games(
    spark, locations, tmp_path
):
    arrivals = [
        (0, 0.5),
        (0, 7),
        (0, None),
        (1, 0.99),
        (1, 1),
        (1, 8.5),
        (2, 8.7),
        (2, 9),
    ]
    games = [
        make_game(
            game_id,
            ["a"],
            batch_id=period,
            crawled_at=None if hours is None else at(hours),
        )
        for game_id, (period, hours) in enumerate(arrivals)
    ]
    job = ClosedHourJob(locations)
    with Replay(
        read_table(spark, write_tables(tmp_path, games=games), "games")
    ) as replay:
        replay.feed(job, [0])
        assert_rows(job.result(), [(at(0), "a", 1)])
        replay.feed(job, [1])
        assert_rows(job.result(), [(at(0), "a", 1), (at(1), "a", 1)])
        job.finish()
        replay.feed(job, [2])
        job.finish()

    assert_rows(job.result(), [(at(hour), "a", 1) for hour in (0, 1, 7, 8, 9)])
    quarantined_df = job.set_aside.read().select("game_id", "reason")
    assert_rows(quarantined_df, [(2, "undated"), (3, "late"), (6, "late")])


def assert_heavy_hitter_bounds(heavy_hitters, data_dir, inverse_epsilon):
    totals = to_tuples(run_sql(counts.PUBLISHER_TAG_COUNTS_SQL, data_dir))
    exact_counts = Counter(
        {(publisher, tag): count for publisher, tag, count in totals}
    )
    max_error = exact_counts.total() / inverse_epsilon
    estimates = {(row.publisher, row.tag): row.estimate for row in heavy_hitters}

    assert len(estimates) == len(heavy_hitters)
    assert {row.total_pairs for row in heavy_hitters} == {exact_counts.total()}
    assert {
        key for key, count in exact_counts.items() if count > 2 * max_error
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert max_error <= estimate <= exact_counts[key] <= estimate + max_error


def test_heavy_hitter_estimates_are_within_error_bounds(spark, medium_dir):
    heavy_hitters = streams.stream_heavy_pairs(spark, medium_dir).collect()
    assert_heavy_hitter_bounds(heavy_hitters, medium_dir, 4000)


def test_small_summary_respects_size_and_error_bounds_across_crashes(
    spark, small_dir, locations, crash_after_writing
):
    class TinySummaryJob(HeavyPairsJob):
        counters = listed_one_in = 500

    crash_after_writing("heavy_pair_summary")
    games = read_table(spark, small_dir, "games")
    job = run_with_restarts(lambda: TinySummaryJob(locations), games)
    assert all(job.summary.read(before=batch).count() <= 501 for batch in range(1, 9))
    assert_heavy_hitter_bounds(job.result().collect(), small_dir, 500)
