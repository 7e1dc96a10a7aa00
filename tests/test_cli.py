"""End-to-end CLI tests using file sources and a fake database connector."""

import json
import os
import sys
import time
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tagtally.cli import JOBS, main
from tagtally.plans import counts, streams
from tests import awkward
from tests.support import assert_matches_sql, assert_rows, by_period, write_in_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCATION_ARGS = "--output @/out --checkpoint @/progress"

GAMES = [
    {
        "developer": ["Ash"],
        "publisher": ["North"],
        "tags": ["Open World", None],
        "price": 1,
    },
    {"developer": "", "publisher": ["North"], "tags": ["Open World"]},
    {"publisher": ["North"], "tags": "Open World"},
]


class FolderDatabase(DataSource, DataSourceReader, DataSourceWriter):
    """Fake database connector that stores each collection as a directory of upsert logs."""

    @classmethod
    def name(cls):
        return "folder_database"

    def reader(self, schema):
        self.fields = schema.names
        return self

    def writer(self, schema, overwrite):
        assert not overwrite and self.options["operationType"] == "replace"
        return self

    def folder(self) -> Path:
        folder = Path(
            self.options["root"], self.options["database"], self.options["collection"]
        )
        folder.mkdir(parents=True, exist_ok=True)
        return folder

    def write(self, rows):
        keys = self.options["idFieldList"].split(",")
        documents = {
            json.dumps([row[key] for key in keys]): row.asDict() for row in rows
        }
        (self.folder() / f"{time.time_ns()}-{uuid.uuid4()}").write_text(
            json.dumps(documents)
        )
        return WriterCommitMessage()

    def read(self, partition):
        documents = {}
        for log_file in sorted(self.folder().iterdir()):
            documents |= json.loads(log_file.read_text())
        for document in documents.values():
            for stage in json.loads(self.options.get("aggregation.pipeline", "[]")):
                document = {
                    target: json.dumps(
                        {key: document[key] for key in nested if key in document}
                    )
                    for target, nested in stage["$project"].items()
                }
            yield tuple(document.get(field) for field in self.fields)


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    (tmp_path / "inbox").mkdir()
    return lambda line: main(
        ["--log-level", "OFF", *line.replace("@", str(tmp_path)).split()]
    )


def test_run_resumes_from_checkpoint_with_new_files(spark, command, tmp_path):
    for i, documents in enumerate([GAMES, GAMES[:1]]):
        # The last line is deliberately truncated.
        text = "\n".join([*map(json.dumps, documents), '{"tags": ['])
        path = tmp_path / "inbox" / f"{i}.json"
        path.write_text(text)
        # Simulate an archived file: the second file's mtime is much older than the first's.
        os.utime(path, (time.time() - i * 1e8,) * 2)
        command(
            f"run publishers --source @/inbox --format documents {LOCATION_ARGS} --once"
        )

    command("result publishers --output @/out --save @/totals")
    totals = spark.read.parquet(f"{tmp_path}/totals")
    assert_rows(totals, [("North", "Open World", 3), ("North", None, 2)])


def test_preview_requires_only_a_source(command, tmp_path, capsys):
    (tmp_path / "inbox" / "games.json").write_text("\n".join(map(json.dumps, GAMES)))
    command("run preview --source @/inbox --format documents --once")
    assert "|World|    3|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "flags", "sql"),
    [
        ("closed-hours", "--final", streams.STREAM_CLOSED_HOUR_COUNTS_SQL),
        (
            "warm-totals",
            "--once --start-from {}/stored_publisher_tags.parquet",
            streams.STREAM_WARM_START_SQL,
        ),
    ],
    ids=["closed-hours", "warm-totals"],
)
def test_jobs_on_parquet_files(spark, command, awkward_dir, tmp_path, job, flags, sql):
    write_in_order(tmp_path / "inbox", "games", by_period("games", awkward.GAMES))
    flags = flags.format(awkward_dir)
    command(f"run {job} --source @/inbox --files-per-batch 1 {LOCATION_ARGS} {flags}")
    command(f"result {job} --output @/out --save @/result")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), sql, awkward_dir)


def test_backfill_populates_job_tables(spark, command, awkward_dir, tmp_path):
    command(f"backfill leaderboard --table {awkward_dir}/games.parquet --output @/out")
    command("result leaderboard --output @/out --save @/boards")
    leaderboards = spark.read.parquet(f"{tmp_path}/boards")
    assert_matches_sql(leaderboards, streams.STREAM_WORD_LEADERBOARD_SQL, awkward_dir)


def test_query_saves_result(spark, command, awkward_dir, tmp_path):
    command(f"query tag_counts --data {awkward_dir} --save @/counts")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), counts.TAG_COUNTS_SQL, awkward_dir
    )


def test_sync_upserts_four_collections_and_preserves_unmatched_documents(
    spark, command, tmp_path
):
    spark.dataSource.register(FolderDatabase)

    def open_collection(name, *fields):
        source = FolderDatabase(
            {"root": str(tmp_path), "database": "shop", "collection": name}
        )
        source.fields = fields
        return source

    (open_collection("games").folder() / "0").write_text(
        json.dumps(dict(enumerate(GAMES)))
    )
    existing_docs = {
        json.dumps([tag]): {"tag": tag, "count": 99} for tag in ("Open", "Old")
    }
    (open_collection("word_totals").folder() / "0").write_text(
        json.dumps(existing_docs)
    )

    for _ in range(2):
        command(
            "sync --connector folder_database --option root=@ --database shop --collection games"
            f" {LOCATION_ARGS}"
        )

    def read_counts(name, *keys):
        return set(open_collection(name, *keys, "tag", "count").read(None))

    word_counts = {("Open", 3), ("World", 3), ("null", 1)}
    assert read_counts("word_totals") == word_counts | {("Old", 99)}
    assert read_counts("word_latest_period") == word_counts
    assert read_counts("developer_totals", "developer") == {
        ("Ash", "Open World", 1),
        ("Ash", None, 1),
    }
    assert read_counts("publisher_totals", "publisher") == {
        ("North", "Open World", 2),
        ("North", None, 1),
    }


def test_sync_batches_input_and_writes_to_custom_collections(spark, command, tmp_path):
    spark.dataSource.register(FolderDatabase)
    (tmp_path / "shop" / "games").mkdir(parents=True)
    (tmp_path / "shop" / "games" / "0").write_text(json.dumps(dict(enumerate(GAMES))))
    command(
        "sync --connector folder_database --option root=@ --database shop --collection games"
        " --result-database stats --word-totals ever --word-latest-period lately"
        f" --documents-per-file 1 --files-per-batch 2 {LOCATION_ARGS}"
    )

    def read_open_count(name):
        source = FolderDatabase(
            {"root": str(tmp_path), "database": "stats", "collection": name}
        )
        source.fields = ("tag", "count")
        return dict(source.read(None))["Open"]

    assert (read_open_count("ever"), read_open_count("lately")) == (3, 1)


def test_default_periods():
    assert JOBS["developers"].default_period == "5 seconds"
    for name in ("words", "publishers", "preview"):
        assert JOBS[name].default_period == "500 milliseconds"


@pytest.mark.parametrize(
    ("line", "mentioned"), [("run", "heavy-pairs"), ("query", "frequent_tag_sets")]
)
def test_help_lists_choices(command, capsys, line, mentioned):
    with pytest.raises(SystemExit):
        command(f"{line} --help")
    assert mentioned in capsys.readouterr().out
