"""Command-line interface: run a streaming job or query, read job results, or sync a database."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tagtally import plans
from tagtally.operators.documents import decode
from tagtally.session import build_session
from tagtally.sources.document_store import DocumentStore
from tagtally.sources.documents import (
    FILES_PER_BATCH,
    stream_documents,
    stream_json_lines,
)
from tagtally.sources.tables import SCHEMAS
from tagtally.storage import remove_scratch, new_scratch_folder
from tagtally.streaming.deduplication import DeduplicatedTotalsJob
from tagtally.streaming.document_counts import DeveloperJob, PublisherJob, WordJob
from tagtally.streaming.event_time import ClosedHourJob, SlidingWordCountJob
from tagtally.streaming.heavy_pairs import HeavyPairsJob
from tagtally.streaming.incremental import (
    CorrectedTotalsJob,
    DeveloperProfileJob,
    EditBurstJob,
)
from tagtally.streaming.job import Locations, StreamJob
from tagtally.streaming.landing import LandingJob
from tagtally.streaming.monitors import (
    DeveloperHistoryJob,
    LeaderboardJob,
    NewTagAlertJob,
    PreviewJob,
)
from tagtally.streaming.replay import backfill_stored
from tagtally.streaming.store_sync import (
    DOCUMENTS_PER_FILE,
    RESULT_COLLECTIONS,
    sync_store,
)
from tagtally.streaming.totals import AllTotalsJob, WarmStartJob, WordTotalsJob

JOBS: dict[str, type[StreamJob]] = {
    "words": WordJob,
    "developers": DeveloperJob,
    "publishers": PublisherJob,
    "preview": PreviewJob,
    "landing": LandingJob,
    "word-totals": WordTotalsJob,
    "all-totals": AllTotalsJob,
    "warm-totals": WarmStartJob,
    "corrected-totals": CorrectedTotalsJob,
    "deduplicated-totals": DeduplicatedTotalsJob,
    "edit-bursts": EditBurstJob,
    "developer-profiles": DeveloperProfileJob,
    "developer-history": DeveloperHistoryJob,
    "leaderboard": LeaderboardJob,
    "new-tag-alerts": NewTagAlertJob,
    "sliding-words": SlidingWordCountJob,
    "closed-hours": ClosedHourJob,
    "heavy-pairs": HeavyPairsJob,
}

MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions defined in the ``tagtally.plans`` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and function.__module__ == module.__name__:
                queries[name] = function
    return dict(sorted(queries.items()))


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = build_session(f"tagtally {arguments.command}")
    spark.sparkContext.setLogLevel(arguments.log_level)
    try:
        arguments.action(spark, arguments)
    finally:
        remove_scratch()


def _create_job(spark: SparkSession, arguments: argparse.Namespace) -> StreamJob:
    """Create the selected job. Unset output and checkpoint paths default to scratch directories."""
    output = arguments.output or new_scratch_folder(spark, "output").path
    checkpoint = arguments.checkpoint or new_scratch_folder(spark, "checkpoint").path
    job = arguments.job(Locations(spark, output, checkpoint))
    if arguments.start_from:
        job.start_from(spark.read.parquet(arguments.start_from))
    return job


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = _create_job(spark, arguments)
    job.run(
        _read_source_stream(job, arguments),
        arguments.period,
        arguments.once or arguments.final,
    )
    if arguments.final:
        job.finish()


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = _create_job(spark, arguments)
    backfill_stored(job, arguments.table, resumable=bool(arguments.checkpoint))


def _read_source_stream(job: StreamJob, arguments: argparse.Namespace) -> DataFrame:
    options = {"files_per_batch": arguments.files_per_batch, **dict(arguments.option)}
    if arguments.format == "documents":
        raw_df = stream_json_lines(job.spark, arguments.source, **options)
        return raw_df if job.input_table == "game_docs" else decode(raw_df)
    schema = SCHEMAS[job.input_table]
    return stream_documents(
        job.spark, arguments.source, schema, arguments.format, **options
    )


def _read_result(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job](Locations(spark, arguments.output, checkpoint=""))
    _write_or_show(job.result(), arguments.save)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(arguments.query(spark, arguments.data), arguments.save)


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = DocumentStore(
        spark, arguments.database, dict(arguments.option), arguments.connector
    )
    result_store = replace(
        source,
        database=arguments.result_database or arguments.database,
        names={name: getattr(arguments, name) for name in RESULT_COLLECTIONS},
    )
    locations = Locations(spark, arguments.output, arguments.checkpoint, result_store)
    batch_limits = (arguments.documents_per_file, arguments.files_per_batch)
    sync_store(source, arguments.collection, locations, *batch_limits)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _get_help_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "").replace("%", "%%")


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_location_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )


def _add_option_arg(parser: argparse.ArgumentParser, help_text: str) -> None:
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_files_per_batch_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one batch, or 0 for no limit (default: %(default)s)",
    )


def _add_save_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="write all rows to this new Parquet folder")


def _add_job_args(parser: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    parser.set_defaults(job=job, output=None, checkpoint=None, start_from=None)
    if hasattr(job, "start_from"):
        parser.add_argument(
            "--start-from", help="Parquet table that the first run takes over"
        )


def _add_backfill(parser: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    _add_job_args(parser, job)
    parser.set_defaults(action=_backfill)
    parser.add_argument(
        "--table", required=True, help=f"Parquet table like {job.input_table}"
    )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", help="keep the progress here, to resume or add periods"
    )


def _add_run(parser: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    _add_job_args(parser, job)
    parser.set_defaults(action=_run_job)
    parser.add_argument("--source", required=True, help="folder to watch for files")
    parser.add_argument(
        "--format",
        default="parquet",
        help=f"Spark format of files with the columns of {job.input_table}, or 'documents' for "
        "one raw JSON document per line (default: %(default)s)",
    )
    _add_files_per_batch_arg(parser)
    _add_option_arg(parser, "option of Spark's file source, such as maxFileAge=30d")
    if job is not PreviewJob:
        _add_location_args(parser)
    parser.add_argument(
        "--period",
        default=job.default_period,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="take the files there now, then end"
    )
    parser.add_argument(
        "--final", action="store_true", help="as --once, for the last input ever"
    )


def _add_sync_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_sync)
    parser.add_argument("--database", required=True)
    parser.add_argument("--collection", required=True, help="the collection of games")
    parser.add_argument(
        "--result-database", help="where the results go (default: --database)"
    )
    for name in RESULT_COLLECTIONS:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=name, metavar="COLLECTION", help="(default: %(default)s)"
        )
    parser.add_argument(
        "--documents-per-file",
        type=int,
        default=DOCUMENTS_PER_FILE,
        help="most documents in one file of the collection's copy (default: %(default)s)",
    )
    _add_files_per_batch_arg(parser)
    parser.add_argument(
        "--connector", default=DocumentStore.connector, help="Spark data source"
    )
    _add_option_arg(parser, "option of the connector")
    _add_location_args(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtally", description=__doc__)
    parser.add_argument(
        "--log-level", default="WARN", help="of Spark (default: %(default)s)"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    for command, help_text, add_arguments in [
        ("run", "run a streaming job on a folder of files", _add_run),
        (
            "backfill",
            "run a streaming job over a stored table, period by period",
            _add_backfill,
        ),
    ]:
        job_parsers = commands.add_parser(command, help=help_text)
        job_parsers = job_parsers.add_subparsers(metavar="JOB", required=True)
        for name, job in JOBS.items():
            add_arguments(
                job_parsers.add_parser(name, help=_get_help_summary(job)), job
            )

    result_parser = commands.add_parser(
        "result", help="read the tables of a streaming job"
    )
    result_parser.set_defaults(action=_read_result)
    result_parser.add_argument("job", choices=JOBS, metavar="JOB")
    result_parser.add_argument(
        "--output", required=True, help="folder of the job's tables"
    )
    _add_save_arg(result_parser)

    query_parsers = commands.add_parser(
        "query", help="run a query on a folder of tables"
    )
    query_parsers = query_parsers.add_subparsers(metavar="QUERY", required=True)
    for name, function in discover_queries().items():
        query_parser = query_parsers.add_parser(name, help=_get_help_summary(function))
        query_parser.set_defaults(action=_run_query, query=function)
        query_parser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        _add_save_arg(query_parser)

    _add_sync_args(
        commands.add_parser("sync", help="count a collection of a document database")
    )
    return parser
