"""Run the three main jobs on a document store collection and write to the result collections."""

from contextlib import ExitStack

from tagtally.session import temporary_settings
from tagtally.sinks.batch_table import INITIAL_BATCH
from tagtally.sources.document_store import DocumentStore
from tagtally.sources.documents import FILES_PER_BATCH, RAW_SCHEMA, stream_documents
from tagtally.streaming.document_counts import (
    DeveloperJob,
    DocumentCountJob,
    PublisherJob,
    WordJob,
)
from tagtally.streaming.job import Locations, await_all

RESULT_COLLECTIONS = (
    "word_totals",
    "word_latest_period",
    "developer_totals",
    "publisher_totals",
)

DOCUMENTS_PER_FILE = 1_000_000


def sync_store(
    source: DocumentStore,
    collection: str,
    locations: Locations,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[DocumentCountJob]:
    """Aggregate the games in ``collection`` into ``locations.store`` and return the finished jobs.

    A database cursor cannot be shared or resumed, so the collection is first snapshotted to the
    output location in one parallel scan, and all three jobs stream from that snapshot. Each period
    consists of ``files_per_batch`` files of at most ``documents_per_file`` documents. When rerun
    with the same locations, an interrupted sync resumes from the same snapshot.
    """
    spark = locations.spark
    snapshot = locations.batch_table("collection_snapshot", RAW_SCHEMA)
    if snapshot.last_batch is None:
        write_settings = {"spark.sql.files.maxRecordsPerFile": str(documents_per_file)}
        with temporary_settings(spark, write_settings):
            snapshot.append(source.raw_documents(collection), INITIAL_BATCH)
    snapshot_path = snapshot.path_of(snapshot.parts()[0])
    documents = stream_documents(
        spark, snapshot_path, RAW_SCHEMA, files_per_batch=files_per_batch
    )

    jobs = [WordJob(locations), DeveloperJob(locations), PublisherJob(locations)]
    with ExitStack() as stack:
        queries_per_job = [
            stack.enter_context(job.running(documents, once=True)) for job in jobs
        ]
        await_all([query for queries in queries_per_job for query in queries])
    return jobs
