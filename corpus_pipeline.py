"""Five-stage pipeline that converts raw documents to token ID files.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is the previous stage's output
and ``sf_dir`` is the directory of the corpus tables. All stages but the last return the columns of
``documents``; any other columns are dropped. Empty input produces empty output.

    spark-submit corpus_pipeline.py --data /data/corpus --output /data/tokens
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tagtally.llm.decontamination import drop_contaminated
from tagtally.llm.jaccard import drop_near_duplicates
from tagtally.llm.language import LanguageModel
from tagtally.llm.mixing import apply_mix, plan_mix
from tagtally.llm.queries import SOURCE_WEIGHTS, tokenize_and_audit
from tagtally.llm.tables import DOCUMENT_COLUMNS, read_documents, read_table
from tagtally.llm.token_files import require_empty_path
from tagtally.session import build_session
from tagtally.storage import ScratchTable, remove_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop any document it rejects.

    Null texts and texts with no letters are rejected. A null ``lang`` alone does not drop a row.
    """
    predictions = LanguageModel.fit(docs).identify(docs.select(*DOCUMENT_COLUMNS))
    return predictions.filter(~col("rejected")).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their ID."""
    plan = plan_mix(docs, SOURCE_WEIGHTS)
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan).select(*DOCUMENT_COLUMNS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including repeats, to token files; return their locations and checksums."""
    return tokenize_and_audit(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to ``output``, which must be a new or empty directory. If it is not
    given, a scratch directory is used.
    """
    if output:
        require_empty_path(spark, output)
    docs = read_documents(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        stage_kwargs = {"output": output} if stage is write_token_ids else {}
        table = ScratchTable(stage(spark, docs, sf_dir, **stage_kwargs))
        if previous_table:
            previous_table.remove()
        docs, previous_table = table.rows, table
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into files of token ids."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new or empty folder for the token files"
    )
    arguments = parser.parse_args(argv)
    try:
        audit_df = run(
            build_session("corpus pipeline"), arguments.data, arguments.output
        )
        doc_count, token_count = audit_df.agg(count("*"), F.sum("n_tokens")).first()
        print(
            f"{doc_count} documents and {token_count or 0} tokens in {arguments.output}"
        )
    finally:
        remove_scratch()


if __name__ == "__main__":
    main()
