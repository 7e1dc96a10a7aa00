import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tagtally.llm.tables import DOCUMENT_COLUMNS
from tagtally.llm.token_files import read_token_files
from tagtally.storage import materialize
from tests.llm.corpus import replace_words, read_rows, table
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def write_corpus(spark, small_dir, tmp_path):
    def write(rows) -> str:
        table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        shutil.copyfile(
            f"{small_dir}/benchmark.parquet", tmp_path / "benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_expected_injected_documents(
    spark, small_dir, write_corpus, tmp_path
):
    rows = read_rows(small_dir, "documents", *DOCUMENT_COLUMNS)
    english_words = sorted(
        {word for row in rows if row[2] == "en" for word in row[1].split()}
    )
    clean_texts = [" ".join(english_words[start::70]) for start in range(4)]
    [(benchmark_text,), *_] = read_rows(small_dir, "benchmark", "text")
    injected_docs = {
        1000: None,
        1001: "1 2 3",
        1002: clean_texts[0],
        1003: clean_texts[0],
        1004: replace_words(clean_texts[0], 1, 0),
        1005: f"{clean_texts[1]} {benchmark_text}",
        1006: clean_texts[2],
        None: clean_texts[3],
    }
    rows += [(doc_id, text, None, None, None) for doc_id, text in injected_docs.items()]
    data_dir = write_corpus([*rows, (1006, clean_texts[2], None, None, None)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
        assert name == "token_ids" or tuple(docs.columns) == DOCUMENT_COLUMNS

    assert injected_docs.keys() - id_counts["language_id"].keys() == {1000, 1001}
    assert injected_docs.keys() & id_counts["near_duplicates"].keys() == {
        1002,
        1005,
        1006,
        None,
    }
    assert injected_docs.keys() & id_counts["decontamination"].keys() == {
        1002,
        1006,
        None,
    }
    assert set(id_counts["near_duplicates"].values()) == {1}
    assert len(id_counts["decontamination"]) > 0.7 * len(rows)
    assert id_counts["source_mix"].keys() < id_counts["decontamination"].keys()
    assert set(id_counts["source_mix"].values()) == {1, 2, 3}
    assert id_counts["token_ids"] == id_counts["source_mix"]

    output_dir = str(tmp_path / "tokens")
    assert set(corpus_pipeline.run(spark, data_dir, output_dir).collect()) == set(
        docs.collect()
    )
    expected_offsets = [tuple(row) for row in docs.select("doc_id", "start").collect()]
    assert_rows(
        read_token_files(spark, output_dir).select("doc_id", "start"), expected_offsets
    )


def test_fails_fast_on_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier.ids").touch()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path / "no tables"), str(tmp_path))


def test_pipeline_handles_empty_corpus(spark, write_corpus):
    result = corpus_pipeline.run(spark, write_corpus([]))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.count() == 0
