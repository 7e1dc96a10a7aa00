import zlib

import pytest
from pyspark.sql.functions import col, when

from tagtally.llm import language
from tagtally.llm.language import LanguageModel
from tagtally.llm.queries import language_report
from tagtally.llm.tables import read_table
from tests.llm.corpus import generate_text, read_rows, table
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string"

# Two synthetic languages with separate vocabularies.
LABELLED_ROWS = [(1, generate_text("a", 60), "aa"), (2, generate_text("b", 60), "bb")]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "leak").otherwise(col("lang"))
    documents = read_table(spark, medium_dir, "documents").withColumn(
        "lang", masked_lang
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    report = language_report(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in report if row.held_out) == sorted(held_out_ids)
    assert {row.lang_pred for row in report} <= {*labels.values(), "und"}
    assert all(0 <= row.score <= 1 for row in report)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in report) <= 0.01 * len(report)


def test_rejects_non_alphabetic_and_unknown_language_text(spark):
    invalid_rows = [
        (3, None, "cc"),
        (4, "12 34", "dd"),
        (5, generate_text("c", 60), None),
    ]
    model = LanguageModel.fit(
        table(spark, [*LABELLED_ROWS, *LABELLED_ROWS, *invalid_rows], SCHEMA)
    )
    assert sorted(model.dictionaries) == ["aa", "bb"]

    expected = [
        (generate_text("b", 20), "bb", False),
        (generate_text("b", 20), "bb", False),
        (
            f"{generate_text('b', 3)} {'1234 ' * 50_000} {generate_text('a', 40)}",
            "aa",
            False,
        ),
        ("совсем другой язык", "aa", True),
        ("12 + 34 😀", "und", True),
        ("", "und", True),
        (None, "und", True),
    ]
    predictions = model.identify(table(spark, [(None, row[0]) for row in expected]))
    assert_rows(predictions.select("text", "lang_pred", "rejected"), expected)
    assert {row.score for row in predictions.filter("lang_pred = 'und'").collect()} == {
        0
    }


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = [(n, generate_text(n, 20), "aa") for n in range(50)]
    model = LanguageModel.fit(table(spark, rows, SCHEMA), sample_documents=5)
    assert len(model.dictionaries["aa"].split()) == 5 * 20
    assert model == LanguageModel.fit(
        table(spark, rows[::-1] * 3, SCHEMA), sample_documents=5
    )


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(table(spark, [], SCHEMA))
    predictions = model.identify(table(spark, [(1, "some words")]))
    assert_rows(
        predictions.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )
    assert model.identify(table(spark, [])).count() == 0


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        LanguageModel.fit(table(spark, LABELLED_ROWS, SCHEMA))
