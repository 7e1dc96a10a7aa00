import pytest

from tagtally.llm import licenses
from tagtally.llm.license_templates import NOTICES, Template
from tagtally.llm.licenses import find_license_spans
from tagtally.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenize_words,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_rows

NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def test_report_finds_all_occurrences_of_common_license_names(
    spark, small_dir, tmp_path
):
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (5001, "MIT License"),
        (5001, "MIT License"),
        (
            None,
            "mit-license, MIT\nLICENSE mit mit license; General_Public License apache",
        ),
        (
            5002,
            "submit license, mit licensed, mİt license, general license, émit license",
        ),
        (5003, f"{generate_text(1, 60_000)} Apache License"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        words = tokenize_words(text)
        matches = [
            (start, label)
            for name, label in NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in matches]
        start_bounds = (min(starts, default=None), max(starts, default=None))
        return (
            doc_id,
            len(words),
            len(matches),
            *start_bounds,
            ",".join(sorted({label for _, label in matches})),
        )

    report = license_report(spark, str(tmp_path)).checkpoint()
    assert_rows(
        report.drop("labels", "score"), [build_expected_row(*row) for row in rows]
    )
    for row in report.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)


def test_matches_notice_with_inserted_and_deleted_words(spark):
    notice = tokenize_words(NOTICES[0].text)
    edited_notice = [*notice[:20], "by", "Example", "Ltd", *notice[20:45], *notice[47:]]
    halves_swapped = [*notice[36:], *notice[:36]]
    texts = [notice, edited_notice, notice[:25], halves_swapped, notice * 2]
    rows = [
        (n, f"{generate_text(n, 7)} {' '.join(text)} {generate_text(-n, 7)}")
        for n, text in enumerate(texts)
    ]

    n_words = len(notice)
    assert_rows(
        find_license_spans(table(spark, rows)).select(
            "doc_id", "label", "start", "stop", "score"
        ),
        [
            (0, "mit", 7, 7 + n_words, 1.0),
            (1, "mit", 7, 8 + n_words, (n_words - 2) / (n_words + 1)),
            (4, "mit", 7, 7 + n_words, 1.0),
            (4, "mit", 7 + n_words, 7 + 2 * n_words, 1.0),
        ],
    )


def test_supports_single_word_empty_and_overlapping_custom_templates(spark):
    templates = [
        Template("one", "Copyleft"),
        Template("none", "--"),
        Template("echo", "la la"),
    ]
    spans = find_license_spans(table(spark, [(1, "la la la COPYLEFT")]), templates)
    assert_rows(spans.select("label", "start"), [("echo", 0), ("echo", 1), ("one", 3)])


def test_returns_no_spans_without_documents_or_templates(spark):
    assert find_license_spans(table(spark, [])).count() == 0
    assert find_license_spans(table(spark, [(1, "MIT License")]), []).count() == 0


def test_batched_template_broadcasts_match_single_pass(spark, monkeypatch):
    documents = table(
        spark,
        [
            (n, f"{generate_text(n, 5)} {notice.text}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    single_pass_spans = find_license_spans(documents).collect()
    assert {span.label for span in single_pass_spans} == {
        notice.label for notice in NOTICES
    }

    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 1000)
    assert_rows(
        find_license_spans(documents), [tuple(span) for span in single_pass_spans]
    )


def test_rejects_templates_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 10)
    with pytest.raises(ValueError, match="in parts"):
        find_license_spans(table(spark, []))
