import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagtally.llm import decontamination
from tagtally.llm.decontamination import drop_contaminated, find_contamination, winnow
from tagtally.llm.queries import contamination_report
from tagtally.llm.sql import CONTAMINATION_REPORT_SQL
from tagtally.llm.text import words
from tagtally.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_no_python_udfs,
    generate_text,
    table,
)
from tests.support import assert_rows, get_final_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def test_fingerprints_are_sparse_and_cover_each_window_once(spark):
    fingerprints = winnow(
        table(spark, [(1, generate_text(0, 3000))]).select(
            words("text").alias("words")
        ),
        10,
    )
    assert_no_python_udfs(fingerprints)
    window_ranges = sorted(fingerprints.select("first", "last").collect())
    assert [n for first, last in window_ranges for n in range(first, last + 1)] == list(
        range(2991)
    )
    assert len(window_ranges) < 3000 / 3


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_text("item", 30).split()
    rows = [
        (1, f"x {' '.join(item_words[3:13])} x"),
        (2, f"x {' '.join(item_words[3:12])} x {' '.join(item_words[13:22])}"),
        (3, f"{', '.join(item_words[:12])} {' '.join(item_words[20:])} x Short-ITEM!"),
        (4, f"{generate_text(4, 50_000)} {' '.join(item_words)}"),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (10, " ".join(item_words)),
        (9, "short item"),
        (8, None),
        (7, "?!"),
        (None, "row twice"),
    ]
    documents = table(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)

    def make_spans(*bounds):
        return [{"start": start, "stop": stop} for start, stop in bounds]

    assert_rows(
        find_contamination(documents, benchmark).select("doc_id", "spans", "items"),
        [
            (1, make_spans((1, 11)), [10]),
            (3, make_spans((0, 22), (23, 25)), [9, 10]),
            (4, make_spans((50_000, 50_030)), [10]),
            (9005, make_spans((3, 5)), []),
        ],
    )
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [r for r in rows if r[0] not in (1, 3, 4, 9005)],
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_report_matches_sql_for_repetitive_text_and_varied_item_lengths(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B", "É", "rare"], [30, 20, 10, 1], k=n_words)
        )

    rows = [
        (n, make_repetitive_text(rng.randint(0, 60))) for n in range(200)
    ] + EDGE_CASE_ROWS
    items = [(n, make_repetitive_text(n)) for n in range(4, 25)] + [
        (1, "rare"),
        (100, "É É É"),
        (100, "É É É"),
    ]
    for name, id_column, records in (
        ("documents", "doc_id", rows),
        ("benchmark", "item_id", items),
    ):
        pq.write_table(
            pa.table(list(zip(*records)), [id_column, "text"]),
            tmp_path / f"{name}.parquet",
        )
    report = contamination_report(spark, str(tmp_path))
    assert_matches_sql(report, CONTAMINATION_REPORT_SQL, str(tmp_path))


def test_hot_phrase_uses_skew_join_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    candidates = spark.range(30_000).selectExpr(
        "id doc_id",
        "id text_hash",
        "0 start",
        "10 stop",
        "if(id % 3 = 0, id, 1) phrase",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with temporary_settings(spark, skew_join_settings):
        occurrences = decontamination._find_occurrences(
            candidates, spark.range(3).toDF("phrase")
        )
        assert "skew=true" in get_final_plan(occurrences)
        assert occurrences.count() == 20_001


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            table(spark, EDGE_CASE_ROWS), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "x")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_contamination_report_matches_sql(spark, small_dir):
    assert_matches_sql(
        contamination_report(spark, small_dir), CONTAMINATION_REPORT_SQL, small_dir
    )
