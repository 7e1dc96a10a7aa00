import math
import random
from collections import Counter, defaultdict

import pytest

from tagtally.llm.kernels.pivotal import round_node
from tagtally.llm.mixing import apply_mix, named_weights, plan_mix, cyclic_weights
from tagtally.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    tokenize_on_whitespace,
    read_rows,
    table,
)
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_by_source: dict, targets: dict) -> None:
    assert plan_by_source.keys() == targets.keys()
    for source, rows in plan_by_source.items():
        source_size = sum(row.size for row in rows)
        sampling_rate = targets[source] / source_size if source_size else 0
        for row in rows:
            assert (row.source_size, row.target) == (
                source_size,
                pytest.approx(targets[source]),
            )
            assert row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_rounding_preserves_weighted_sum_and_expected_values():
    fractions = [0.1, 0.5, 0.8, 0.3, 1.0, 0.6]
    word_counts = [10, 300, 7, 55, 0, 120]
    means = [0.0] * len(word_counts)
    for seed in range(4000):
        rows = [
            {"lot": seed, "fraction": f, "words": w}
            for f, w in zip(fractions, word_counts)
        ]
        rounded = [row["fraction"] for row in round_node(rows, 0)]
        assert sum(0 < fraction < 1 for fraction in rounded) <= 1
        assert math.sumprod(rounded, word_counts) == pytest.approx(
            math.sumprod(fractions, word_counts)
        )
        means = [mean + fraction / 4000 for mean, fraction in zip(means, rounded)]
    assert means == pytest.approx(fractions, abs=0.03)


def test_multilevel_rounding_meets_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400
        + ["Z"] * 90
        + ["é"] * 3
        + ["😀"] * 40
        + ["\uffee"] * 60
        + [None] * 80
    )
    rows = [
        (n, generate_text(n, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "hot") for row in EDGE_CASE_ROWS] + [(7000, None, "wordless")]
    documents = table(spark, rows, SCHEMA)

    plan = plan_mix(documents, cyclic_weights([1, 2, 3]), fan_in=8)
    plan_by_source = defaultdict(list)
    for row in plan.collect():
        plan_by_source[row.source].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    assert_meets_targets(plan_by_source, expected_targets(rows))
    assert {row.copies for row in plan_by_source["é"]} == {3}

    repartitioned_plan = plan_mix(
        documents.repartition(5), cyclic_weights([1, 2, 3]), fan_in=8
    )
    assert_rows(repartitioned_plan, [tuple(row) for row in plan.collect()])


def test_named_weights_drop_and_upsample_documents(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (None, long_text, "a"),
        (2, f"{long_text} " * 3, None),
    ]
    documents = table(spark, rows, SCHEMA)
    mixed_df = apply_mix(documents, plan_mix(documents, named_weights({"a": 1})))
    assert_rows(
        mixed_df.select("doc_id", "copy"),
        [(1, 0), (1, 0), (1, 1), (1, 1), (None, 0), (None, 1)],
    )


def test_empty_input_produces_empty_plan(spark):
    assert plan_mix(table(spark, [], SCHEMA), cyclic_weights([1])).count() == 0


def test_source_mix_query_meets_targets(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text", "source")
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    plan_by_source = defaultdict(list)
    for row in source_mix(spark, small_dir).collect():
        assert row.taken == row.size * row.copies
        plan_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert_meets_targets(plan_by_source, expected_targets(rows))
