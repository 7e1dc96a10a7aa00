import random
from itertools import combinations

import numpy as np
import pytest

from tagtally.llm.jaccard import (
    SketchScheme,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tagtally.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    tokenize_on_whitespace,
    read_rows,
    table,
)
from tests.support import assert_rows


def shingle_set(text, size: int = 5) -> frozenset:
    words = tokenize_on_whitespace(text)
    count = max(len(words) - size + 1, min(len(words), 1))
    return frozenset(tuple(words[start : start + size]) for start in range(count))


def brute_force_groups(rows) -> list[tuple]:
    sets = [shingle_set(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (doc_id, len(shingles), min({rows[n][0] for n in group} - {None}, default=None))
        for (doc_id, _), shingles, group in zip(rows, sets, groups)
    ]


def brute_force_link_counts(sets, threshold_percent: int = 80) -> list[int]:
    return [
        (
            sum(100 * len(a & b) >= threshold_percent * len(a | b) for b in sets) - 1
            if a
            else 0
        )
        for a in sets
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build large clusters above and below the Jaccard threshold, plus boilerplate-heavy texts."""
    rng = random.Random(0)
    texts = [replace_words(generate_text("tight", 150), 1, n) for n in range(80)]
    texts += [
        replace_words(generate_text("loose", 130), rng.randint(1, 3), n)
        for n in range(120)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, rng.randint(3, 25))}"
        for n in range(120)
    ]
    texts += [generate_text("growing", count) for count in range(1, 80, 3)] + [
        generate_text("copy", 40)
    ] * 30
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_hamming_distance_and_differing_blocks_never_exceed_symmetric_difference():
    scheme = SketchScheme()
    for seed in range(200):
        text = generate_text(seed, 20 + seed)
        left, right = (
            scheme.shingles(t.encode())
            for t in (text, replace_words(text, seed % 5, seed))
        )
        difference, band = len(np.setxor1d(left, right)), scheme.bands(len(left))[-1]
        hamming = np.bitwise_count(
            scheme.sketch(left, band) ^ scheme.sketch(right, band)
        ).sum()
        blocks = [
            set(scheme.block_keys(shingles, band)[0]) for shingles in (left, right)
        ]
        assert hamming <= difference and len(blocks[0] - blocks[1]) <= difference


def test_groups_match_brute_force_at_threshold_across_size_bands_and_edge_cases(spark):
    long_text = generate_text("long", 40_000)
    rows = [(1, "Short TEXT"), (2, "short\ttext\n"), (3, "short"), (4, "É"), (5, "é")]
    rows += [
        (6, long_text),
        (7, replace_words(long_text, 800, 0)),
        (8, "a " * 99),
        (9, "a " * 5),
        (10, "a " * 4),
    ]
    rows += [
        (None, generate_text(11, 50)),
        (11, generate_text(11, 51)),
        *EDGE_CASE_ROWS,
    ]
    for size in (4, 8, 28, 32, 60, 64, 104, 128, 512):
        counts = {"at": size * 5 // 4, "below": size * 5 // 4 + 1}
        for seed, count in counts.items():
            for n_shingles in (size, count):
                rows.append((len(rows), generate_text(f"{seed}{size}", n_shingles + 4)))
    groups = near_duplicate_groups(table(spark, rows))
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id"), brute_force_groups(rows)
    )


def test_groups_match_brute_force_with_small_chunks(spark):
    rows = make_near_duplicate_corpus()
    groups = near_duplicate_groups(table(spark, rows), chunk_sets=8)
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id"), brute_force_groups(rows)
    )


@pytest.mark.parametrize("scheme", [SketchScheme(), SketchScheme(words=2, percent=55)])
def test_join_returns_each_link_between_distinct_sets_once(spark, scheme):
    rows = make_near_duplicate_corpus()
    sets = [shingle_set(text, scheme.words) for _, text in rows]
    class_ids = {shingles: sets.index(shingles) for shingles in sets}
    join_result = jaccard_join(table(spark, rows), scheme, chunk_sets=40)

    counts = brute_force_link_counts(sets, scheme.percent)
    assert_rows(
        join_result.classes,
        [
            (n, len(shingles), class_ids[shingles], counts[n])
            for n, shingles in enumerate(sets)
        ],
    )
    assert_rows(
        join_result.links,
        [
            (class_ids[a], class_ids[b], len(a & b) / len(a | b))
            for a, b in combinations(class_ids, 2)
            if 100 * len(a & b) >= scheme.percent * len(a | b)
        ],
    )


def test_counts_links_per_row_including_null_and_duplicate_ids(spark):
    text = generate_text(0, 100)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (1, replace_words(text, 1, 0)),
        (2, generate_text(1, 100)),
    ]
    rows += EDGE_CASE_ROWS
    counts = brute_force_link_counts([shingle_set(text) for _, text in rows])
    classes = jaccard_join(table(spark, rows)).classes
    assert_rows(
        classes.select("doc_id", "n_links"),
        [(row[0], n) for row, n in zip(rows, counts)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    null_id_text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 0)),
        (2, replace_words(text, 1, 1)),
        (None, text),
    ]
    rows += [
        (None, null_id_text),
        (None, replace_words(null_id_text, 1, 0)),
        *EDGE_CASE_ROWS,
    ]
    documents = table(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected_ids = [2, None, 9001, 9002, 9003, None, 9004, 9004, 9005]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert_rows(near_duplicates(spark, small_dir), brute_force_groups(rows))
