import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtally.llm import repeats
from tagtally.llm.kernels.suffixes import build_lcp_array, build_suffix_array
from tagtally.llm.queries import repeat_removal
from tagtally.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_rows, table
from tests.support import assert_rows


def brute_force_remove_repeats(rows, length: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by counting all byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 20, b"\0" * 9]), min_size=1
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    suffixes = sorted(text[i:] for i in range(len(text)))
    suffix_array = build_suffix_array(text)
    assert [text[i:] for i in suffix_array] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, 30).tolist() == [
        min(n, 30) for n in lcp_lengths
    ]


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in "ab"
    )
    at_threshold = at_threshold[:400]
    below_threshold = below_threshold[:399]
    passage = generate_text("c", 150)
    rows = [
        (1, f"1{at_threshold}1"),
        (2, f"2{at_threshold}2{below_threshold}2"),
        (3, f"3{below_threshold}3"),
        (4, f"é{passage}é {generate_text(4, 90)} ©{passage}è"),
        (5, "z" * 400),
        (6, "y" * 401),
        (7, "ab" * 3000),
        (8, at_threshold[:200]),
        (9, at_threshold[200:]),
        (
            10,
            f"{generate_text(10, 30_000)} {generate_text(11, 80)} {generate_text(12, 30_000)}",
        ),
        (None, generate_text(11, 80)),
        (13, generate_text(13, 80)),
        (13, generate_text(13, 80)),
        (13, generate_text(14, 80)),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = remove_repeats(table(spark, rows)).select("doc_id", "removed", "kept")
    assert_rows(cleaned_df, brute_force_remove_repeats(rows, 400))


@pytest.mark.parametrize("length", [12, 50])
def test_matches_brute_force_when_anchors_span_shards(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1)
    rng = random.Random(length)
    passage = generate_text(0, 20)[: length - 3]

    def make_noise() -> str:
        return "".join(rng.choices("abcdefg", k=rng.randint(0, 15)))

    rows = [(n, make_noise() + passage + make_noise()) for n in range(300)]
    cleaned_df = remove_repeats(table(spark, rows), length, part_segments=8)
    assert_rows(
        cleaned_df.select("doc_id", "removed", "kept"),
        brute_force_remove_repeats(rows, length),
    )


def test_empty_input_produces_no_rows(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_repeat_removal_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    sizes = [len(text.encode()) for _, text in rows]
    assert_rows(
        repeat_removal(spark, small_dir),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for size, (doc_id, spans, kept_bytes) in zip(
                sizes, brute_force_remove_repeats(rows, 400)
            )
        ],
    )
