"""Tests that top-N weighted sums, which read only part of each list, match a full aggregation."""

import random
from collections import Counter

from tagtally.operators import top_sums as module
from tests.support import assert_rows


def test_top_n_weighted_sums_match_full_aggregation(spark, monkeypatch):
    monkeypatch.setattr(module, "PAGE_TAGS", 4)
    rng = random.Random(1)
    tag_values = {
        source: {f"t{tag}": rng.random() ** 4 for tag in rng.sample(range(200), size)}
        for source, size in enumerate(range(3, 123, 2))
    }
    # The "low" tag ranks last in each of these 30 sources, but first once they are summed.
    for source in range(60, 90):
        tag_values[source] = {
            f"own {source} {tag}": 1 + rng.random() for tag in range(50)
        }
        tag_values[source]["low"] = 0.5
    weights = {
        item: {source: rng.random() for source in rng.sample(range(61), 1 + item % 12)}
        for item in range(80)
    }
    weights |= {80: dict.fromkeys(range(60, 90), 1.0), 81: {0: 1.0}, 82: {999: 1.0}}
    excluded = {
        (item, f"t{tag}") for item in range(0, 80, 3) for tag in range(0, 200, 2)
    }

    expected = []
    for item, source_weights in weights.items():
        scores = Counter()
        for source, weight in source_weights.items():
            scores.update(
                {
                    tag: weight * value
                    for tag, value in tag_values.get(source, {}).items()
                }
            )
        top_tags = [
            tag for tag, _ in scores.most_common() if (item, tag) not in excluded
        ][:5]
        expected += [(item, rank, tag) for rank, tag in enumerate(top_tags, 1)]
    assert (80, 1, "low") in expected

    def to_dataframe(nested_dict, *columns):
        rows = [
            (key, *entry)
            for key, entries in nested_dict.items()
            for entry in entries.items()
        ]
        return spark.createDataFrame(rows, columns).coalesce(1)

    actual = module.top_n_weighted_sums(
        to_dataframe(weights, "item", "source", "weight"),
        to_dataframe(tag_values, "source", "tag", "value"),
        5,
        spark.createDataFrame(sorted(excluded), ["item", "tag"]).coalesce(1),
    )
    assert_rows(actual, expected)
