"""Pivotal rounding of the sampling fractions in one node of a reduction tree."""

import random
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa

from tagtally.llm.kernels.batches import Batches, iter_groups

_BATCH_ROWS = 10_000


def apply_pivotal_step(first: dict, second: dict, random_value: float) -> None:
    """Transfer weight between two rows in place so that at least one ``fraction`` becomes 0 or 1.

    The sum of ``fraction * words`` is preserved. ``random_value``, uniform on [0, 1), picks the
    direction, with probabilities that preserve the expected value of both fractions.
    """

    def get_transfer_limits(donor: dict, receiver: dict) -> tuple[float, float]:
        return (
            donor["fraction"] * donor["words"],
            (1 - receiver["fraction"]) * receiver["words"],
        )

    forward = min(get_transfer_limits(first, second))
    backward = min(get_transfer_limits(second, first))
    donor, receiver = (
        (first, second)
        if random_value * (forward + backward) < backward
        else (second, first)
    )
    available, capacity = get_transfer_limits(donor, receiver)
    donor["fraction"] = max(available - capacity, 0.0) / donor["words"]
    receiver["fraction"] = 1 - max(capacity - available, 0.0) / receiver["words"]


def round_node(rows: list[dict], level: int) -> list[dict]:
    """Round all but at most one fraction to 0 or 1, seeded by ``level`` and the first ``lot``."""
    rng = random.Random(f"{level} {rows[0]['lot']}")
    fractional_rows = []
    for row in rows:
        fractional_rows = [r for r in (*fractional_rows, row) if 0 < r["fraction"] < 1]
        if len(fractional_rows) == 2:
            apply_pivotal_step(*fractional_rows, rng.random())
    return rows


def round_nodes(
    batches: Batches, level: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply ``round_node`` to each (``source``, ``node``) group of the sorted batches."""
    nodes = iter_groups(batches, "source", "node")
    rounded = (row for rows in nodes for row in round_node(list(rows), level))
    for rows in batched(rounded, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(rows), schema)
