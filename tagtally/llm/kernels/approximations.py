"""Build, scan and refine the quantized vector approximations of an index block."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagtally.llm.kernels.batches import Batches, concat_ranges

# Number of quantization cells per dimension, chosen so that two components fit in one byte.
CELLS = 16

# Bounds are widened by this fraction of their terms' magnitude to allow for floating-point error.
_ROUNDING_TOLERANCE = 2.0**-36


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    rows[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(lengths)] = (
        vectors.flatten()
    )
    return rows[:, :width]


@dataclass(frozen=True)
class Approximations:
    """A block's quantized vectors (``cells``) and per-cell value bounds (``lows``, ``highs``)."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Approximations":
        """Quantize each dimension into equal-frequency cells."""
        count, width = vectors.shape
        boundaries = np.sort(vectors, axis=0)[np.arange(1, CELLS) * count // CELLS]
        cells = sum((vectors >= boundary).astype(np.uint8) for boundary in boundaries)
        lows, highs = np.zeros((2, CELLS, width), np.int64)
        indices = (cells, np.arange(width))
        lows[indices] = highs[indices] = vectors
        np.minimum.at(lows, indices, vectors)
        np.maximum.at(highs, indices, vectors)
        return cls(cells, lows, highs)

    def stored(self) -> dict[str, bytes]:
        packed = self.cells[:, 0::2] << 4 | self.cells[:, 1::2]
        return {
            "cells": packed.tobytes(),
            "limits": np.stack([self.lows, self.highs]).tobytes(),
        }

    @classmethod
    def load(cls, block: dict) -> "Approximations":
        lows, highs = np.frombuffer(block["limits"], np.int64).reshape(2, CELLS, -1)
        packed = np.frombuffer(block["cells"], np.uint8)
        cells = np.stack([packed >> 4, packed & 15], axis=1).reshape(-1, lows.shape[1])
        return cls(cells, lows, highs)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair."""
        indices = (self.cells, np.arange(self.cells.shape[1]))
        lows = self.lows[indices].astype(float)
        highs = self.highs[indices].astype(float)
        radii = (highs - lows) / 2 + _ROUNDING_TOLERANCE * np.maximum(
            np.abs(lows), np.abs(highs)
        )
        queries = queries.astype(float)
        midpoint = queries @ ((lows + highs) / 2).T
        margin = np.abs(queries) @ radii.T
        return np.ceil(midpoint - margin), np.floor(midpoint + margin)


def build_block(rows: pa.Table) -> pa.Table:
    """Pack a block's ``rows`` into one row, storing approximations and exact vectors separately."""
    vector_lists = rows["vector"].combine_chunks()
    max_length = vector_lists.value_lengths().to_numpy().max()
    vectors = to_matrix(vector_lists, max(2, max_length + max_length % 2))
    block = {
        "block": rows["block"][0].as_py(),
        "rows": rows["row"].to_numpy().tobytes(),
        **Approximations.of(vectors).stored(),
        "ids": rows["vec_id"].to_numpy().tobytes(),
        "vectors": vectors.tobytes(),
    }
    return pa.Table.from_pylist([block])


def _iter_tiles(batches: Batches) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Yield each row's ``queries`` and the block to search, taken from its remaining columns."""
    for batch in batches:
        for i, queries in enumerate(batch["queries"]):
            [block] = batch.slice(i, 1).drop_columns("queries").to_pylist()
            yield pa.RecordBatch.from_struct_array(queries.values), block


def _compute_score_bounds(
    queries: pa.RecordBatch, block: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query vectors and their score bounds, with self-matches set to ``-inf``."""
    approximations = Approximations.load(block)
    query_vectors = to_matrix(queries["vector"], approximations.cells.shape[1])
    lower, upper = approximations.bounds(query_vectors)
    is_self_match = queries["row"].to_numpy()[:, None] == np.frombuffer(
        block["rows"], np.int64
    )
    lower[is_self_match] = upper[is_self_match] = -np.inf
    return query_vectors, lower, upper


def scan_blocks(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Yield score bounds for each query and block.

    ``sure`` is a score that ``k`` vectors are guaranteed to reach, and ``best`` is the highest
    upper bound.
    """
    for queries, block in _iter_tiles(batches):
        _, lower, upper = _compute_score_bounds(queries, block)
        has_k_vectors = lower.shape[1] >= k
        thresholds = (
            np.partition(lower, -k, axis=1)[:, -k]
            if has_k_vectors
            else np.full(len(lower), -np.inf)
        )
        yield pa.record_batch(
            {
                "row": queries["row"],
                "block": np.full(len(thresholds), block["block"]),
                "sure": thresholds,
                "best": upper.max(axis=1),
            }
        )


def refine_blocks(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` per query and block, among vectors whose upper bound reaches ``sure``."""
    for queries, block in _iter_tiles(batches):
        ids = np.frombuffer(block["ids"], np.int64)
        exact_vectors = np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1)
        query_vectors, _, upper = _compute_score_bounds(queries, block)
        results = [
            _refine_top_k(query_vectors[i], upper[i], threshold, exact_vectors, ids, k)
            for i, threshold in enumerate(queries["sure"].to_pylist())
        ]
        counts = [top_k.shape[1] for top_k in results]
        top_ids, scores = np.hstack(results)
        yield pa.record_batch(
            {
                "row": np.repeat(queries["row"].to_numpy(), counts),
                "query_id": np.repeat(queries["vec_id"].to_numpy(), counts),
                "vec_id": top_ids,
                "score": scores,
            }
        )


def _refine_top_k(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    exact_vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top ``k`` ids and scores, scoring exact vectors by descending upper bound.

    The batch size doubles each iteration. The search stops once the next bound is below the kth
    best score.
    """
    candidates = np.flatnonzero((upper_bounds >= threshold) & np.isfinite(upper_bounds))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    top_k, batch_size = np.empty((2, 0), np.int64), k
    while len(candidates) and (
        top_k.shape[1] < k or upper_bounds[candidates[0]] >= top_k[1, -1]
    ):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        top_k = np.hstack([top_k, [ids[batch], exact_vectors[batch] @ query]])
        top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
    return top_k
