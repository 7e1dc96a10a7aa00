"""Utilities for slicing streams of Arrow batches and viewing their columns as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Rows are converted to Python objects in chunks of about this many bytes.
_CHUNK_BYTES = 1 << 20


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict."""
    for batch in batches:
        step = max(1, batch.num_rows * _CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def iter_groups(batches: Batches, *keys: str) -> Iterator[Iterator[dict]]:
    """Yield groups of consecutive rows with equal ``keys``. Input must be sorted by those keys."""
    return (rows for _, rows in groupby(iter_rows(batches), itemgetter(*keys)))


def iter_slices(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. A larger value gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the ``lengths`` of contiguous segments to start offsets, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sliding_8byte_windows(text: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset from 0 through ``len(text)``."""
    return np.ndarray(len(text) + 1, dtype, text + bytes(8), strides=(1,))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
