"""Kernels for finding duplicate byte windows: anchoring, per-shard search and cross-shard merge."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tagtally.llm.kernels.batches import (
    Batches,
    sliding_8byte_windows,
    iter_groups,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
    iter_slices,
)
from tagtally.llm.kernels.suffixes import build_lcp_array, build_suffix_array

# Caps the segment size. Only periodic text keeps the same anchor for more windows than this.
MAX_SEGMENT_WINDOWS = 1024

# Text is hashed in chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_SLICE_BYTES = 1 << 22
_HASH_BASE = 0x9E3779B97F4A7C15

# One distinct window of a shard, used as input to the cross-shard merge.
_ENTRY_DTYPE = np.dtype([("digest", "S16"), ("segment", "<i8"), ("offset", "<u2")])

# Sentinel segment id for an entry whose window is already a known duplicate.
_SETTLED = -1

# Each row is either a range of duplicate windows in a segment or a sorted run of entries.
FINDINGS_SCHEMA = pa.schema(
    {"segment": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    | {"anchor": pa.int64(), "range": pa.int32(), "run": pa.binary()}
)


def anchor_segments(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into segments of consecutive windows that share an ``anchor``.

    Each segment has a ``start`` offset and a ``windows`` count. Only a ``periodic`` segment can
    contain the same window twice.
    """
    for batch in iter_slices(batches, "text", _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        chunks = _iter_anchor_changes(b"".join(texts), length)
        changes, anchors, recurrences = map(np.concatenate, zip(*chunks, strict=True))

        starts = np.union1d(changes, text_offsets[:-1])
        rows = np.searchsorted(text_offsets[:-1], starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], text_offsets[-1]), text_offsets[rows + 1] - length + 1
        )
        split_counts = np.maximum(-(-(stops - starts) // MAX_SEGMENT_WINDOWS), 0)
        starts = (
            np.repeat(starts, split_counts)
            + concat_ranges(split_counts) * MAX_SEGMENT_WINDOWS
        )
        stops = np.minimum(np.repeat(stops, split_counts), starts + MAX_SEGMENT_WINDOWS)

        parent_rows = batch.drop_columns("text").take(np.repeat(rows, split_counts))
        yield pa.record_batch(
            dict(zip(parent_rows.column_names, parent_rows.columns, strict=True))
            | {
                "anchor": anchors[np.searchsorted(changes, starts, side="right") - 1],
                "start": (starts - np.repeat(text_offsets[rows], split_counts)).astype(
                    np.int32
                ),
                "windows": (stops - starts).astype(np.int32),
                "periodic": np.searchsorted(recurrences, starts)
                < np.searchsorted(recurrences, stops),
            }
        )


def _iter_anchor_changes(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor change positions, new anchors and anchor recurrences of each chunk.

    A recurrence is a window whose first n-gram is both its own anchor and the next window's,
    meaning the n-gram occurs twice. There is always one between two equal windows of a segment.
    """
    previous_anchor = None
    for start in range(0, len(text) - length + 1, _CHUNK_BYTES):
        chunk = text[start : start + _CHUNK_BYTES + length - 1]
        ngram_hashes, ngram_size = _hash_ngrams(chunk, length // 3)
        anchors = ngram_hashes
        for _ in range((length - ngram_size).bit_length()):
            span = len(ngram_hashes) - len(anchors)
            step = min(span + 1, length - ngram_size - span)
            anchors = np.minimum(anchors[:-step], anchors[step:])

        differs = anchors[1:] != anchors[:-1]
        changes = np.flatnonzero(np.append(anchors[0] != previous_anchor, differs))
        recurrences = np.flatnonzero(
            (ngram_hashes[: len(anchors)] == anchors) & np.append(~differs, True)
        )
        yield start + changes, anchors[changes].view(np.int64), start + recurrences
        previous_anchor = anchors[-1]


def _hash_ngrams(text: bytes, max_size: int) -> tuple[np.ndarray, int]:
    """Return the n-gram hashes and the n-gram size, which doubles from 8 up to ``max_size``."""
    hashes = splitmix64_finalize(sliding_8byte_windows(text)[:-8])
    size = 8
    while 2 * size <= max_size:
        multiplier = np.uint64(pow(_HASH_BASE, size // 8, 1 << 64))
        hashes = hashes[:-size] * multiplier + hashes[size:]
        size = 2 * size
    return hashes, size


def search_shards(
    batches: Batches, length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group segments into shards, search each shard and yield ``FINDINGS_SCHEMA`` batches.

    The input must be sorted by ``anchor`` and ``part``. A part is never split across shards.
    """
    shard, size = [], 0
    for part in iter_groups(batches, "anchor", "part"):
        for segment in part:
            shard.append(segment)
            size += len(segment["bytes"])
        if size >= shard_bytes:
            yield from _search_shard(shard, length)
            shard, size = [], 0
    if shard:
        yield from _search_shard(shard, length)


def _search_shard(segments: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate window ranges, then sorted runs for its multi-part anchors.

    Windows are equal if their suffixes are adjacent in the suffix array and share a prefix of
    ``length`` bytes.
    """
    segments_by_content: dict[bytes, list[dict]] = {}
    for segment in segments:
        segments_by_content.setdefault(segment["bytes"], []).append(segment)
    segment_groups = list(segments_by_content.values())
    text = b"".join(segments_by_content)
    sizes = np.array([len(content) for content in segments_by_content])

    suffix_array = build_suffix_array(text)
    window_ranks = np.empty(len(text), np.int32)
    window_ranks[suffix_array] = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length
    )

    group_ids = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    offsets = concat_ranges(sizes - length + 1)
    positions = lengths_to_offsets(sizes)[group_ids] + offsets
    window_ranks = window_ranks[positions]
    weights = np.array([len(group) for group in segment_groups])[group_ids]
    is_duplicate = np.bincount(window_ranks, weights)[window_ranks] > 1
    yield _to_findings_batch(
        {"segment": segment["segment"], "first": first, "last": last}
        for group_id, first, last in _iter_offset_ranges(
            group_ids[is_duplicate], offsets[is_duplicate]
        )
        for segment in segment_groups[group_id]
    )

    segment_ids, anchors, part_counts = (
        np.array([group[0][name] for group in segment_groups])
        for name in ("segment", "anchor", "parts")
    )
    for anchor, part_count in set(
        zip(anchors[part_counts > 1], part_counts[part_counts > 1], strict=True)
    ):
        windows = np.flatnonzero((anchors == anchor)[group_ids])
        windows = windows[np.unique(window_ranks[windows], return_index=True)[1]]
        run = np.empty(len(windows), _ENTRY_DTYPE)
        starts = positions[windows].tolist()
        run["digest"] = [
            xxhash.xxh3_128_digest(text[start : start + length]) for start in starts
        ]
        run["segment"] = np.where(
            is_duplicate[windows], _SETTLED, segment_ids[group_ids[windows]]
        )
        run["offset"] = offsets[windows]
        yield _to_findings_batch(
            _split_sorted_run(run[np.argsort(run["digest"])], anchor, part_count)
        )


def _split_sorted_run(run: np.ndarray, anchor: int, num_ranges: int) -> Iterator[dict]:
    """Partition a sorted run into equal-width digest ranges, the same for all an anchor's shards."""
    prefixes = run["digest"].astype("S4").view(">u4").astype(np.int64)
    range_ids, starts = np.unique(prefixes * num_ranges >> 32, return_index=True)
    for range_id, entries in zip(
        range_ids.tolist(), np.split(run, starts[1:]), strict=True
    ):
        yield {"anchor": anchor, "range": range_id, "run": entries.tobytes()}


def merge_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Find the windows that occur in more than one ``run`` of an (``anchor``, ``range``) group.

    Runs of similar size are merged as they arrive, so a window present in every shard is stored
    only once.
    """
    for rows in iter_groups(batches, "anchor", "range"):
        stack, duplicates = [], []
        for row in rows:
            stack.append(np.frombuffer(row["run"], _ENTRY_DTYPE).copy())
            while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
                stack.append(_merge(stack.pop(), stack.pop(), duplicates))
        while len(stack) > 1:
            stack.append(_merge(stack.pop(), stack.pop(), duplicates))
        if duplicates:
            entries = np.concatenate(duplicates)
            entries = entries[np.lexsort((entries["offset"], entries["segment"]))]
            yield _to_findings_batch(
                {"segment": segment, "first": first, "last": last}
                for segment, first, last in _iter_offset_ranges(
                    entries["segment"], entries["offset"]
                )
            )


def _merge(
    source: np.ndarray, target: np.ndarray, duplicates: list[np.ndarray]
) -> np.ndarray:
    """Merge two sorted runs by binary search, appending newly matched entries to ``duplicates``."""
    positions = np.searchsorted(target["digest"], source["digest"])
    in_both = target["digest"].take(positions, mode="clip") == source["digest"]
    matches = np.concatenate([source[in_both], target[positions[in_both]]])
    if len(new_duplicates := matches[matches["segment"] != _SETTLED]):
        duplicates.append(new_duplicates)
    target["segment"][positions[in_both]] = _SETTLED
    return np.insert(target, positions[~in_both], source[~in_both])


def _iter_offset_ranges(
    keys: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return (key, first offset, last offset) for each run of consecutive offsets within a key."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (offsets[1:] != offsets[:-1] + 1)
    columns = (
        keys[is_boundary[:-1]],
        offsets[is_boundary[:-1]],
        offsets[is_boundary[1:]],
    )
    return zip(*[column.tolist() for column in columns], strict=True)


def _to_findings_batch(rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), FINDINGS_SCHEMA)
