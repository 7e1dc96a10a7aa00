"""Shingling, parity sketches and pairwise Jaccard comparison within tiles of shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tagtally.llm.kernels.batches import (
    Batches,
    iter_groups,
    lengths_to_offsets,
    splitmix64_finalize,
    iter_slices,
)

# A block holds about two shingles, so with this many bits they rarely collide and cancel out.
BLOCK_BITS = 16

# Maximum set size in the first size band. The limit doubles with each subsequent band.
FIRST_BAND = 32

_SLICE_BYTES = 1 << 22
_WORD_WEIGHT = np.uint64(0x9E3779B97F4A7C15)

LINKS_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SketchScheme:
    """Sketches sets of ``words``-word shingles for a Jaccard similarity threshold of ``percent``.

    Matching sets differ in at most ``distance`` shingles. Each shingle flips one bit in one sketch
    block, so ``distance`` also bounds the number of bits and blocks in which the sketches differ.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity is from 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles.

        A text with fewer than ``words`` words is treated as a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        count = max(len(word_hashes) - self.words + 1, min(len(word_hashes), 1))
        hashes = word_hashes[:count]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = hashes * _WORD_WEIGHT + word_hashes[offset : offset + count]
        hashes = np.sort(splitmix64_finalize(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def distance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of ``size`` and a matching set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands to sketch a set in. Pairs are compared in the smaller set's band."""
        if not size:
            return range(0)
        return range(
            _get_size_band(math.ceil(size * self.percent / 100)),
            _get_size_band(size) + 1,
        )

    def blocks(self, band: int) -> int:
        """Return the block count: about twice as many as may differ, for a choice of join keys."""
        return 8 * (self.distance(FIRST_BAND << band) // 4 + 1)

    def spare(self, band: int) -> int:
        """Return the number of blocks beyond ``distance`` that the prefilter checks."""
        return 1 + self.blocks(band) // 16

    def block_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the block join keys, by descending shingle count, and the non-empty block count.

        A key is the XOR of the block's shingle hashes, mixed with the block id. Like the sketch it
        is a parity, but 64 bits wide to avoid collisions between blocks of unrelated sets.
        """
        num_blocks = self.blocks(band)
        counts = np.bincount(
            _bucket_shingles(shingles, num_blocks), minlength=num_blocks
        )
        prefix_xors = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles)]
        )
        boundary_xors = prefix_xors[lengths_to_offsets(counts)]
        block_ids = np.arange(band << 32, (band << 32) + num_blocks, dtype=np.uint64)
        keys = boundary_xors[1:] ^ boundary_xors[:-1] ^ block_ids * _WORD_WEIGHT
        return keys[np.argsort(-counts, kind="stable")].view(
            np.int64
        ), np.count_nonzero(counts)

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the parity of each bit's shingle count, packed into 64-bit words."""
        num_bits = self.blocks(band) * BLOCK_BITS
        return np.packbits(
            np.bincount(_bucket_shingles(shingles, num_bits), minlength=num_bits) & 1
        ).view(np.uint64)


def _get_size_band(size: int) -> int:
    return ((size - 1) // FIRST_BAND).bit_length()


def _bucket_shingles(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of ``num_buckets`` equal-width buckets."""
    return (shingles >> np.uint64(33)).astype(np.int64) * num_buckets >> 31


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *arrays])
    )


def profile_texts(batches: Batches, scheme: SketchScheme) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and largest blocks' ``keys``.

    All sets use the same block ordering, so matching sets share at least ``needed`` of these keys.
    """
    for batch in iter_slices(batches, "text", _SLICE_BYTES):
        sizes = []
        digests = []
        keys = []
        min_shared_keys = []
        for text in batch["text"].to_pylist():
            shingles = scheme.shingles(text)
            bands, distance = scheme.bands(len(shingles)), scheme.distance(
                len(shingles)
            )
            prefix_keys = [
                scheme.block_keys(shingles, band)[0][: distance + scheme.spare(band)]
                for band in bands
            ]
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            keys.append(np.concatenate([np.empty(0, np.int64), *prefix_keys]))
            min_shared_keys.append(scheme.spare(bands.start))
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("keys", _to_list_array(keys))
            .append_column("needed", pa.array(min_shared_keys, pa.int32()))
        )


def shingle_texts(batches: Batches, scheme: SketchScheme) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its hashed ``shingles``."""
    for batch in iter_slices(batches, "text", _SLICE_BYTES):
        shingles = [
            scheme.shingles(text).tobytes() for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingles, pa.binary())
        )


def list_blocks(batches: Batches, scheme: SketchScheme) -> Iterator[pa.RecordBatch]:
    """Yield the block ``keys`` and the number to join on (``probes``) for each set and ``band``.

    Empty blocks have the same keys in all sets, so they are included only when there are too few
    non-empty blocks.
    """
    for batch in iter_slices(batches, "shingles", _SLICE_BYTES):
        nodes, bands, probes, keys = [], [], [], []
        for row in batch.to_pylist():
            shingles = np.frombuffer(row["shingles"], np.uint64)
            for band in scheme.bands(len(shingles)):
                block_keys, num_nonempty = scheme.block_keys(shingles, band)
                nodes.append(row["node"])
                bands.append(band)
                probes.append(scheme.distance(len(shingles)) + 1)
                keys.append(block_keys[: max(num_nonempty, probes[-1])])
        columns = {
            "node": nodes,
            "band": bands,
            "probes": probes,
            "keys": _to_list_array(keys),
        }
        yield pa.record_batch(columns)


def link_tiles(
    batches: Batches, scheme: SketchScheme, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the matching pairs in each tile as ``LINKS_SCHEMA`` batches.

    If ``spanning`` is set, emit only links that join two separate connected components.
    """
    links = []
    for rows in iter_groups(batches, "leader", "band", "host_chunk", "guest_chunk"):
        links.extend(_find_tile_links(list(rows), scheme, spanning))
        if len(links) >= 10_000:
            yield pa.RecordBatch.from_pylist(links, LINKS_SCHEMA)
            links = []
    yield pa.RecordBatch.from_pylist(links, LINKS_SCHEMA)


def _find_tile_links(
    rows: list[dict], scheme: SketchScheme, spanning: bool
) -> Iterator[dict]:
    """Compare the sets in ``host_chunk`` with those in ``guest_chunk``, possibly the same chunk.

    Exact Jaccard similarity is computed only for pairs whose sketches are close enough in Hamming
    distance to allow a match.
    """
    is_self_join = rows[0]["host_chunk"] == rows[0]["guest_chunk"]
    rows.sort(key=lambda row: row["chunk"] != row["host_chunk"])
    num_left = (
        len(rows) - 1
        if is_self_join
        else sum(row["chunk"] == row["host_chunk"] for row in rows)
    )
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.stack(
        [scheme.sketch(shingles, rows[0]["band"]) for shingles in shingle_sets]
    )
    roots = np.array([row["root"] for row in rows])

    for left in range(num_left):
        right_start = left + 1 if is_self_join else num_left
        candidates = right_start + np.flatnonzero(roots[right_start:] != roots[left])
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        max_hamming = (
            (sizes[left] + sizes[candidates])
            * (100 - scheme.percent)
            // (100 + scheme.percent)
        )
        for right in candidates[hamming <= max_hamming].tolist():
            if roots[right] == roots[left]:
                continue
            intersection = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            union = len(shingle_sets[left]) + len(shingle_sets[right]) - intersection
            if 100 * intersection >= scheme.percent * union:
                low, high = sorted((rows[left]["node"], rows[right]["node"]))
                yield {"one": low, "other": high, "similarity": intersection / union}
                if spanning:
                    roots[roots == roots[right]] = roots[left]
