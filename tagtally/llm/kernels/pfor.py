"""Patched frame-of-reference (PFOR) encoding of uint32 ids in independently decodable blocks.

Each block holds ``BLOCK_IDS`` ids; the last block is padded with its last id. Little-endian layout:

    u32     the block's minimum id, which is subtracted from every id
    u8      width: the number of bits needed for ``PERCENTILE`` percent of the differences
    u8      the number of exceptions (differences that need more bits)
    ...     the low bits of all differences, as ``width`` bit planes, least significant first
    ...     for each exception: its position in the block (u8) and its remaining high bits (u32)

Encoding is vectorized across blocks, using a matrix whose rows fit the largest possible block. A
mask selects which bytes of each row are stored.
"""

import numpy as np

from tagtally.llm.kernels.batches import concat_ranges

BLOCK_IDS = 128
PERCENTILE = 97

_MIN_FITTING_IDS = -(-BLOCK_IDS * PERCENTILE // 100)
_PLANE_BYTES = BLOCK_IDS // 8
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_BLOCK_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("count", "u1"),
        ("planes", "u1", (32, _PLANE_BYTES)),
        ("exceptions", _EXCEPTION_DTYPE, BLOCK_IDS - _MIN_FITTING_IDS),
    ]
)
_FIELD_OFFSETS = {name: field[1] for name, field in _BLOCK_DTYPE.fields.items()}


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array of ids, returning the encoded blocks and their sizes in bytes."""
    values = np.pad(ids, (0, -len(ids) % BLOCK_IDS), "edge").reshape(-1, BLOCK_IDS)
    blocks = np.zeros(len(values), _BLOCK_DTYPE)
    blocks["minimum"] = minimum = values.min(axis=1)
    differences = values - minimum[:, None]
    blocks["width"] = widths = np.frexp(
        np.sort(differences, axis=1)[:, _MIN_FITTING_IDS - 1]
    )[1]

    for plane in range(widths.max()):
        if plane % 8 == 0:
            byte_values = (differences >> plane).astype(np.uint8)
        blocks["planes"][:, plane] = np.packbits(byte_values & 1 << plane % 8).reshape(
            -1, _PLANE_BYTES
        )

    max_packable = ((1 << widths.astype(np.int64)) - 1).astype(np.uint32)
    rows, positions = np.nonzero(differences > max_packable[:, None])
    blocks["count"] = counts = np.bincount(rows, minlength=len(blocks))
    blocks["exceptions"]["place"][rows, concat_ranges(counts)] = positions
    blocks["exceptions"]["high"][rows, concat_ranges(counts)] = (
        differences[rows, positions] >> widths[rows]
    )

    byte_mask = _stored_byte_mask(widths, counts)
    return blocks.view(np.uint8)[byte_mask.ravel()].tobytes(), np.count_nonzero(
        byte_mask, axis=1
    )


def decode(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the ids in ``data``, which must be complete blocks starting at ``block_offsets``."""
    buffer = np.frombuffer(data, np.uint8)
    widths = buffer[block_offsets + _FIELD_OFFSETS["width"]].astype(np.int64)
    counts = buffer[block_offsets + _FIELD_OFFSETS["count"]].astype(np.int64)
    blocks = np.zeros(len(block_offsets), _BLOCK_DTYPE)
    blocks.view(np.uint8)[_stored_byte_mask(widths, counts).ravel()] = buffer

    values = np.zeros(len(blocks) * BLOCK_IDS, np.uint32)
    for shift in range(0, widths.max(), 8):
        byte_values = np.zeros(len(values), np.uint8)
        for bit in range(8):
            byte_values |= np.unpackbits(blocks["planes"][:, shift + bit]) * np.uint8(
                1 << bit
            )
        values |= byte_values.astype(np.uint32) << shift
    values = values.reshape(-1, BLOCK_IDS)

    rows = np.repeat(np.arange(len(blocks)), counts)
    exceptions = blocks["exceptions"][rows, concat_ranges(counts)]
    values[rows, exceptions["place"]] |= exceptions["high"] << widths[rows].astype(
        np.uint32
    )
    return (values + blocks["minimum"][:, None]).ravel()


def _stored_byte_mask(widths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    byte_offsets = np.arange(_BLOCK_DTYPE.itemsize, dtype=np.int16)
    planes_end = (_FIELD_OFFSETS["planes"] + widths * _PLANE_BYTES).astype(np.int16)
    exceptions_end = (
        _FIELD_OFFSETS["exceptions"] + counts * _EXCEPTION_DTYPE.itemsize
    ).astype(np.int16)
    in_exceptions = (byte_offsets >= _FIELD_OFFSETS["exceptions"]) & (
        byte_offsets < exceptions_end[:, None]
    )
    return (byte_offsets < planes_end[:, None]) | in_exceptions
