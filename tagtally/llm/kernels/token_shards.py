"""Reader and writer for token id shard files. Little-endian layout:

...     the concatenated token ids of all documents, encoded in blocks (see ``pfor``)
i64[]   the byte offset of each block, followed by the end offset of the last block
...     per document: i64 document id, u8 null flag (1 if the id is null), i64 end token offset
i64     the number of blocks
i64     the number of documents
8 bytes ``MAGIC``
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext

from tagtally.llm.kernels import pfor
from tagtally.llm.kernels.batches import (
    Batches,
    lengths_to_offsets,
    iter_rows,
    iter_slices,
)
from tagtally.llm.kernels.resident import CachedBroadcast

MAGIC = b"PFORIDS1"

_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("end", "<i8")])

_SLICE_BYTES = 1 << 22
_READ_IDS = 1 << 19


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop URI, which uses ``s3a://`` and is unescaped."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Streams documents to a shard file, buffering token ids until they fill a block."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_uri(uri)
        self._stream = filesystem.open_output_stream(path)
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.documents = self.ids = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["id"], entries["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
        entries["end"] = self.ids + np.cumsum(lengths)
        self._documents.append(entries)
        self.documents += len(entries)
        self.ids += len(token_ids)

        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def close(self) -> None:
        self._write_blocks(self._waiting)
        block_offsets = lengths_to_offsets(np.concatenate(self._block_sizes))
        self._stream.write(block_offsets.astype("<i8").tobytes())
        self._stream.write(np.concatenate(self._documents).tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, len(block_offsets) - 1, self.documents, MAGIC)
        )
        self._stream.close()

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, sizes = pfor.encode(token_ids)
            self._stream.write(data)
            self._block_sizes.append(sizes)


class ShardReader:
    """Random-access reader for a shard file. Does not require Spark. Use as a context manager."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_uri(uri)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = self._file.read_at(
            struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0)
        )
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError(f"{uri} is not a complete file of token ids")
        num_blocks, num_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (num_blocks + 1)
        document_bytes = _DOCUMENT_DTYPE.itemsize * num_documents
        metadata = self._file.read_at(
            index_bytes + document_bytes, footer_offset - index_bytes - document_bytes
        )
        self._block_starts = np.frombuffer(metadata[:index_bytes], "<i8")
        entries = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(entries["id"].copy(), mask=entries["is_null"].copy())
        self.bounds = np.append(0, entries["end"])

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``. Document n is ``[bounds[n], bounds[n + 1])``."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(
                f"no ids from {start} to {stop} in a file of {self.bounds[-1]}"
            )
        first_block = start // pfor.BLOCK_IDS
        block_offsets = self._block_starts[
            first_block : (stop - 1) // pfor.BLOCK_IDS + 2
        ]
        data = self._file.read_at(
            block_offsets[-1] - block_offsets[0], block_offsets[0]
        )
        base_offset = first_block * pfor.BLOCK_IDS
        return pfor.decode(data, block_offsets[:-1] - block_offsets[0])[
            start - base_offset : stop - base_offset
        ]


def write_shards(
    batches: Batches, folder: str, encoder: CachedBroadcast, end_id: int, shard_ids: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to shards of about ``shard_ids`` tokens and yield shard metadata.

    File names are unique to each task attempt, so attempts cannot overwrite each other's output.
    """
    partition_id = TaskContext.get().partitionId()
    offset = 0
    slices = iter_slices(batches, "text", min(_SLICE_BYTES, shard_ids))
    for shard_index, first_batch in enumerate(slices):
        filename = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.ids"
        writer = ShardWriter(f"{folder}/{filename}")
        for batch in chain([first_batch], slices):
            token_ids, lengths = encoder.value.encode(batch["text"])
            writer.add(
                batch["doc_id"],
                np.insert(token_ids, np.cumsum(lengths), end_id),
                lengths + 1,
            )
            if writer.ids >= shard_ids:
                break
        writer.close()
        counts = {"n_documents": writer.documents, "n_tokens": writer.ids}
        yield pa.RecordBatch.from_pylist(
            [{"file": filename, "task": partition_id, "offset": offset, **counts}]
        )
        offset += writer.ids


def read_shards(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Read each listed ``file`` and yield the ``doc_id``, ``start`` and ``ids`` of its documents."""
    for shard_row in iter_rows(batches):
        with ShardReader(f"{folder}/{shard_row['file']}") as reader:
            batch_starts = np.unique(
                reader.bounds[:-1] // _READ_IDS, return_index=True
            )[1]
            for doc_start, doc_stop in pairwise([*batch_starts, len(reader.doc_ids)]):
                bounds = reader.bounds[doc_start : doc_stop + 1]
                token_ids = reader.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
                byte_offsets = (4 * (bounds - bounds[0])).astype(np.int32)
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_start:doc_stop],
                        "start": shard_row["start"] + bounds[:-1],
                        "ids": pa.Array.from_buffers(
                            pa.binary(), doc_stop - doc_start, buffers
                        ),
                    }
                )
