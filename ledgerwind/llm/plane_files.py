"""File format for token ids, with byte-plane or bit-plane compression and chunk-level random access.

Ids are split into fixed-size chunks. Each chunk is transposed into planes holding the same byte or bit of every id,
and each plane is one Zstandard frame. With a small vocabulary, the high-order planes compress to almost nothing.

    frames           the planes of chunk 0, then those of chunk 1, ...
    chunk index      per chunk: byte offset, CRC-32 of the ids, size of each frame
    document index   per document: document id, non-null flag, token count
    footer           chunk index offset, token count, document count, ids per chunk, bits per plane, magic bytes

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from ledgerwind.llm.arrays import prefix_sums
from ledgerwind.llm.tokens import ID_TYPE

_MAGIC = b"LWPLANE1"
_FOOTER = struct.Struct("<QQQII8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk size and plane width of a file. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    chunk_ids: int = 65_536
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                f"planes have 1 or 8 bits and chunks at least one id: {self}"
            )

    @property
    def index_entry(self) -> np.dtype:
        num_planes = 8 * ID_TYPE.itemsize // self.plane_bits
        return np.dtype(
            [("offset", "<u8"), ("crc32", "<u4"), ("frame_bytes", "<u4", (num_planes,))]
        )

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        byte_planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        if self.plane_bits == 8:
            return list(byte_planes)
        return [
            np.packbits(plane >> bit & 1) for plane in byte_planes for bit in range(8)
        ]

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for plane_index, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to a stream, buffering only the current partial chunk and the two indexes."""

    def __init__(
        self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 1
    ) -> None:
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = np.empty(0, ID_TYPE)
        self._chunks = []
        self._documents = []
        self.n_tokens = self.n_documents = 0

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(plane) for plane in self._layout.to_planes(ids)
        ]
        self._chunks.append(
            (self._stream.tell(), zlib.crc32(ids), [len(frame) for frame in frames])
        )
        self._stream.write(b"".join(frames))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        )
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes())
        self.n_tokens += len(ids)
        self.n_documents += len(doc_ids)
        ids = np.concatenate([self._pending, ids])
        chunk_size = self._layout.chunk_ids
        *full_chunks, self._pending = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in full_chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk(self._pending)
        layout = self._layout
        index_offset = self._stream.tell()
        footer = _FOOTER.pack(
            index_offset,
            self.n_tokens,
            self.n_documents,
            layout.chunk_ids,
            layout.plane_bits,
            _MAGIC,
        )
        self._stream.write(
            b"".join(
                [
                    np.array(self._chunks, layout.index_entry).tobytes(),
                    *self._documents,
                    footer,
                ]
            )
        )


class PlaneReader:
    """Random-access reader for token ids. Document ``doc_ids[i]`` covers the range ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete file of token planes")
        index_offset, self.n_tokens, n_documents, chunk_size, plane_bits, _ = (
            _FOOTER.unpack(footer)
        )
        self._file = file
        self._layout = PlaneLayout(chunk_size, plane_bits)
        self._decompressor = zstandard.ZstdDecompressor()

        index_bytes = file.read_at(file.size() - index_offset, index_offset)
        self._chunks = np.frombuffer(
            index_bytes, self._layout.index_entry, -(-self.n_tokens // chunk_size)
        )
        documents = np.frombuffer(
            index_bytes, _DOCUMENT_DTYPE, n_documents, self._chunks.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = prefix_sums(documents["n_tokens"])

    def _read_chunk(self, chunk_number: int) -> np.ndarray:
        offset, expected_crc32, frame_sizes = self._chunks[chunk_number]
        compressed = np.frombuffer(
            self._file.read_at(int(frame_sizes.sum()), int(offset)), np.uint8
        )
        frames = np.split(compressed, prefix_sums(frame_sizes)[1:-1])
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        chunk_size = self._layout.chunk_ids
        ids = self._layout.from_planes(
            planes, min(chunk_size, self.n_tokens - chunk_number * chunk_size)
        )
        if zlib.crc32(ids) != expected_crc32:
            raise ValueError(f"chunk {chunk_number} is damaged")
        return ids

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that contain them."""
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._read_chunk(chunk_number)
            for chunk_number in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[start % chunk_size :][
            : end - start
        ]
