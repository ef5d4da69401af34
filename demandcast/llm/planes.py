"""File format that stores token ids as compressed byte or bit planes with a trailing chunk index.

Ids are split into fixed-size blocks; only the last block of a file may be shorter. Each block is
transposed so that plane ``i`` holds byte (or bit) ``i`` of every 32-bit id, and each plane is
written as one zstandard frame. High-order planes are nearly constant and compress very well.

    chunk 0: plane 0, plane 1, ... | chunk 1 | ... | index | trailer

The index holds the 64-bit byte offset of every plane of every chunk, followed by its own offset.
The trailer layout is ``_TRAILER_FORMAT``. All integers are little-endian.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

ID_DTYPE = np.dtype("<u4")
BYTE_PLANES, BIT_PLANES = 4, 32
_MAGIC = b"IDPLANE1"
# Fields: total id count, ids per block, planes per block, magic bytes.
_TRAILER_FORMAT = "<QII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def to_planes(ids: np.ndarray, num_planes: int) -> np.ndarray:
    """Transpose ids into byte or bit planes, one row per plane, least significant first."""
    byte_planes = np.ascontiguousarray(
        ids.astype(ID_DTYPE).view(np.uint8).reshape(-1, ID_DTYPE.itemsize).T
    )
    if num_planes == BYTE_PLANES:
        return byte_planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)]
    )


def from_planes(planes: list[np.ndarray], count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from the output of ``to_planes``."""
    ids = np.zeros(count, ID_DTYPE)
    bits_per_plane = BIT_PLANES // len(planes)
    for index, plane in enumerate(planes):
        values = np.unpackbits(plane, count=count) if bits_per_plane == 1 else plane
        ids |= values.astype(ID_DTYPE) << (bits_per_plane * index)
    return ids


class PlaneWriter:
    """Writes token ids to a stream, buffering at most one block."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, num_planes: int):
        self._stream = stream
        self._block_ids = block_ids
        self._planes = num_planes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, ID_DTYPE)
        self._offsets = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any buffered ids, then write the index and trailer."""
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self.count, self._block_ids, self._planes, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in to_planes(block, self._planes):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Random-access reader that decodes only the chunks overlapping the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(0, index_end))
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.count, self._block_ids, self._planes, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        num_chunks = -(-self.count // self._block_ids)
        index_bytes = 8 * (num_chunks * self._planes + 1)
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._chunk = -1
        self._block = np.empty(0, ID_DTYPE)

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise ValueError(
                f"the file has {self.count} ids, not {start} to {start + count}"
            )
        ids, num_read = np.empty(count, ID_DTYPE), 0
        while num_read < count:
            chunk_index, offset = divmod(start + num_read, self._block_ids)
            part = self._decode(chunk_index)[offset : offset + count - num_read]
            ids[num_read : num_read + len(part)] = part
            num_read += len(part)
        return ids

    def _decode(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._chunk:
            offsets = self._offsets[chunk_index * self._planes :][
                : self._planes + 1
            ].tolist()
            compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frame_offsets = [offset - offsets[0] for offset in offsets]
            frames = (
                compressed[start:end]
                for start, end in zip(frame_offsets, frame_offsets[1:])
            )
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            count = min(self._block_ids, self.count - chunk_index * self._block_ids)
            self._chunk, self._block = chunk_index, from_planes(planes, count)
        return self._block
