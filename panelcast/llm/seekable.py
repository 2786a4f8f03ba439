"""Read and write token ID files in the Zstandard seekable format.

    one frame per document | skippable frame: index | skippable frame: seek table

The index stores the token ID width in bytes and each frame's document ID. The seek table stores
each frame's compressed size, decompressed size and checksum (the low 32 bits of the content's
XXH64). Any Zstandard decoder skips the last two frames and yields contiguous little-endian IDs.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from panelcast.llm.arrays import counts_to_offsets

# Magic numbers, flags and record layouts of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

# Index frame layout: a checksum of the rest, the bytes per token ID, then one record per document.
_INDEX_MAGIC = 0x184D2A50
_INDEX_RECORD = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class DamagedFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class TokenFileWriter:
    """Appends documents to a stream. The file is readable only after `finish`."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1) -> None:
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independently compressed frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the index and the seek table."""
        records = [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids]
        index = bytes([self._id_bytes]) + np.array(records, _INDEX_RECORD).tobytes()
        index_payload = _checksum(index).to_bytes(4, "little") + index
        self._write_frame(_skippable(_INDEX_MAGIC, index_payload), b"")
        footer = _FOOTER.pack(len(records) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(_skippable(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer))

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class TokenFileReader:
    """Loads a file's index and seek table, then reads frames on demand.

    `doc_ids` holds each frame's document ID, and `starts` holds each frame's token offset.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, self._sizes, self._checksums = self._seek_table().T
        self._offsets = counts_to_offsets(compressed_sizes).tolist()

        index_payload = self._stored(len(compressed_sizes) - 1)[
            _SKIPPABLE_HEADER.size :
        ]
        if _checksum(index_payload[4:]) != int.from_bytes(index_payload[:4], "little"):
            raise DamagedFile("The index does not match its checksum")
        self._id_bytes = index_payload[4]
        records = np.frombuffer(index_payload[5:], _INDEX_RECORD)
        self.doc_ids = pa.array(
            records["doc_id"].copy(), mask=records["is_null"].copy()
        )
        self.starts = counts_to_offsets(self._sizes[:-1] // self._id_bytes)

    def read(self, frame_index: int) -> np.ndarray:
        """Return a frame's token IDs, validating its size and checksum against the seek table."""
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise DamagedFile(f"Frame {frame_index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (
            self._sizes[frame_index],
            self._checksums[frame_index],
        ):
            raise DamagedFile(f"Frame {frame_index} does not match its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        if end < 0:
            raise DamagedFile("The file is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(self._file.read_at(_FOOTER.size, end))
        start = end - n_frames * _ENTRY.size
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not 0 < start < end:
            raise DamagedFile("The file does not end in a seek table")
        table = np.frombuffer(self._file.read_at(end - start, start), "<u4").reshape(
            n_frames, 3
        )
        if table[:, 0].sum() + _SKIPPABLE_HEADER.size != start:
            raise DamagedFile("The seek table does not match the size of the file")
        return table


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
