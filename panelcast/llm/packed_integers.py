"""Compact encoding of unsigned integer arrays for shuffles, optimized for mostly small values."""

import numpy as np
import pyarrow as pa
import zstandard

PACKED_SQL_TYPE = "array<array<binary>>"
PACKED_ARROW_TYPE = pa.list_(pa.list_(pa.binary()))

_ESCAPE = 255
# Short coincidental matches cost more than they save, so rely on entropy coding for compression.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "min_match": 7, "hash_log": 8}


def pack(*columns: np.ndarray) -> list[list[bytes]]:
    """Compress each column into byte planes: one byte per value, then the bytes of escaped values."""
    settings = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compress = zstandard.ZstdCompressor(compression_params=settings).compress
    packed = []
    for values in columns:
        large = values.compress(values >= _ESCAPE).astype("<u8")
        byte_width = (int(large.max(initial=0)).bit_length() + 7) // 8
        planes = large.view(np.uint8).reshape(-1, 8).T[:byte_width]
        small = np.minimum(values, _ESCAPE).astype(np.uint8)
        packed.append([compress(plane.tobytes()) for plane in (small, *planes)])
    return packed


def unpack(packed: list[list[bytes]]) -> list[np.ndarray]:
    """Decode the output of `pack` into columns of unsigned 64-bit integers."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = []
    for column in packed:
        small, *planes = (
            np.frombuffer(decompress(plane), np.uint8) for plane in column
        )
        values = small.astype(np.uint64)
        escaped = np.flatnonzero(small == _ESCAPE)
        values[escaped] = sum(
            plane.astype(np.uint64) << 8 * i for i, plane in enumerate(planes)
        )
        columns.append(values)
    return columns


def packed_length(column: list[bytes]) -> int:
    """Return the number of values in a packed column."""
    return zstandard.frame_content_size(column[0])
