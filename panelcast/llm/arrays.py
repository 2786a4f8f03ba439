"""NumPy views of Arrow columns and vectorised helpers shared across operators.

Variable-length lists are stored as one flat array plus the `counts` of values per list.
"""

import numpy as np
import pyarrow as pa

# Lookup table by byte value for tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])
# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as a flat `dtype` array, plus its row offsets."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_column`: row i holds the bytes of `values[offsets[i]:offsets[i+1]]`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for all lists."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list modulo 2^64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[counts_to_offsets(counts)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_word_spans(
    byte_classes: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of runs of the same nonzero byte class, split at `breaks`."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[breaks] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    return boundaries[word_indices], boundaries[word_indices + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    windows = sliding_uint64_windows(data)
    heads = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(mix64(heads) + lengths.astype(np.uint64))

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tails) + offsets.astype(np.uint64) * GOLDEN_RATIO_64), tail_counts
    )
    return hashes
