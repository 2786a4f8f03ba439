"""A size-bounded cache of token ids for recurring pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())
# Each lookup scans the whole cache, so use large batches of text to amortize the cost.
CACHE_SLICE_BYTES = 4 * 1024 * 1024


class PieceCache:
    """Caches token ids keyed by a piece's exact bytes, calling `encode` only on cache misses.

    Entries are stored in Arrow arrays, at about 40 bytes each. Above `max_bytes`, the least
    frequently used entries are evicted. Eviction affects performance but never results.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 40 * 1024 * 1024,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.float32)

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. `pieces` must contain distinct binary values."""
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._add(pieces.take(misses))
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return ids

    def _add(self, pieces: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode(pieces)])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.concatenate([self._uses, np.ones(len(pieces), np.float32)])

    def _forget(self) -> None:
        sizes = (
            pc.binary_length(self._pieces).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            by_frequency[np.cumsum(sizes[by_frequency] + 8) <= 0.75 * self._max_bytes]
        )
        self._pieces, self._ids = self._pieces.take(retained), self._ids.take(retained)
        # Decay the usage counts so the cache adapts as the corpus vocabulary changes.
        self._uses = 0.9 * self._uses[retained]


def concat_piece_ids(
    ids: pa.ListArray, piece_indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Assemble the token ids of each text from the ids of the distinct pieces.

    `piece_indices` indexes `ids` in text order, and `offsets` marks the text boundaries within it.
    """
    ordered_ids = ids.take(piece_indices)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(offsets), ordered_ids.values
    )
