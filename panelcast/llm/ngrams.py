"""N-grams of 64-bit word ids, dictionary-encoded as small integers for fast sorting and packing."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelcast.llm.arrays import counts_to_offsets, find_run_offsets
from panelcast.llm.vocabulary import NUM_SHORT_IDS


@dataclass(frozen=True)
class Ngrams:
    """Encoded n-grams. Row k of `words` holds the word k positions from the end of each n-gram.

    Short ids are stored as is, and `NUM_SHORT_IDS + n` encodes the nth of the sorted `long_ids`.
    """

    long_ids: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Dictionary-encode rows of word ids."""
        long_positions = np.flatnonzero(ids >= NUM_SHORT_IDS)
        words = ids.astype(np.uint32, order="C")
        long_ids, codes = np.unique(ids.take(long_positions), return_inverse=True)
        words.put(long_positions, NUM_SHORT_IDS + codes)
        return cls(long_ids, words)

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the parts in order, merging their dictionaries."""
        long_ids = collect_long_ids(parts)
        offsets = counts_to_offsets([part.words.shape[1] for part in parts])
        words = np.empty((len(parts[0].words), offsets[-1]), np.uint32)
        for part, target in zip(parts, np.hsplit(words, offsets[1:-1])):
            target[:] = part.numbered_by(long_ids)
        return cls(long_ids, words)

    def ids(self, row: int | slice = slice(None)) -> np.ndarray:
        """Decode the word ids of one row, or of all rows by default."""
        ids = self.words[row].astype(np.uint64)
        is_long = self.words[row] >= NUM_SHORT_IDS
        ids[is_long] = self.long_ids[ids[is_long] - NUM_SHORT_IDS]
        return ids

    def numbered_by(self, long_ids: np.ndarray) -> np.ndarray:
        """Re-encode `words` against the given sorted `long_ids`. Missing ids get the next free code."""
        words = self.words.copy()
        long_positions = np.flatnonzero(self.words >= NUM_SHORT_IDS)
        codes = NUM_SHORT_IDS + find_sorted_indices(long_ids, self.long_ids)
        words.put(
            long_positions, codes.take(words.take(long_positions) - NUM_SHORT_IDS)
        )
        return words

    def sort_keys(self) -> np.ndarray:
        """Return integer keys that sort n-grams by context (nearest word first), then by last word."""
        base = NUM_SHORT_IDS + len(self.long_ids)
        keys = np.zeros(self.words.shape[1], np.int64)
        for row in (*self.words[1:], self.words[0]):
            if (int(keys.max(initial=0)) + 1) * base > 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys *= base
            keys += row
        return keys

    def summed(self, counts: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the sorted distinct n-grams and the total count of each."""
        keys = self.sort_keys()
        order = argsort_keys(keys)
        starts = find_run_offsets(keys[order])[:-1]
        del keys
        sums = np.add.reduceat(counts[order], starts)
        order = order[starts]
        return type(self)(self.long_ids, self.words.take(order, axis=1)), sums


# Sorted n-grams of one order, and the count of each.
Counts = tuple[Ngrams, np.ndarray]


def collect_long_ids(parts: Sequence[Ngrams]) -> np.ndarray:
    """Return the sorted distinct long ids across all parts."""
    ids = np.sort(
        np.concatenate([np.zeros(0, np.uint64), *(part.long_ids for part in parts)])
    )
    return ids[find_run_offsets(ids)[:-1]]


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative keys in ascending order.

    When there is room, each index is packed into the low bits of its key and the packed values are
    sorted directly. This is several times faster than `np.argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    order = np.left_shift(keys, index_bits, dtype=np.int64)
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices
