"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import GOLDEN_RATIO_64, flatten_column, hash_spans, mix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to slots 0 to n - 1, with no collisions or empty slots.

    Each key is hashed to a bucket. A non-negative displacement is the seed that hashes the bucket's
    keys to unique slots. A negative one is the bitwise complement of a singleton bucket's slot.
    """

    displacements: np.ndarray
    keys: pa.Array

    @classmethod
    def of(cls, keys: pa.Array) -> Self:
        """Build a perfect hash from distinct binary keys, assigning the largest buckets first."""
        size, hashes = len(keys), _hash_strings(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        buckets = (hashes % size).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        displacements = np.zeros(size, np.int64)
        slot_to_key = np.full(size, -1)

        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seeds = count()
            while len(pending):
                displacements[buckets[pending]] = next(seeds)
                slots = _hash_to_slots(
                    hashes[pending], displacements[buckets[pending]], size
                )
                collisions = (slot_to_key[slots] >= 0) | (np.bincount(slots)[slots] > 1)
                needs_retry = np.isin(buckets[pending], buckets[pending[collisions]])
                slot_to_key[slots[~needs_retry]] = pending[~needs_retry]
                pending = pending[needs_retry]

        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        displacements[buckets[singletons]], slot_to_key[free_slots] = (
            ~free_slots,
            singletons,
        )
        return cls(displacements, keys.take(slot_to_key))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a stored key."""
        size = len(self.keys)
        hashes = _hash_strings(strings)
        displacements = self.displacements[hashes % size]
        slots = np.where(
            displacements < 0,
            ~displacements,
            _hash_to_slots(hashes, displacements, size),
        )
        matches = pc.equal(self.keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(matches, slots, -1)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_column(strings, np.uint8)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64) % size).astype(
        np.int64
    )
