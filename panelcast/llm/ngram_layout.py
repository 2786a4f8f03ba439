"""Partitioning of a language model's n-grams into shards."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.arrays import counts_to_offsets
from panelcast.llm.tasks import map_slices
from panelcast.llm.vocabulary import BEGIN, END, Vocabulary

_MIN_GROUPS = 8


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards. Routing words are grouped round-robin; group g has `splits[g]` shards.

    Shards are numbered by fold, then by group, then by split. N-grams are shuffled in stages, each
    of which partitions them into at most `fan_out` ranges of a fold's shards.
    """

    splits: np.ndarray
    fan_out: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        vocabulary: Vocabulary,
        order: int,
        target_shards: int,
        fan_out: int,
    ) -> Self:
        """Allocate about `target_shards` shards to groups in proportion to their share of the text."""
        if fan_out < 2:
            raise ValueError(
                f"N-grams cannot reach their shards with a fan-out of {fan_out}"
            )
        num_groups = max(_MIN_GROUPS, target_shards)
        splits = np.ones(num_groups, np.int64)

        def count_by_group(batch: pa.RecordBatch) -> pa.RecordBatch:
            _, routing = vocabulary.ngrams(batch["text"], 2)[0]
            counts = np.bincount((routing % num_groups).view(np.int64))
            return pa.record_batch(
                {"group": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        if order > 2 and target_shards > 1:
            partial_counts = map_slices(
                texts.select("text"), count_by_group, "group long, n long"
            )
            group, n = (
                column.to_numpy()
                for column in partial_counts.groupBy("group").sum("n").toArrow()
            )
            splits[group] = np.maximum(1, n / n.sum() * target_shards)
        return cls(splits, fan_out)

    @cached_property
    def _firsts(self) -> np.ndarray:
        return counts_to_offsets(self.splits)

    @property
    def groups(self) -> int:
        """The number of routing word groups."""
        return len(self.splits)

    @property
    def shards(self) -> int:
        """The number of shards per fold."""
        return int(self._firsts[-1])

    def strides(self) -> list[int]:
        """Return the number of shards per range after each shuffle stage, ending with 1."""
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def homes(self, routing: np.ndarray, preceding: np.ndarray | int = 0) -> np.ndarray:
        """Return the shard of each context within its fold."""
        groups = (routing % self.groups).view(np.int64)
        return self._firsts[groups] + (
            preceding % self.splits[groups].view(np.uint64)
        ).view(np.int64)

    def word_homes(self, ids: np.ndarray) -> np.ndarray:
        """Return the first shard of the group that applies each word's unigram probability."""
        return self.homes(np.where(ids == END, BEGIN, ids))

    def group_of(self, shard: int) -> int:
        """Return the routing word group that a shard belongs to."""
        return int(np.searchsorted(self._firsts, shard % self.shards, side="right")) - 1

    def siblings(self, shard: int) -> range:
        """Return all shards in the same fold and group as `shard`, including itself."""
        group = self.group_of(shard)
        fold_start = shard - shard % self.shards
        return range(*(fold_start + self._firsts[group : group + 2]))
