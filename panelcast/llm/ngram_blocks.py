"""Shuffle n-grams to their shards as compressed blocks, one block per row.

A block's overhead is only amortized if it holds many n-grams. A few megabytes of text can't fill a
block for each of thousands of shards, so n-grams are first partitioned into a few shard ranges. A
*relay* merges a range's blocks from many texts and repartitions them into narrower ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.arrays import find_run_offsets
from panelcast.llm.ngram_layout import ShardLayout
from panelcast.llm.ngrams import Counts, Ngrams
from panelcast.llm.packed_integers import (
    PACKED_ARROW_TYPE,
    PACKED_SQL_TYPE,
    packed_length,
    pack,
    unpack,
)
from panelcast.llm.tasks import map_batches, map_slices, release_memory
from panelcast.operators.skew import get_shuffle_partitions

# A block for a range of shards is keyed by the first shard in the range.
BLOCK_SCHEMA = f"shard int, block {PACKED_SQL_TYPE}"
PARTS_PER_SUM = 8

Block = list[list[bytes]]

_NGRAMS_PER_RELAY_BATCH = 400_000


@dataclass(frozen=True)
class ScoringRequest:
    """N-grams to score. Each column of `texts` holds the hash and size of an n-gram's source text."""

    texts: np.ndarray
    ngrams: Ngrams

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate requests in order."""
        ngrams = Ngrams.joined([part.ngrams for part in parts])
        return cls(np.hstack([part.texts for part in parts]), ngrams)

    @classmethod
    def unpacked(cls, block: Block) -> Self:
        """Deserialize a request from a block produced by `packed`."""
        (
            hashes,
            sizes,
            counts,
            id_deltas,
            routing_deltas,
            last,
            code_deltas,
            *earlier,
        ) = unpack(block)
        routing = np.cumsum(routing_deltas)[
            np.cumsum(code_deltas) % len(routing_deltas)
        ]
        ngrams = Ngrams(
            np.cumsum(id_deltas), np.array([last, routing, *earlier], np.uint32)
        )
        return cls(np.repeat([hashes, sizes], counts.view(np.int64), axis=1), ngrams)

    def packed(self) -> Block:
        """Serialize to a block, which compresses well if sorted by text and then by routing word."""
        text_offsets = find_run_offsets(*self.texts)
        last, routing, *earlier = self.ngrams.words
        distinct_routing, codes = _factorize_words(routing)
        code_deltas = np.diff(codes, prepend=0) % len(distinct_routing)
        dictionaries = map(_delta_encode, (self.ngrams.long_ids, distinct_routing))
        return pack(
            *self.texts[:, text_offsets[:-1]],
            np.diff(text_offsets),
            *dictionaries,
            last,
            code_deltas,
            *earlier,
        )


def route_blocks_to_shards(
    texts: DataFrame,
    layout: ShardLayout,
    build_blocks: Callable[[pa.RecordBatch, int], pa.RecordBatch],
    relay_blocks: Callable[[int, list[Block], int], pa.RecordBatch],
) -> DataFrame:
    """Route blocks through the layout's stages until each block targets a single shard.

    `build_blocks` creates blocks from text rows, and `relay_blocks` from a batch of one fold's
    blocks. Both take the number of shards per range as their last argument.
    """

    def relay_partition(
        stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for first_shard, block_batch in _batch_by_address(batches):
            yield relay_blocks(first_shard // layout.shards, block_batch, stride)

    num_partitions, (first_stride, *relay_strides) = (
        get_shuffle_partitions(texts.sparkSession),
        layout.strides(),
    )
    blocks = map_slices(
        texts, lambda batch: build_blocks(batch, first_stride), BLOCK_SCHEMA
    )
    for stride in relay_strides:
        # There may be fewer ranges than tasks, so salt each range by upstream partition id.
        num_relays = math.ceil(num_partitions * stride * layout.fan_out / layout.shards)
        salted = blocks.withColumn("relay", F.spark_partition_id() % num_relays)
        ordered = salted.repartition(
            num_partitions, "shard", "relay"
        ).sortWithinPartitions("shard")
        blocks = map_batches(ordered, partial(relay_partition, stride), BLOCK_SCHEMA)
    return blocks


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows lazily, so that only one block is copied at a time."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def blocks_to_record_batch(blocks: dict[int, Block]) -> pa.RecordBatch:
    """Convert blocks keyed by shard to a record batch."""
    shards = pa.array(list(blocks), pa.int32())
    packed = pa.array(blocks.values(), PACKED_ARROW_TYPE)
    return pa.record_batch({"shard": shards, "block": packed})


def batch_blocks(rows: Iterable[dict], ngrams_per_batch: int) -> Iterator[list[Block]]:
    """Batch the rows' blocks, flushing as soon as a batch reaches `ngrams_per_batch` n-grams."""
    blocks, num_ngrams = [], 0
    for row in rows:
        blocks.append(row["block"])
        num_ngrams += packed_length(row["block"][-1])
        if num_ngrams >= ngrams_per_batch:
            yield blocks
            blocks, num_ngrams = [], 0
    if blocks:
        yield blocks


def _factorize_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each word's index. Values are small, so need no sort."""
    is_present = np.zeros(words.max() + 1, bool)
    is_present.put(words, True)
    distinct = np.flatnonzero(is_present)
    codes = np.empty(len(is_present), np.int32)
    codes[distinct] = np.arange(len(distinct))
    return distinct, codes.take(words)


def _delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values.dtype.type(0))


def pack_counts(ngrams: Ngrams, counts: np.ndarray) -> Block:
    """Pack sorted n-grams and their counts, delta-encoding a word when its sort prefix repeats."""
    columns = []
    same_prefix = np.ones(len(counts), bool)
    for words in (*ngrams.words[1:], ngrams.words[0]):
        deltas = _delta_encode(words)
        columns.append(np.where(same_prefix, deltas, words))
        same_prefix &= deltas == 0
    return pack(counts, _delta_encode(ngrams.long_ids), *columns)


def unpack_counts(block: Block) -> Counts:
    """Decode the n-grams and counts from a block produced by `pack_counts`."""
    counts, id_deltas = unpack(block[:2])
    words = np.empty((len(block) - 2, len(counts)), np.uint32)
    is_run_start = np.zeros(len(counts), bool)
    is_run_start[0] = True
    for row, column in zip((*words[1:], words[0]), block[2:]):
        deltas = unpack([column])[0].astype(np.uint32)
        starts = np.flatnonzero(is_run_start)
        np.cumsum(deltas, dtype=np.uint32, out=row)
        row -= np.repeat(row[starts] - deltas[starts], np.diff(starts, append=len(row)))
        is_run_start |= _delta_encode(row) != 0
    return Ngrams(np.cumsum(id_deltas), words), counts.view(np.int64)


def aggregate_shard_counts(
    blocks: DataFrame, layout: ShardLayout, num_folds: int, num_parts: int
) -> DataFrame:
    """Aggregate counts into one block per shard, with its sibling count in `siblings`.

    Uses a tree aggregation with `num_parts` leaves to limit skew from frequent words.
    """

    def sum_blocks(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        total = added(unpack_counts(block.as_py()) for block in table["block"])
        num_siblings = pa.array([len(layout.siblings(shard))], pa.int32())
        row = blocks_to_record_batch({shard: pack_counts(*total)})
        return pa.table(row).append_column("siblings", num_siblings)

    schema = f"{BLOCK_SCHEMA}, siblings int"
    while num_parts > 1:
        grouped = blocks.withColumn("part", F.spark_partition_id() % num_parts).groupBy(
            "shard", "part"
        )
        blocks = grouped.applyInArrow(sum_blocks, schema)
        num_parts = math.ceil(num_parts / PARTS_PER_SUM)
    return group_by_shard(blocks, num_folds * layout.shards).applyInArrow(
        sum_blocks, schema
    )


def group_by_shard(blocks: DataFrame, num_shards: int) -> GroupedData:
    """Group blocks by shard, distributing the shards evenly across partitions."""
    num_partitions = min(num_shards, get_shuffle_partitions(blocks.sparkSession))
    return blocks.repartitionById(num_partitions, "shard").groupBy("shard")


def added(parts: Iterable[Counts]) -> Counts:
    """Sum partial counts by n-gram, releasing the inputs first to free memory for the sort."""
    ngrams, counts = zip(
        *((part, n.astype(np.min_scalar_type(n.max()))) for part, n in parts)
    )
    ngrams = Ngrams.joined(ngrams)
    counts = np.concatenate(counts, dtype=np.int64)
    release_memory()
    return ngrams.summed(counts)


def _batch_by_address(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[Block]]]:
    """Yield bounded batches of blocks per shard key. The input must be sorted by `shard`."""
    for first_shard, rows in groupby(iter_rows(batches), lambda row: row["shard"]):
        for blocks in batch_blocks(rows, _NGRAMS_PER_RELAY_BATCH):
            yield first_shard, blocks
