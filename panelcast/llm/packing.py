"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools of bounded
size, so every pool follows the corpus's length distribution, and each pool is packed by one task.
Packing uses only the chunk lengths; the token ids are joined back afterwards.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.llm.arrays import build_binary_column, counts_to_offsets, concat_ranges
from panelcast.llm.documents import select_texts
from panelcast.llm.memo import CACHE_SLICE_BYTES
from panelcast.llm.tasks import map_slices
from panelcast.llm.tokenizing import DocumentEncoder
from panelcast.operators.ordering import OrderedGroups
from panelcast.sources.code import ship_package
from panelcast.sources.scratch import materialize_parquet

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a max segment tree.

    Leaf r stores r if some sequence has exactly r free positions, and 0 otherwise. Each internal
    node stores the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, remaining: int) -> None:
        """Register a sequence with `remaining` free positions."""
        self._by_room[remaining].append(sequence_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for `length` as (sequence id, remaining capacity), or return None."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node if tree[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        sequence_id = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit (sequence id, offset) for each length, in input order."""
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"Cannot place {length} tokens in a sequence of {capacity}"
            )
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
        yield sequence_id, capacity - remaining


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into chunks with `doc_id`, `piece`, `start`, `length` and binary `ids`.

    A document that fits in a sequence produces one chunk. Any longer document is split into
    full-size chunks, with the remainder in the first chunk. Null or empty text produces a chunk
    containing only the end token. Rows with null or duplicate ids are treated as separate
    documents. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"A sequence cannot hold {capacity} tokens")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder_bc.value.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        chunk_idx = concat_ranges(0, counts)
        ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": build_binary_column(token_ids, counts_to_offsets(lengths)),
            }
        )

    return map_slices(
        select_texts(docs), chunk_batch, _PIECE_SCHEMA, slice_bytes=CACHE_SLICE_BYTES
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_size: int = 50_000
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and an `offset` in that sequence.

    Each pool of about `pool_size` chunks leaves roughly one partially filled sequence. Ties in
    length are broken by document id and chunk number, and duplicate rows are packed separately.
    The result is independent of input partitioning. Existing `sequence_id` and `offset` columns
    are replaced, and all other columns are preserved. Empty input produces no rows.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = F.xxhash64(
        *(quoted(name) for name, dtype in chunks.dtypes if "map<" not in dtype)
    )
    hashed = chunks.select(F.struct("*").alias("row"), row_hash.alias("content"))
    indexed = materialize_parquet(
        hashed.withColumn("row_no", F.monotonically_increasing_id()), "pieces"
    )
    num_pools = max(1, math.ceil(indexed.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "content")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        local_ids, offsets = np.array(
            list(pack_best_fit(pool["length"].to_pylist(), capacity))
        ).T
        sequence_ids = local_ids * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row_no": pool["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt the hash with a copy number to spread duplicate rows across pools.
    lengths = indexed.select(
        "row_no", "content", "row.doc_id", "row.piece", "row.length"
    )
    salted = (
        OrderedGroups.of(lengths, ["content"], ["row_no"]).number("copy_no").result()
    )
    assignments = (
        salted.withColumn(
            "pool", F.pmod(F.xxhash64("content", "copy_no"), F.lit(num_pools))
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "row_no long, sequence_id long, offset long")
    )
    return indexed.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
