"""Byte-level BPE encoding and decoding from a token rank file.

A regex splits each text into pre-tokens, which are encoded in two steps. A batched minimal perfect
hash lookup resolves those already in the vocabulary. The rest are merged from individual bytes,
using a linked list of parts and a min-heap to select the lowest-ranked pair.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import counts_to_offsets
from panelcast.llm.documents import select_texts
from panelcast.llm.memo import (
    ID_LIST_TYPE,
    CACHE_SLICE_BYTES,
    PieceCache,
    concat_piece_ids,
)
from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.pre_tokens import PreTokenizer
from panelcast.llm.tasks import map_slices
from panelcast.sources.code import ship_package

# GPT-2 pre-tokens: contractions; letters, digits or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Byte-level BPE codec that uses ranks as token ids and has no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pre_tokenizer = PreTokenizer(pattern)
        self._whole_tokens = PerfectHash.of(pa.array(list(ranks), pa.binary()))
        tokens_by_slot = self._whole_tokens.keys.to_pylist()
        self._slot_ranks = np.array(
            [ranks[token] for token in tokens_by_slot], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a codec from a local file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = self._pre_tokenizer.split(texts)
        pre_tokens = (
            pa.chunked_array(split_texts, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        slots = self._whole_tokens.slots(pre_tokens.dictionary)
        hits = np.flatnonzero(slots >= 0)
        misses = np.flatnonzero(slots < 0)

        single_ids = pa.ListArray.from_arrays(
            np.arange(len(hits) + 1, dtype=np.int32), self._slot_ranks[slots[hits]]
        )
        merged_ids = self._merged.ids_of(pre_tokens.dictionary.take(misses))
        ids = pa.concat_arrays([single_ids, merged_ids]).take(
            np.argsort(np.r_[hits, misses])
        )
        return concat_piece_ids(
            ids,
            pre_tokens.indices,
            counts_to_offsets([len(pieces) for pieces in split_texts]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(valid_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def merge(self, piece: bytes) -> list[int]:
        """Merge one pre-token into token ids in O(n log n). On ties, the leftmost pair goes first."""
        get_rank, size = self._ranks.get, len(piece)
        # Parts are indexed by start offset and end at `next_start`; 0 marks a merged-away part.
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not 0 < middle < end or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(next_start) if end
        ]

    @cached_property
    def _merged(self) -> PieceCache:
        return PieceCache(
            lambda misses: pa.array(map(self.merge, misses.to_pylist()), ID_LIST_TYPE)
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merged"}


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, plus the `decoded` bytes if `decode` is set.

    Null and empty texts produce no tokens. Texts and pre-tokens are never truncated. Rows are
    encoded independently, so null ids and duplicate rows pass through. Other columns are ignored,
    and empty input produces no rows.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = broadcast_codec.value.encode(batch["text"])
        decoded = {"decoded": broadcast_codec.value.decode(ids)} if decode else {}
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return map_slices(
        select_texts(docs), encode_batch, schema, slice_bytes=CACHE_SLICE_BYTES
    )


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the `ids` array into a binary `decoded` column; null if any id is out of vocabulary.

    Rows are decoded independently, so duplicates pass through. Input columns are preserved, except
    that an existing `decoded` is overwritten. Empty input produces no rows.
    """
    ship_package(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return df.withColumn("decoded", decode("ids"))
