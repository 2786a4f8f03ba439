"""Exact deduplication using content-defined chunking.

Each text is stripped of whitespace and split wherever a rolling hash of the last 16 bytes falls
below a threshold, so chunk boundaries depend on content rather than offset. The distinct chunks
are shuffled once to compare those that share a fingerprint byte by byte. That gives each chunk a
collision-free identifier: its fingerprint and a variant number, which is 0 unless different chunks
collide. Later shuffles carry only each document's recipe (the ordered list of its chunk
identifiers), which is about 1% of the document's size.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    GOLDEN_RATIO_64,
    IS_SPACE,
    sliding_uint64_windows,
    concat_ranges,
)
from panelcast.llm.documents import (
    filter_by_decisions,
    dedup_sort_key,
    text_key,
    select_texts,
)
from panelcast.llm.tasks import SLICE_BYTES, map_slices
from panelcast.operators.skew import salted_join, with_group_stats
from panelcast.sources.scratch import materialize_parquet

_WINDOW_SIZE = 16
_WHITESPACE_BYTES = bytes(np.flatnonzero(IS_SPACE).tolist())
_CHUNK_SCHEMA = "source binary, place int, fingerprint long, content binary"
_RECIPE_SCHEMA = "doc_id long, text_key long, source binary, n_chars int, text_sha256 binary, recipe array<long>"


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Its settings affect deduplication cost, never the result."""

    typical_bytes: int = 1024
    fingerprint_bits: int = 63

    def __post_init__(self) -> None:
        if self.typical_bytes < _WINDOW_SIZE or not 1 <= self.fingerprint_bits <= 63:
            raise ValueError(
                f"Chunks need {_WINDOW_SIZE} bytes or more and 1 to 63 fingerprint bits"
            )

    def cut(self, contents: list[bytes]) -> list[list[bytes]]:
        """Split each text into chunks of 0.25x to 8x `typical_bytes`. The last may be shorter."""
        min_size = max(_WINDOW_SIZE, self.typical_bytes // 4)
        max_size = 8 * self.typical_bytes
        data = b"".join(contents)
        boundaries = [*self._marks(data), len(data) + max_size]

        chunks_per_text, start = [], 0
        for content in contents:
            chunks, text_end = [], start + len(content)
            while start < text_end:
                chunk_end = min(
                    boundaries[bisect_left(boundaries, start + min_size)],
                    start + max_size,
                    text_end,
                )
                chunks.append(data[start:chunk_end])
                start = chunk_end
            chunks_per_text.append(chunks)
        return chunks_per_text

    def fingerprint(self, chunk: bytes) -> int:
        """Return a hash of the chunk. Different chunks may collide."""
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)

    def _marks(self, data: bytes) -> Iterator[int]:
        """Yield candidate chunk boundaries from the rolling hash, hashing long input in slices."""
        for start in range(0, len(data), SLICE_BYTES):
            data_slice = data[start : start + SLICE_BYTES + _WINDOW_SIZE]
            half_windows = sliding_uint64_windows(np.frombuffer(data_slice, np.uint8))
            hashes = (
                (half_windows[:-8] * GOLDEN_RATIO_64 + half_windows[8:])
                * GOLDEN_RATIO_64
            )[:SLICE_BYTES]
            match_offsets = np.flatnonzero(hashes < 2**64 // self.typical_bytes)
            yield from (start + _WINDOW_SIZE + match_offsets).tolist()


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    text without whitespace) and `text_key`. Exactly one row per group is kept: the one with the
    most characters, then the smallest id, nulls last. Repeated rows count as ordinary duplicates.
    Null, empty and blank texts form one group. Texts of any length are compared in full, other
    columns are ignored, and empty input returns no rows.
    """
    source_key = F.unhex(F.md5(F.concat_ws(":", "doc_id", "text_key")))
    texts = select_texts(docs).select("*", text_key()).withColumn("source", source_key)
    recipes = map_slices(
        texts, lambda batch: _build_recipe_batch(batch, chunker), _RECIPE_SCHEMA
    )
    recipes = materialize_parquet(
        recipes.withColumn("row_no", F.monotonically_increasing_id()), "recipes"
    )
    chunks = map_slices(
        texts, lambda batch: _build_chunk_batch(batch, chunker), _CHUNK_SCHEMA
    )

    sort_key = F.struct(dedup_sort_key(-F.col("n_chars")).alias("row"), "row_no")
    grouped = with_group_stats(
        _with_chunk_variants(recipes, chunks),
        ["recipe", "variants"],
        ["row_no"],
        F.min(sort_key).alias("best"),
        F.count("*").alias("group_size"),
        few_groups=False,
    )
    return grouped.select(
        "doc_id",
        F.col("best.row.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_by_decisions(docs, find_exact_duplicates(docs, chunker), once=True)


def _with_chunk_variants(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Resolve fingerprint collisions by adding each recipe's nonzero variants and positions."""
    contents = chunks.groupBy("fingerprint").agg(
        F.collect_set("content").alias("contents")
    )
    numbered_variants = contents.where(F.size("contents") > 1).select(
        "fingerprint",
        F.posexplode(F.sort_array("contents")).alias("variant", "content"),
    )
    collisions = materialize_parquet(
        numbered_variants.where("variant > 0"), "colliding-chunks"
    )
    if collisions.isEmpty():
        return recipes.withColumn(
            "variants", F.lit(None).cast("array<struct<p: int, v: int>>")
        )
    variants = (
        chunks.join(collisions, ["fingerprint", "content"])
        .groupBy("source")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "variant"))).alias("variants")
        )
    )
    return materialize_parquet(
        salted_join(recipes, variants, ["source"], ["row_no"]), "recipes"
    )


def _remove_whitespace(batch: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, _WHITESPACE_BYTES)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]


def _build_recipe_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    contents = _remove_whitespace(batch)
    recipes = [
        list(map(chunker.fingerprint, chunks)) for chunks in chunker.cut(contents)
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "source": batch["source"],
            "n_chars": pc.utf8_length(batch["text"]).cast(pa.int32()),
            "text_sha256": pa.array(
                [hashlib.sha256(content).digest() for content in contents]
            ),
            "recipe": pa.array(recipes, pa.list_(pa.int64())),
        }
    )


def _build_chunk_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    chunks_per_text = chunker.cut(_remove_whitespace(batch))
    counts = np.array([len(chunks) for chunks in chunks_per_text])
    contents = [chunk for chunks in chunks_per_text for chunk in chunks]
    return pa.record_batch(
        {
            "source": batch["source"].take(np.repeat(np.arange(len(counts)), counts)),
            "place": pa.array(concat_ranges(0, counts), pa.int32()),
            "fingerprint": pa.array(map(chunker.fingerprint, contents), pa.int64()),
            "content": pa.array(contents, pa.binary()),
        }
    )
