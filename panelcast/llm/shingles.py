"""Build compact word shingle sets for similarity joins, ordered by ascending shingle frequency.

Three optimizations keep the result small without changing the overlap of any two documents:

- Documents with identical shingles share one set, keyed by `digest` and `size`.
- A shingle found in only one set can't be part of an overlap, so it only counts towards the size.
- Shingles found in exactly the same sets always co-occur. They form a *run*, which is stored as
  its first shingle and its length, the `weight`.

Shingles and sets are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.documents import text_key, select_texts
from panelcast.llm.tasks import map_slices, release_memory
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources.scratch import materialize_parquet

SET_KEY = ["digest", "size"]

_SUMMARY_SCHEMA = (
    "doc_id long, text_key long, digest long, size int, shingle long, frequency long"
)
_BLOCK_SCHEMA = (
    "bucket int, digests binary, sizes binary, counts binary, shingles binary"
)
_RUN_SCHEMA = (
    "digest long, size int, frequency long, holders long, shingle long, weight long"
)
_MIN_SHINGLES_PER_BUCKET = 100_000
_MIN_SLICE_FREQUENCY = 4


@dataclass(frozen=True)
class CountingSettings:
    """Partitioning settings for shingle counting. They do not affect which documents match.

    Each task loads a bucket of about `bucket_shingles` shingles and counts `step_shingles` at a
    time. A shingle observed in at least `hot_frequency` sets would skew its bucket, so its count is
    broadcast instead. At most `max_hot` shingles are broadcast; all others are counted in their
    buckets.
    """

    bucket_shingles: int = 3_000_000
    hot_frequency: int = 1000
    max_hot: int = 250_000
    step_shingles: int = 500_000


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch, and their count per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of `width`-word shingles from ASCII-lowercased texts.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        data, offsets = arrays.flatten_column(pc.ascii_lower(texts), np.uint8)
        starts, ends = arrays.find_word_spans(~arrays.IS_SPACE[data], offsets)
        word_counts = np.diff(np.searchsorted(starts, offsets))

        # Zero-pad each text to complete short shingles and keep windows from spanning two texts.
        padded_offsets = arrays.counts_to_offsets(word_counts + width - 1)
        word_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
            arrays.hash_spans(data, starts, ends)
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            window_hashes *= arrays.GOLDEN_RATIO_64
            window_hashes += word_hashes[shift : shift + len(window_hashes)]

        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = arrays.mix64(
            window_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
        ).view(np.int64)
        for start, end in pairwise(arrays.counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        distinct_indices = arrays.find_run_offsets(text_indices, shingles)[:-1]
        sizes = np.bincount(text_indices[distinct_indices], minlength=len(texts))
        return cls(shingles[distinct_indices], sizes.astype(np.int32))

    def digests(self) -> np.ndarray:
        """Return a hash of each set."""
        return arrays.segment_sums(self.shingles.view(np.uint64), self.sizes).view(
            np.int64
        )

    def without_copies(self) -> Self:
        """Return the sets deduplicated by digest and size."""
        keep_mask = np.zeros(len(self.sizes), bool)
        keys = np.column_stack([self.digests(), self.sizes])
        keep_mask[np.unique(keys, axis=0, return_index=True)[1]] = True
        return type(self)(
            self.shingles[np.repeat(keep_mask, self.sizes)], self.sizes[keep_mask]
        )


def shingle_corpus(
    docs: DataFrame, width: int, settings: CountingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the shared shingles of each set that has any.

    The first DataFrame has `doc_id`, `text_key`, a unique `row_no` and the set key. The second has
    the set key, the number of `shared` shingles, and their runs as `shingles` and `weights`,
    ordered by ascending frequency.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    summary_df = map_slices(
        texts_df.select("*", text_key()),
        lambda batch: _summarize_slice(batch, width),
        _SUMMARY_SCHEMA,
    )
    summary_df = materialize_parquet(
        summary_df.withColumn("row_no", F.monotonically_increasing_id()),
        "shingle-census",
    )
    membership_df = summary_df.where("shingle IS NULL").drop("shingle", "frequency")
    hot_broadcast = spark.sparkContext.broadcast(
        _find_hot_shingles(summary_df, settings)
    )

    total_shingles = membership_df.agg(F.sum("size")).first()[0] or 1
    min_buckets = min(
        spark.sparkContext.defaultParallelism,
        total_shingles // _MIN_SHINGLES_PER_BUCKET,
    )
    n_buckets = max(min_buckets, math.ceil(total_shingles / settings.bucket_shingles))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from find_shared_runs(
            pa.Table.from_batches(batches), hot_broadcast.value, settings.step_shingles
        )
        release_memory()

    partial_runs_df = (
        map_slices(
            texts_df,
            lambda batch: _blocks(batch, width, hot_broadcast.value, n_buckets),
            _BLOCK_SCHEMA,
        )
        .repartitionById(min(n_buckets, get_shuffle_partitions(spark)), "bucket")
        .groupBy("bucket")
        .applyInArrow(count_shingles, _RUN_SCHEMA)
    )
    runs_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "weight"))
    )
    sets_df = (
        partial_runs_df.repartition(*SET_KEY)
        .groupBy(*SET_KEY, "frequency", "holders")
        .agg(F.min("shingle").alias("shingle"), F.sum("weight").alias("weight"))
        .groupBy(*SET_KEY)
        .agg(F.sum("weight").alias("shared"), runs_by_frequency.alias("runs"))
        .selectExpr(
            *SET_KEY, "shared", "runs.shingle AS shingles", "runs.weight AS weights"
        )
    )
    return membership_df, sets_df


def _summarize_slice(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per document with its set key, then one per frequent shingle in the slice."""
    sets = ShingleSets.of(batch["text"], width)
    doc_columns = {"doc_id": batch["doc_id"], "text_key": batch["text_key"]}
    doc_columns |= {"digest": sets.digests(), "size": sets.sizes}
    shingles, frequencies = np.unique(
        sets.without_copies().shingles, return_counts=True
    )
    is_frequent = frequencies >= _MIN_SLICE_FREQUENCY
    shingle_columns = {
        "shingle": shingles[is_frequent],
        "frequency": frequencies[is_frequent],
    }
    summary = pa.concat_tables(
        [pa.table(doc_columns), pa.table(shingle_columns)], promote_options="default"
    )
    return summary.combine_chunks().to_batches()[0]


def _find_hot_shingles(summary_df: DataFrame, settings: CountingSettings) -> pa.Table:
    return (
        summary_df.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
        .where(F.col("frequency") >= settings.hot_frequency)
        .orderBy(F.desc("frequency"), "shingle")
        .limit(settings.max_hot)
        .toArrow()
    )


def _lookup_hot_frequencies(shingles: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return each shingle's broadcast frequency, or 0 if it is not hot."""
    return (
        hot_shingles["frequency"]
        .take(pc.index_in(shingles, hot_shingles["shingle"]))
        .fill_null(0)
        .to_numpy()
    )


def _blocks(
    batch: pa.RecordBatch, width: int, hot_shingles: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Return one row per non-empty bucket with its set keys, counts per set and shingles."""
    sets = ShingleSets.of(batch["text"], width).without_copies()
    digests = sets.digests()
    set_indices = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    # Hot shingles need no counting, so partition them by set digest to avoid skew.
    partition_keys = np.where(
        _lookup_hot_frequencies(sets.shingles, hot_shingles) > 0,
        digests[set_indices],
        sets.shingles,
    )
    bucket_ids = (partition_keys.view(np.uint64) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    set_indices = set_indices[order]

    group_offsets = arrays.find_run_offsets(bucket_ids, set_indices)
    group_sets = set_indices[group_offsets[:-1]]
    block_offsets = arrays.find_run_offsets(bucket_ids[group_offsets[:-1]])
    return pa.record_batch(
        {
            "bucket": bucket_ids[group_offsets[block_offsets[:-1]]].astype(np.int32),
            "digests": arrays.build_binary_column(digests[group_sets], block_offsets),
            "sizes": arrays.build_binary_column(sets.sizes[group_sets], block_offsets),
            "counts": arrays.build_binary_column(
                np.diff(group_offsets).astype(np.int32), block_offsets
            ),
            "shingles": arrays.build_binary_column(
                sets.shingles[order], group_offsets[block_offsets]
            ),
        }
    )


def find_shared_runs(
    blocks: pa.Table, hot_shingles: pa.Table, step_shingles: int
) -> Iterator[pa.RecordBatch]:
    """Count the sets containing each shingle in a bucket, and yield each set's shared runs.

    The bucket is processed in hash ranges of about `step_shingles` shingles, so memory use beyond
    the bucket itself doesn't depend on how many are shared. Hot shingles need no counting, and no
    bucket sees all the sets that contain them, so each is emitted as its own run.
    """
    bucket = _Bucket.of(blocks)
    n_ranges = math.ceil(len(bucket.shingles) / step_shingles)
    range_ids = np.full(len(bucket.shingles), n_ranges, np.min_scalar_type(n_ranges))
    for start in range(0, len(range_ids), step_shingles):
        indices = start + np.flatnonzero(
            bucket.is_original[start : start + step_shingles]
        )
        shingles = bucket.shingles[indices]
        hot_frequencies = _lookup_hot_frequencies(shingles, hot_shingles)
        is_hot = hot_frequencies > 0
        range_ids[indices[~is_hot]] = (
            shingles[~is_hot].view(np.uint64) >> 32
        ) * n_ranges >> 32
        runs = bucket.postings(
            indices[is_hot], hot_frequencies[is_hot], shingles[is_hot]
        )
        yield from runs.append_column(
            "weight", [np.ones(len(runs), np.int64)]
        ).to_batches()
    for range_id in range(n_ranges):
        yield from bucket.counted_runs(
            np.flatnonzero(range_ids == range_id)
        ).to_batches()


@dataclass(frozen=True)
class _Bucket:
    """A bucket's shingles grouped by set, with each set's key and start offset (`firsts`).

    A set that is duplicated across slices appears once per slice. `is_original` marks the shingles
    of its first occurrence.
    """

    shingles: np.ndarray
    is_original: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table) -> Self:
        def read_column(name: str, dtype: type) -> np.ndarray:
            chunks = blocks[name].chunks
            return np.concatenate(
                [arrays.flatten_column(chunk, dtype)[0] for chunk in chunks]
            )

        digests = read_column("digests", np.int64)
        sizes = read_column("sizes", np.int32)
        counts = read_column("counts", np.int32)
        order = np.lexsort((sizes, digests))
        is_first = np.zeros(len(order), bool)
        is_first[order[arrays.find_run_offsets(digests[order], sizes[order])[:-1]]] = (
            True
        )
        shingles = read_column("shingles", np.int64)
        offsets = arrays.counts_to_offsets(counts)
        return cls(shingles, np.repeat(is_first, counts), digests, sizes, offsets)

    def counted_runs(self, indices: np.ndarray) -> pa.Table:
        """Group shared shingles into runs. `indices` must cover every occurrence of its shingles."""
        indices = indices[np.argsort(self.shingles[indices])]
        set_counts = np.diff(arrays.find_run_offsets(self.shingles[indices]))
        indices = indices[np.repeat(set_counts > 1, set_counts)]
        set_counts = set_counts[set_counts > 1]
        digests, sizes = self._keys(indices)
        posting_list_hashes = arrays.segment_sums(
            arrays.mix64((digests + sizes).view(np.uint64)), set_counts
        )
        postings = self.postings(
            indices,
            set_counts.repeat(set_counts),
            posting_list_hashes.view(np.int64).repeat(set_counts),
        )
        runs = postings.group_by([*SET_KEY, "frequency", "holders"], use_threads=False)
        runs = runs.aggregate([("shingle", "min"), ("shingle", "count")])
        return runs.rename_columns(
            {"shingle_min": "shingle", "shingle_count": "weight"}
        )

    def postings(
        self, indices: np.ndarray, frequencies: np.ndarray, run_keys: np.ndarray
    ) -> pa.Table:
        columns = [*self._keys(indices), frequencies, run_keys, self.shingles[indices]]
        return pa.table(columns, [*SET_KEY, "frequency", "holders", "shingle"])

    def _keys(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        set_indices = np.searchsorted(self.firsts, indices, side="right") - 1
        return self.digests[set_indices], self.sizes[set_indices]
