"""A sharded, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

A word's probability depends on counts of every order. Above unigrams, they all involve the
preceding word, so counts are sharded by that routing word and a single shard can score a whole
n-gram (Brants et al., 2007). Only the short ids, the discounts and one value per word class are
broadcast. To score a corpus, its n-grams are joined with the shards, which return one partial sum
per document. Texts are never shuffled.

Every word is counted, so unigram counts are sharded too. A word's probability is its unigram
probability times the lift from its context. The unigram factor is applied with the next n-gram,
where the word is the routing word. The lift depends on the unigram count only if the word was seen
after its routing word, so a shard needs only the counts of its own words.

A very frequent routing word would cause skew, so its shard is split by the word before the routing
word. That keeps counts of order 3 and above complete within each split. Bigram counts, which are
bounded by the vocabulary, are summed across the splits and replicated to each.

A model overfits its training texts. To score them without bias, the texts are split into two folds
by hash, a model is fitted on each, and every text is scored by the other fold's model.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import find_run_offsets
from panelcast.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    PARTS_PER_SUM,
    Block,
    ScoringRequest,
    added,
    blocks_to_record_batch,
    group_by_shard,
    route_blocks_to_shards,
    iter_rows,
    batch_blocks,
    pack_counts,
    aggregate_shard_counts,
    unpack_counts,
)
from panelcast.llm.ngram_layout import ShardLayout
from panelcast.llm.ngram_tables import (
    Shard,
    SmoothingParams,
    compute_adjusted_counts,
    count_histogram,
)
from panelcast.llm.ngrams import Counts, Ngrams, find_sorted_indices, argsort_keys
from panelcast.llm.tasks import eager_shuffle_cleanup, map_batches
from panelcast.llm.vocabulary import NUM_WORD_CLASSES, ECHO, NUM_SHORT_IDS, Vocabulary
from panelcast.operators.skew import get_shuffle_partitions
from panelcast.sources.scratch import materialize, materialize_parquet

# Key columns that identify a text in the output of `perplexities`.
TEXT_KEY = ["text_key", "n_bytes"]

# Costs are summed as integer multiples of this fraction of a nat, so sums are order-independent.
_COST_UNIT = 2.0**-16
_MAX_ORDER = 4
_MAX_BYTES_AT_ONCE = 64 * 1024 * 1024
_NUM_WAVES = 4
_SCORED_BYTES_PER_CELL = 256 * 1024 * 1024
# Batching and sorting requests improves CPU cache locality for table lookups.
_NGRAMS_PER_LOOKUP = 200_000
# Block types, in the order a shard reads them.
_PAIRS, _NGRAMS, _WORDS, _REQUEST = _SIDES = range(4)


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    `vocabulary_size` is the number of short ids, which reduce shuffle size without changing scores.
    Each word class (by shape and length) allows for `words_per_class` unseen words, and `ECHO`
    represents the same number. Disable `cross_fit` to fit a single model on all training text, if
    none of that text will be scored.
    """

    order: int = 3
    vocabulary_size: int = NUM_SHORT_IDS
    words_per_class: int = 100_000
    cross_fit: bool = True

    def __post_init__(self) -> None:
        if not 2 <= self.order <= _MAX_ORDER:
            raise ValueError(f"The order of a model must be from 2 to {_MAX_ORDER}")

    @property
    def folds(self) -> int:
        """The number of folds. One model is fitted per fold."""
        return 2 if self.cross_fit else 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds each shard's n-grams and unigrams, plus bigrams if split."""

    settings: ModelSettings
    vocabulary: Vocabulary
    layout: ShardLayout
    counts: DataFrame
    smoothings: Sequence[SmoothingParams]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        settings: ModelSettings = ModelSettings(),
        part_bytes: int = 256 * 1024 * 1024,
        shard_bytes: int = 12 * 1024 * 1024,
        fan_out: int = 64,
    ) -> Self:
        """Fit on every n-gram of a non-null `text` column. Empty input gives a uniform model.

        Counts are pre-aggregated within parts of about `part_bytes` of text, then merged. Each
        shard holds the counts for about `shard_bytes` of text, and no step partitions n-grams more
        than `fan_out` ways per fold. None of these parameters affects the probabilities.
        """
        corpus_bytes = _total_text_bytes(texts)
        num_folds = settings.folds
        with eager_shuffle_cleanup(texts.sparkSession):
            vocabulary = Vocabulary.fit(texts, settings.vocabulary_size)
            target_shards = math.ceil(corpus_bytes / num_folds / shard_bytes)
            layout = ShardLayout.fit(
                texts, vocabulary, settings.order, target_shards, fan_out
            )
            router = _ShardRouter(vocabulary, settings, layout)
            counts = _count(texts, router, math.ceil(corpus_bytes / part_bytes))

        totals = np.zeros(
            (num_folds, 1 + NUM_WORD_CLASSES + 4 * settings.order), np.int64
        )
        shard_stats = map_batches(
            counts, router.tallies, "fold long, slot long, n long"
        )
        fold, slot, total = (
            shard_stats.groupBy("fold", "slot").sum("n").toArrow().columns
        )
        totals[fold.to_numpy(), slot.to_numpy()] = total.to_numpy()
        smoothing_params = [
            SmoothingParams.of(row, settings.words_per_class) for row in totals
        ]
        return cls(settings, vocabulary, layout, counts, smoothing_params)

    def perplexities(
        self, texts: DataFrame, total_bytes: int | None = None
    ) -> DataFrame:
        """Compute the `perplexity` of each distinct text with any words, keyed by hash and size.

        A large corpus is scored in several passes (waves), each freeing its shuffle data before the
        next starts. Shards are replicated as needed for a wave, and source partitions are assigned
        to replicas round-robin, so a frequent word or text never sends all its n-grams to one task.
        This requires the corpus size, which is computed unless `total_bytes` is given.
        """
        corpus_bytes = _total_text_bytes(texts) if total_bytes is None else total_bytes
        num_folds = self.settings.folds
        num_waves = _NUM_WAVES if corpus_bytes > _MAX_BYTES_AT_ONCE else 1
        # Folds and waves are both assigned by text hash, so a wave queries only one fold's shards.
        num_fold_groups = math.gcd(num_waves, num_folds)
        num_cells = num_waves * num_folds // num_fold_groups * self.layout.shards
        num_replicas = max(
            1, math.ceil(corpus_bytes / num_cells / _SCORED_BYTES_PER_CELL)
        )

        def score_wave(wave: int) -> DataFrame:
            wave_texts = _with_text_key(texts).where(
                F.pmod("text_key", num_waves) == wave
            )
            fold = F.floor(F.col("shard") / self.layout.shards)
            wave_counts = self.counts.where(
                fold % num_fold_groups == (wave + 1) % num_fold_groups
            )
            return materialize_parquet(
                self._joined_scores(wave_texts, wave_counts, num_replicas),
                "text-scores",
            )

        with eager_shuffle_cleanup(texts.sparkSession):
            return reduce(DataFrame.union, map(score_wave, range(num_waves)))

    def _joined_scores(
        self, texts: DataFrame, counts: DataFrame, num_replicas: int
    ) -> DataFrame:
        spark = texts.sparkSession
        total_shards = self.settings.folds * self.layout.shards
        router = _ShardRouter(self.vocabulary, self.settings, self.layout)
        smoothing_params = self.smoothings
        requests = route_blocks_to_shards(
            texts, self.layout, router.send_requests, router.relay_requests
        )

        num_readers = F.when(F.col("side") == _NGRAMS, 1).otherwise(F.col("siblings"))
        shard = F.explode(F.sequence("shard", F.col("shard") + num_readers - 1))
        replica = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        sides = (
            counts.select(shard, "block", "side").select("*", replica),
            requests.select(
                "*", F.lit(_REQUEST), F.spark_partition_id() % num_replicas
            ),
        )
        joined = (
            DataFrame.union(
                *(side.toDF("shard", "block", "side", "copy") for side in sides)
            )
            .withColumn("cell", F.col("copy") * total_shards + F.col("shard"))
            .repartitionById(
                num_replicas * min(total_shards, get_shuffle_partitions(spark)), "cell"
            )
            .sortWithinPartitions(len(_SIDES) * F.col("cell") + F.col("side"))
        )
        costs = map_batches(
            joined,
            lambda batches: router.answers(batches, smoothing_params),
            "text_key long, n_bytes int, ngrams long, cost long",
        )
        perplexity = F.exp(F.sum("cost") / F.sum("ngrams") * _COST_UNIT)
        return costs.groupBy(*TEXT_KEY).agg(perplexity.alias("perplexity"))


@dataclass(frozen=True)
class _ShardRouter:
    """Executor-side logic for routing n-grams to shards and computing per-shard results."""

    vocabulary: Vocabulary
    settings: ModelSettings
    layout: ShardLayout

    def send_counts(self, batch: pa.RecordBatch, stride: int) -> pa.RecordBatch:
        """Count each distinct n-gram in a batch of texts, returning one block per shard range."""
        ids, sizes = self.vocabulary.ngrams(batch["text"], self.settings.order)
        folds = np.repeat(batch["text_key"].to_numpy() % self.settings.folds, sizes)
        return self._count_blocks(ids, np.ones_like(folds), folds, stride)

    def relay_counts(
        self, fold: int, blocks: list[Block], stride: int
    ) -> pa.RecordBatch:
        """Sum count blocks and repartition them into narrower shard ranges."""
        ngrams, counts = added(map(unpack_counts, blocks))
        return self._count_blocks(ngrams.ids(), counts, fold, stride)

    def send_requests(self, batch: pa.RecordBatch, stride: int) -> pa.RecordBatch:
        """Build scoring requests per shard range, routing each text to the other fold."""
        ids, sizes = self.vocabulary.ngrams(batch["text"], self.settings.order)
        text_keys = np.repeat(
            [batch[name].to_numpy() for name in TEXT_KEY], sizes, axis=1
        )
        folds = (text_keys[0] % 2 + 1) % self.settings.folds
        return self._request_blocks(ids, text_keys.view(np.uint64), folds, stride)

    def relay_requests(
        self, fold: int, blocks: list[Block], stride: int
    ) -> pa.RecordBatch:
        """Merge request blocks and repartition them into narrower shard ranges."""
        request = ScoringRequest.joined(list(map(ScoringRequest.unpacked, blocks)))
        return self._request_blocks(request.ngrams.ids(), request.texts, fold, stride)

    def pair_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each split shard's partial bigram counts, keyed by its first sibling."""
        for row in iter_rows(batches):
            if len(siblings := self.layout.siblings(row["shard"])) > 1:
                yield blocks_to_record_batch(
                    {siblings[0]: pack_counts(*self._levels(row, lowest=2)[2])}
                )

    def word_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route partial unigram counts from each group (`asker`) to the group owning each word."""
        for row in iter_rows(batches):
            if not self._is_part(row):
                unigrams, counts = self._levels(row, lowest=1)[1]
                ids, fold_start = (
                    unigrams.ids(0),
                    row["shard"] - row["shard"] % self.layout.shards,
                )
                shard_ids = fold_start + self.layout.word_homes(ids)
                blocks = {
                    shard_id: pack_counts(
                        Ngrams.of(ids[None, indices]), counts[indices]
                    )
                    for shard_id, indices in _iter_shard_indices(
                        shard_ids, np.argsort(shard_ids, kind="stable")
                    )
                }
                requesters = pa.array([row["shard"]] * len(blocks), pa.int32())
                yield blocks_to_record_batch(blocks).append_column("asker", requesters)

    def word_totals(self, blocks: pa.Table) -> pa.Table:
        """Sum a group's unigram counts. It gets all totals; requesters get those for their words."""
        partial_counts = [unpack_counts(block.as_py()) for block in blocks["block"]]
        unigrams, totals = added(partial_counts)
        ids = unigrams.ids(0)
        responses = {
            requester: pack_counts(
                requested, totals[find_sorted_indices(ids, requested.ids(0))]
            )
            for requester, (requested, _) in zip(
                blocks["asker"].to_pylist(), partial_counts
            )
        }
        responses[blocks["shard"][0].as_py()] = pack_counts(unigrams, totals)
        return pa.table(blocks_to_record_batch(responses))

    def tallies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard statistics for `SmoothingParams.of`, flattened into numbered slots."""
        for row in iter_rows(batches):
            total = 0
            class_counts = np.zeros(NUM_WORD_CLASSES, np.int64)
            histograms = np.zeros((self.settings.order, 4), np.int64)
            for order, (ngrams, counts) in self._whole_levels(row).items():
                if order == 1:
                    ids = ngrams.ids(0)
                    is_local = (
                        self.layout.word_homes(ids) == row["shard"] % self.layout.shards
                    )
                    counts, total = counts[is_local], counts[is_local].sum()
                    class_counts = np.bincount(
                        self.vocabulary.classes(ids[is_local]),
                        minlength=NUM_WORD_CLASSES,
                    )
                histograms[order - 1] = count_histogram(counts)
            stats = np.concatenate([[total], class_counts, *histograms])
            slots = np.flatnonzero(stats)
            folds = np.full(len(slots), row["shard"] // self.layout.shards)
            yield pa.record_batch({"fold": folds, "slot": slots, "n": stats[slots]})

    def answers(
        self,
        batches: Iterator[pa.RecordBatch],
        smoothing_params: Sequence[SmoothingParams],
    ) -> Iterator[pa.RecordBatch]:
        """For each cell (shard replica), load its counts, then stream and score its requests."""
        for (_, shard_id), cell_rows in groupby(
            iter_rows(batches), itemgetter("cell", "shard")
        ):
            counts_by_order = {}
            for side, rows in groupby(cell_rows, itemgetter("side")):
                if side == _REQUEST:
                    shard = Shard(
                        counts_by_order,
                        smoothing_params[shard_id // self.layout.shards],
                        self.vocabulary,
                    )
                    counts_by_order.clear()
                    for blocks in batch_blocks(rows, _NGRAMS_PER_LOOKUP):
                        yield self._costs(shard, blocks)
                    del shard
                else:
                    counts_by_order |= self._whole_levels(next(rows))

    def _is_part(self, row: dict) -> bool:
        return row["side"] == _NGRAMS and len(self.layout.siblings(row["shard"])) > 1

    def _levels(self, row: dict, lowest: int) -> dict[int, Counts]:
        return compute_adjusted_counts(*unpack_counts(row["block"]), lowest)

    def _whole_levels(self, row: dict) -> dict[int, Counts]:
        """Return a block's counts by order, excluding orders that are split across shards."""
        return self._levels(row, lowest=3 if self._is_part(row) else 2)

    def _costs(self, shard: Shard, blocks: list[Block]) -> pa.RecordBatch:
        request = ScoringRequest.joined(list(map(ScoringRequest.unpacked, blocks)))
        nats = (request.ngrams.words[0] == ECHO) * math.log(
            self.settings.words_per_class
        )
        nats -= np.log(shard.factors(request.ngrams))
        text_offsets = find_run_offsets(*request.texts)
        hashes, sizes = request.texts.take(text_offsets[:-1], axis=1)
        return pa.record_batch(
            {
                "text_key": hashes.view(np.int64),
                "n_bytes": sizes.astype(np.int32),
                "ngrams": np.diff(text_offsets),
                "cost": np.add.reduceat(
                    np.rint(nats / _COST_UNIT).astype(np.int64), text_offsets[:-1]
                ),
            }
        )

    def _count_blocks(
        self, ids: np.ndarray, counts: np.ndarray, folds: np.ndarray | int, stride: int
    ) -> pa.RecordBatch:
        ranges = self._by_range(ids, folds, stride, np.zeros(1, np.int64))
        return blocks_to_record_batch(
            {
                shard_id: pack_counts(*ngrams.summed(counts[indices]))
                for shard_id, ngrams, indices in ranges
            }
        )

    def _request_blocks(
        self,
        ids: np.ndarray,
        text_keys: np.ndarray,
        folds: np.ndarray | int,
        stride: int,
    ) -> pa.RecordBatch:
        sizes = np.diff(find_run_offsets(*text_keys))
        routing_keys = Ngrams.of(ids[1:2]).sort_keys()
        sort_keys = (
            np.repeat(np.arange(len(sizes)) * (routing_keys.max(initial=0) + 1), sizes)
            + routing_keys
        )
        ranges = self._by_range(ids, folds, stride, sort_keys)
        return blocks_to_record_batch(
            {
                shard_id: ScoringRequest(
                    text_keys.take(indices, axis=1), ngrams
                ).packed()
                for shard_id, ngrams, indices in ranges
            }
        )

    def _by_range(
        self,
        ids: np.ndarray,
        folds: np.ndarray | int,
        stride: int,
        sort_keys: np.ndarray,
    ) -> Iterator[tuple[int, Ngrams, np.ndarray]]:
        """Yield each range's first shard id, n-grams and input indices, ordered by `sort_keys`."""
        ranges = self.layout.homes(*ids[1:3]) // stride
        fan_out = self.layout.fan_out
        buckets = folds * fan_out + ranges % fan_out
        sort_order = argsort_keys(buckets * (sort_keys.max(initial=0) + 1) + sort_keys)
        for shard_id, indices in _iter_shard_indices(
            folds * self.layout.shards + ranges * stride, sort_order
        ):
            yield shard_id, Ngrams.of(ids.take(indices, axis=1)), indices


def _count(texts: DataFrame, router: _ShardRouter, num_parts: int) -> DataFrame:
    """Materialize the model's count blocks. Shared blocks are keyed by the first sibling shard."""
    layout = router.layout
    num_folds = router.settings.folds

    def aggregate_blocks(blocks: DataFrame, side: int, num_parts: int) -> DataFrame:
        totals = aggregate_shard_counts(blocks, layout, num_folds, num_parts)
        return materialize(totals.withColumn("side", F.lit(side)))

    blocks = route_blocks_to_shards(
        _with_text_key(texts), layout, router.send_counts, router.relay_counts
    )
    counts = aggregate_blocks(blocks, _NGRAMS, num_parts)
    if layout.shards > layout.groups:
        bigrams = map_batches(counts, router.pair_blocks, BLOCK_SCHEMA)
        counts = counts.union(
            aggregate_blocks(
                bigrams, _PAIRS, math.ceil(layout.splits.max() / PARTS_PER_SUM)
            )
        )

    partial_unigrams = map_batches(
        counts, router.word_blocks, f"{BLOCK_SCHEMA}, asker int"
    )
    by_shard = group_by_shard(partial_unigrams, num_folds * layout.shards)
    unigram_totals = by_shard.applyInArrow(
        lambda blocks: router.word_totals(blocks), BLOCK_SCHEMA
    )
    return counts.union(aggregate_blocks(unigram_totals, _WORDS, 1))


def _iter_shard_indices(
    shard_ids: np.ndarray, sort_order: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with its slice of `sort_order`, the indices that sort `shard_ids`."""
    for start, end in pairwise(find_run_offsets(shard_ids[sort_order])):
        yield int(shard_ids[sort_order[start]]), sort_order[start:end]


def _with_text_key(texts: DataFrame) -> DataFrame:
    return texts.select("text", F.xxhash64("text"), F.octet_length("text")).toDF(
        "text", *TEXT_KEY
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
