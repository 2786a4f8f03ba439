"""Compute exact counts of selected phrases over a corpus that is tokenized only once.

Each word has a 64-bit id, checked for hash collisions, and a phrase is a list of word ids. The
corpus is stored as dictionary-encoded blocks: the vocabulary of a few megabytes of text, plus that
text as indices into the vocabulary.

Each pass selects phrases with a bounded-size Bloom filter. The filter gives the same result for
every occurrence of a phrase, so false positives are also counted exactly. Overfilling the filter
therefore increases shuffle volume but never changes a count.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.documents import sanitized_text
from panelcast.llm.tasks import map_batches, map_slices
from panelcast.operators.skew import repartition_scan
from panelcast.sources.scratch import materialize_parquet

UNKNOWN_LANGUAGE = "und"
MAX_FILTER_BYTES = 32 * 1024 * 1024

# Byte lookup table for the punctuation and line breaks that a phrase cannot span.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~(_IS_PHRASE_DELIMITER | arrays.IS_SPACE)
# Sentinel before and after each text segment in a block's `places`. Word indices start at 1.
_BOUNDARY_MARKER = 0
_BLOCK_SCHEMA = (
    "langs array<string>, words array<string>, counts array<long>, places binary"
)
# Each block is a large row, so limit row groups to a few rows to keep reads cheap.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "2",
}


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter of phrases and all their prefixes. Each key sets four bits in one slot."""

    slots: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, max_bytes: int) -> Self:
        """Build a filter on the executors from the `ids` column, using up to 32 bits per key."""
        num_keys = phrases.agg(F.sum(F.size("ids"))).first()[0] or 0
        size = max(1, min(num_keys // 2, max_bytes // 8))

        def compute_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys in _iter_prefix_keys(batch["ids"]):
                    slots, bits = _marks(keys, size)
                    yield pa.record_batch({"slot": slots, "bits": bits.view(np.int64)})

        bitmasks = map_batches(
            phrases.select("ids"), compute_bitmasks, "slot int, bits long"
        )
        used_slots, bits = (
            bitmasks.groupBy("slot").agg(F.bit_or("bits")).toArrow().columns
        )
        slots = np.zeros(size, np.uint64)
        slots[used_slots.to_numpy()] = bits.to_numpy().view(np.uint64)
        return cls(slots)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        slots, bits = _marks(keys, len(self.slots))
        return self.slots[slots] & bits == bits


@dataclass(frozen=True)
class WordCorpus:
    """A materialized corpus and the words that occur in it at least `min_count` times.

    `words` has the columns `lang`, `word`, `id` and `count`. `totals` has `n`, the total number of
    word occurrences per `lang`.
    """

    blocks: DataFrame
    words: DataFrame
    totals: DataFrame
    min_count: int
    filter_bytes: int
    is_frequent: Broadcast

    @classmethod
    def of(
        cls, docs: DataFrame, min_count: int, filter_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a corpus: lowercase ASCII, segment at punctuation and tokenize into words."""
        lang = F.coalesce(
            F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
        )
        texts = repartition_scan(
            docs.select(lang.alias("lang"), sanitized_text().alias("text")), "text"
        )
        for seed in itertools.count():
            blocks, vocabulary = _store_blocks(
                map_slices(texts, _tokenize_to_block, _BLOCK_SCHEMA), seed
            )
            counts_by_id = vocabulary.groupBy("id").agg(F.count("*"), F.sum("count"))
            collisions = counts_by_id.toDF("id", "words", "count").where("words > 1")
            if collisions.where(F.col("count") >= min_count).isEmpty():
                break
        words = materialize_parquet(
            vocabulary.where(F.col("count") >= min_count), "frequent-words"
        )
        totals = materialize_parquet(
            vocabulary.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals"
        )
        word_filter_bc = _broadcast_phrase_filter(
            words.select(F.array("id").alias("ids")), filter_bytes
        )
        return cls(blocks, words, totals, min_count, filter_bytes, word_filter_bc)

    def grow(self, prefixes: DataFrame, length: int) -> DataFrame:
        """Return the `ids` of all frequent phrases that extend a `length`-word prefix by one word.

        Bloom filter false positives may add a few other frequent phrases.
        """
        prefix_filter_bc = _broadcast_phrase_filter(prefixes, self.filter_bytes)
        word_filter_bc = self.is_frequent
        word_cols = [f"word_{i}" for i in range(length + 1)]

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _Block.each(batches):
                *_, starts = block.occurrences(prefix_filter_bc.value, length)
                starts = starts[
                    block.admitted(word_filter_bc.value)[block.places[starts + length]]
                ]
                starts, run_offsets = block.grouped(starts, length + 1)
                phrases = block.phrases(starts[run_offsets[:-1]], length + 1)
                yield pa.record_batch(
                    [*phrases.T, np.diff(run_offsets)], [*word_cols, "count"]
                )

        partial_counts = map_batches(
            self.blocks, count_phrases, " long, ".join([*word_cols, "count long"])
        )
        counts = partial_counts.groupBy(*word_cols).agg(F.sum("count").alias("count"))
        frequent = counts.where(F.col("count") >= self.min_count)
        extended = materialize_parquet(
            frequent.select(F.array(*word_cols).alias("ids")), "phrases"
        )
        prefix_filter_bc.destroy()
        return extended

    def measure(self, phrases: DataFrame, max_length: int) -> DataFrame:
        """Return `ids`, `count` and `has_fixed_neighbour` for the given frequent multi-word phrases.

        A phrase has a fixed neighbour if the same word always precedes it or always follows it.
        The result may also include other frequent phrases that pass the Bloom filter.
        """
        phrase_filter_bc = _broadcast_phrase_filter(phrases, self.filter_bytes)

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _Block.each(batches):
                _, *starts_by_length = block.occurrences(
                    phrase_filter_bc.value, max_length
                )
                for length, starts in enumerate(starts_by_length, start=2):
                    yield block.contexts(starts, length)

        def is_constant(col_name: str) -> Column:
            return (F.count(col_name) == F.count("*")) & (
                F.min(col_name) == F.max(col_name)
            )

        schema = "ids array<long>, count long, before long, after long"
        counts = (
            map_batches(self.blocks, count_phrases, schema)
            .groupBy("ids")
            .agg(
                F.sum("count").alias("count"),
                (is_constant("before") | is_constant("after")).alias(
                    "has_fixed_neighbour"
                ),
            )
        )
        phrase_stats = materialize_parquet(
            counts.where(F.col("count") >= self.min_count), "phrase-counts"
        )
        phrase_filter_bc.destroy()
        return phrase_stats


@dataclass(frozen=True)
class _Block:
    """A block loaded in a task. Phrase occurrences are represented by their start positions."""

    ids: np.ndarray
    places: np.ndarray

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Self]:
        for batch in batches:
            for ids, word_indices in zip(batch["ids"], batch["places"]):
                yield cls(
                    np.r_[0, ids.values],
                    np.frombuffer(word_indices.as_buffer(), np.int32),
                )

    def admitted(self, bloom_filter: PhraseBloomFilter) -> np.ndarray:
        """Return a mask of the words that start a phrase in the filter, False for the boundary."""
        return np.r_[False, bloom_filter.admits(self.ids[1:].view(np.uint64))]

    def occurrences(
        self, bloom_filter: PhraseBloomFilter, max_length: int
    ) -> Iterator[np.ndarray]:
        """Yield the start positions of phrases that pass the filter, for lengths 1 to `max_length`."""
        starts = np.flatnonzero(self.admitted(bloom_filter)[self.places])
        keys = self.ids[self.places[starts]].view(np.uint64)
        yield starts
        for step in range(1, max_length):
            next_indices = self.places[starts + step]
            keys = _extend_phrase_keys(keys, self.ids[next_indices])
            can_extend = (next_indices != _BOUNDARY_MARKER) & bloom_filter.admits(keys)
            starts = starts[can_extend]
            keys = keys[can_extend]
            yield starts

    def grouped(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions sorted by phrase, and the offsets of each phrase's run."""
        keys = self.places[starts].astype(np.int64)
        for step in range(1, length):
            if step > 1:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.ids) + self.places[starts + step]
        order = np.argsort(keys)
        return starts[order], arrays.find_run_offsets(keys[order])

    def phrases(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return one row of word ids per occurrence."""
        return self.ids[self.places[starts[:, None] + np.arange(length)]]

    def contexts(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Return each phrase with its count and its previous and next word (null unless constant)."""
        starts, run_offsets = self.grouped(starts, length)
        run_starts = run_offsets[:-1]

        def get_fixed_neighbours(indices: np.ndarray) -> pa.Array:
            mins = np.minimum.reduceat(indices, run_starts)
            maxs = np.maximum.reduceat(indices, run_starts)
            return pa.array(
                self.ids[mins], mask=(mins != maxs) | (mins == _BOUNDARY_MARKER)
            )

        offsets = np.arange(len(run_offsets), dtype=np.int32) * length
        ids = pa.ListArray.from_arrays(
            offsets, self.phrases(starts[run_starts], length).ravel()
        )
        neighbours = get_fixed_neighbours(
            self.places[starts - 1]
        ), get_fixed_neighbours(self.places[starts + length])
        return pa.record_batch(
            [ids, np.diff(run_offsets), *neighbours],
            ["ids", "count", "before", "after"],
        )


def _tokenize_to_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch of texts into one block, with its vocabulary keyed by (language, word)."""
    data, offsets = arrays.flatten_column(pc.ascii_lower(rows["text"]), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = arrays.find_word_spans(in_word, offsets)
    words = arrays.build_binary_column(
        data[in_word], arrays.counts_to_offsets(ends - starts)
    )
    encoded_words = words.dictionary_encode()
    encoded_langs = rows["lang"].dictionary_encode()

    word_langs = np.repeat(
        encoded_langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
    )
    pair_keys = (
        encoded_words.indices.to_numpy().astype(np.int64)
        * len(encoded_langs.dictionary)
        + word_langs
    )
    encoded_pairs = pa.array(pair_keys).dictionary_encode()
    word_codes, lang_codes = np.divmod(
        encoded_pairs.dictionary.to_numpy(), len(encoded_langs.dictionary)
    )

    boundaries = np.searchsorted(
        starts, np.r_[offsets, np.flatnonzero(_IS_PHRASE_DELIMITER[data])]
    )
    word_indices = np.insert(
        encoded_pairs.indices.to_numpy() + 1, np.unique(boundaries), _BOUNDARY_MARKER
    )
    vocabulary = {
        "langs": encoded_langs.dictionary.take(lang_codes),
        "words": encoded_words.dictionary.take(word_codes).cast(pa.string()),
        "counts": np.bincount(word_indices)[1:],
    }
    block = {
        name: pa.ListArray.from_arrays([0, len(lang_codes)], values)
        for name, values in vocabulary.items()
    }
    return pa.record_batch(block | {"places": pa.array([word_indices.tobytes()])})


def _word_id(lang: Column, word: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), lang, word)


def _store_blocks(blocks: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the blocks with their word `ids`, and the vocabulary with counts."""
    ids = F.zip_with("langs", "words", lambda lang, word: _word_id(lang, word, seed))
    blocks = materialize_parquet(
        blocks.withColumn("ids", ids), "word-blocks", **_SMALL_ROW_GROUP_OPTIONS
    )
    vocabulary = (
        blocks.select(F.inline(F.arrays_zip("langs", "words", "counts")))
        .toDF("lang", "word", "count")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .withColumn("id", _word_id(F.col("lang"), F.col("word"), seed))
    )
    return blocks.select("ids", "places"), materialize_parquet(vocabulary, "words")


def _broadcast_phrase_filter(phrases: DataFrame, max_bytes: int) -> Broadcast:
    return phrases.sparkSession.sparkContext.broadcast(
        PhraseBloomFilter.of(phrases, max_bytes)
    )


def _iter_prefix_keys(phrases: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the filter keys of the phrases' prefixes, for each prefix length starting at 1."""
    ids = phrases.flatten().to_numpy()
    lengths = phrases.value_lengths().to_numpy()
    starts = arrays.counts_to_offsets(lengths)[:-1]
    keys = ids[starts].view(np.uint64)
    for step in range(1, lengths.max(initial=0) + 1):
        yield keys
        can_extend = lengths > step
        starts = starts[can_extend]
        lengths = lengths[can_extend]
        keys = _extend_phrase_keys(keys[can_extend], ids[starts + step])


def _extend_phrase_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the filter keys after appending a word to each phrase. A single word's key is its id."""
    return arrays.mix64(keys * arrays.GOLDEN_RATIO_64 + ids.view(np.uint64))


def _marks(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot index and bitmask in a filter with `size` slots."""
    bits = np.zeros(len(keys), np.uint64)
    for shift in range(0, 24, 6):
        bits |= np.uint64(1) << (keys >> shift & 63)
    return ((keys >> 32) * size >> 32).astype(np.int32), bits
