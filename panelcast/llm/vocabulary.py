"""Tokenization and a vocabulary that maps words to 64-bit ids for a language model.

A word is a run of alphanumeric characters or a run of other visible ASCII characters. Any character
from U+0800 upward also starts a new word, so scripts without spaces are modelled per character.
Each word has its own long id, with its shape and length class in the top six bits and its hash in
the rest. The most frequent words use short ids instead, purely to save space. A word that continues
a short repeated n-gram gets the id `ECHO`; otherwise 'the, the, the' would look like fluent text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.tasks import map_batches, slices

NUM_SHORT_IDS = 1 << 16
BEGIN, END, ECHO = range(3)

_SMALL, _CAPITALISED, _CAPITALS, _NUMBER, _SIGNS, _OTHER_SCRIPT = _SHAPES = range(6)
_LENGTH_CLASSES = 8
_MAX_REPEAT_NGRAM = 4
_HASH_BITS = 58
_HASH_TABLE_SIZE = 8 * NUM_SHORT_IDS
NUM_WORD_CLASSES = FIRST_WORD_ID = ECHO + 1 + len(_SHAPES) * _LENGTH_CLASSES

_SHAPE_OF_BYTE = np.where(np.arange(256) < 0x80, _SIGNS, _OTHER_SCRIPT).astype(np.uint8)
_SHAPE_OF_BYTE[list(string.ascii_lowercase.encode())] = _SMALL
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = _CAPITALISED
_SHAPE_OF_BYTE[list(string.digits.encode())] = _NUMBER
_KIND_OF_BYTE = np.where(arrays.IS_SPACE, 0, 1 + (_SHAPE_OF_BYTE == _SIGNS)).astype(
    np.uint8
)


@dataclass(frozen=True)
class Vocabulary:
    """The long ids of the words that are assigned short ids, in descending frequency order."""

    words: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, vocab_size: int) -> Self:
        """Count the words in the `text` column and assign at most `vocab_size` short ids."""
        if not FIRST_WORD_ID < vocab_size <= NUM_SHORT_IDS:
            raise ValueError(
                f"A vocabulary has {FIRST_WORD_ID + 1} to {NUM_SHORT_IDS} short ids"
            )
        partial_counts = map_batches(
            texts.select("text"), _word_counts, "word long, n long"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        top_words = word_counts.orderBy(F.desc("n"), "word").limit(
            vocab_size - FIRST_WORD_ID
        )
        return cls(top_words.toArrow()["word"].to_numpy())

    def classes(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to shape and length classes. `BEGIN`, `END` and `ECHO` map to themselves."""
        classes = ids >> _HASH_BITS
        is_short = (ids >= FIRST_WORD_ID) & (ids < NUM_SHORT_IDS)
        classes[is_short] = (
            self.words.view(np.uint64)[ids[is_short] - FIRST_WORD_ID] >> _HASH_BITS
        )
        return np.where(ids <= ECHO, ids, classes).view(np.int64)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and at `END`, and the n-gram count per text.

        Row k holds the id of the word k positions before the end of each n-gram. Each text is
        left-padded with `BEGIN`. A text with no words produces no n-grams.
        """
        long_ids, word_counts = _hash_words(texts)
        ids = self._shortened(long_ids).view(np.uint64)

        offsets = arrays.counts_to_offsets(word_counts + order)
        positions = arrays.concat_ranges(offsets[:-1] + order - 1, word_counts)
        ids[_find_repeated_ngrams(long_ids, positions)] = ECHO
        padded = np.full(offsets[-1] + order - 1, BEGIN, np.uint64)
        padded[positions], padded[offsets[1:] - 1] = ids, END
        ngram_counts = word_counts + (word_counts > 0)
        end_positions = arrays.concat_ranges(offsets[:-1] + order - 1, ngram_counts)
        ngrams = np.empty((order, len(end_positions)), np.uint64)
        for lag, row in enumerate(ngrams):
            padded.take(end_positions - lag, out=row, mode="clip")
        return ngrams, ngram_counts

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash table of the first word's rank per slot, and the ranks of colliding words."""
        slots, first_ranks = np.unique(
            self.words & _HASH_TABLE_SIZE - 1, return_index=True
        )
        rank_by_slot = np.zeros(_HASH_TABLE_SIZE, np.uint16)
        rank_by_slot[slots] = first_ranks
        return rank_by_slot, np.delete(np.arange(len(self.words)), first_ranks)

    def _shortened(self, long_ids: np.ndarray) -> np.ndarray:
        """Replace long ids with short ids where available. Most resolve through the hash table."""
        if not len(self.words):
            return long_ids.copy()
        rank_by_slot, collisions = self._slots
        ranks = rank_by_slot[long_ids & _HASH_TABLE_SIZE - 1].astype(np.int64)
        misses = np.flatnonzero(self.words[ranks] != long_ids)
        ids = FIRST_WORD_ID + ranks
        missed_ids = long_ids[misses]
        idx = pc.index_in(missed_ids, pa.array(self.words[collisions]))
        ids[misses] = pc.coalesce(
            pc.take(FIRST_WORD_ID + collisions, idx), missed_ids
        ).to_numpy()
        return ids


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each word's long id as int64, and the word count per text."""
    data, offsets = arrays.flatten_column(texts, np.uint8)
    boundaries = np.concatenate([offsets, np.flatnonzero(data >= 0xE0)])
    byte_kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    starts, ends = arrays.find_word_spans(byte_kinds, boundaries)
    shapes = _SHAPE_OF_BYTE.take(data.take(starts))
    capitalised = np.flatnonzero(shapes == _CAPITALISED)
    shapes[capitalised[_SHAPE_OF_BYTE[data[ends[capitalised] - 1]] == _CAPITALISED]] = (
        _CAPITALS
    )
    length_classes = np.minimum((ends - starts) // 2, _LENGTH_CLASSES - 1).astype(
        np.uint8
    )
    hashes = arrays.hash_spans(data, starts, ends) >> 64 - _HASH_BITS
    classes = (ECHO + 1 + shapes * _LENGTH_CLASSES + length_classes).astype(np.uint64)
    long_ids = classes << _HASH_BITS | hashes
    return long_ids.view(np.int64), np.diff(np.searchsorted(starts, offsets))


def _find_repeated_ngrams(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Find the end indices of back-to-back short n-gram repeats. `positions` jump between texts."""
    repeat_ends = []
    for n in range(1, _MAX_REPEAT_NGRAM + 1):
        repeats = np.flatnonzero(hashes[n:] == hashes[:-n]) + n
        ends = repeats[n - 1 :]
        repeat_ends.append(
            ends[positions[ends] - positions[repeats[: len(ends)] - n] == 2 * n - 1]
        )
    return np.concatenate(repeat_ends)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, counts = np.unique(_hash_words(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})
