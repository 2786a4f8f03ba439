"""Modified Kneser-Ney smoothing over the n-gram counts of a single shard."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelcast.llm.arrays import find_run_offsets
from panelcast.llm.ngrams import Counts, Ngrams, collect_long_ids, find_sorted_indices
from panelcast.llm.vocabulary import (
    BEGIN,
    NUM_WORD_CLASSES,
    ECHO,
    END,
    NUM_SHORT_IDS,
    Vocabulary,
)

_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters shared by all shards of a model.

    `discounts` start at order 1, and `total` is the sum of the unigram counts. The discounted
    unigram mass is split across word classes, weighted by distinct word count plus one. It is spread
    uniformly over each class's seen and unseen words, giving the per-word probability in `floors`.
    """

    discounts: Sequence[np.ndarray]
    total: int
    floors: np.ndarray

    @classmethod
    def of(cls, stats: np.ndarray, words_per_class: int) -> Self:
        """Estimate from the unigram total, distinct words per class, and n1 to n4 of each order."""
        (total,), seen, counts_of_counts = np.split(stats, [1, 1 + NUM_WORD_CLASSES])
        discounts = [
            _estimate_discounts(counts) for counts in counts_of_counts.reshape(-1, 4)
        ]
        n1, n2 = counts_of_counts[:2]
        discounted_mass = (
            discounts[0] @ [0, n1, n2, seen.sum() - n1 - n2] / total if total else 1
        )
        is_shape = np.arange(NUM_WORD_CLASSES) > ECHO
        weights = np.where(is_shape, seen + 1, np.arange(NUM_WORD_CLASSES) != BEGIN)
        class_sizes = np.where(is_shape, seen + words_per_class, 1)
        return cls(
            discounts,
            int(total),
            discounted_mass * weights / weights.sum() / class_sizes,
        )

    def unigrams(
        self, continuation_counts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return unigram probabilities from each word's distinct predecessor count and class."""
        discounted = (
            continuation_counts - self.discounts[0][np.minimum(continuation_counts, 3)]
        )
        return discounted / max(self.total, 1) + self.floors[classes]


class Shard:
    """Lookup tables for scoring any n-gram assigned to one shard.

    A context's key combines its earliest word with the index of its suffix in the next lower order.
    """

    def __init__(
        self,
        counts_by_order: Mapping[int, Counts],
        smoothing: SmoothingParams,
        vocabulary: Vocabulary,
    ) -> None:
        """Build the tables from counts by order. Orders with no n-grams here may be omitted."""
        self._smoothing = smoothing
        self._vocabulary = vocabulary
        self._orders = []
        self._long_ids = collect_long_ids(
            [ngrams for ngrams, _ in counts_by_order.values()]
        )
        self._base = NUM_SHORT_IDS + len(self._long_ids) + 1
        self._predecessors, unigrams = np.zeros(self._base, np.int64), np.zeros(
            self._base
        )
        for order in sorted(counts_by_order):
            ngrams, adjusted = counts_by_order[order]
            if order == 1:
                (words,) = ngrams.numbered_by(self._long_ids)
                self._predecessors[words] = adjusted
                unigrams[words] = smoothing.unigrams(
                    adjusted, vocabulary.classes(ngrams.ids(0))
                )
            else:
                self._add_order(
                    ngrams, adjusted, smoothing.discounts[order - 1], unigrams
                )

    def _add_order(
        self,
        ngrams: Ngrams,
        adjusted: np.ndarray,
        discounts: np.ndarray,
        unigrams: np.ndarray,
    ) -> None:
        """Build the tables for the next order. Per-n-gram arrays are updated in place."""
        offsets = find_run_offsets(*ngrams.words[1:])
        starts, sizes = offsets[:-1], np.diff(offsets)
        contexts = self._context_keys(
            Ngrams(ngrams.long_ids, ngrams.words[1:].take(starts, 1))
        )
        (last,) = Ngrams(ngrams.long_ids, ngrams.words[:1]).numbered_by(self._long_ids)

        # The extra trailing element is the value for unseen n-grams.
        lifts = np.zeros(len(last) + 1)
        totals = np.add.reduceat(adjusted, starts)
        ngram_discounts = discounts.take(adjusted, mode="clip", out=lifts[:-1])
        backoff_weights = np.add.reduceat(ngram_discounts, starts)
        backoff_weights /= totals
        np.subtract(adjusted, ngram_discounts, out=lifts[:-1])
        lifts[:-1] /= totals.repeat(sizes)
        lifts[:-1] /= unigrams[last]
        keys = (np.arange(len(starts)) * self._base).repeat(sizes)
        keys += last
        self._orders.append((contexts, backoff_weights, keys, lifts))

    def _context_keys(self, contexts: Ngrams) -> np.ndarray:
        routing, *earlier = contexts.numbered_by(self._long_ids)
        keys = routing.astype(np.int64)
        for words, (suffix_keys, *_) in zip(earlier, self._orders):
            keys = find_sorted_indices(suffix_keys, keys) * self._base + words
        return keys

    def factors(self, ngrams: Ngrams) -> np.ndarray:
        """Return the lift of each n-gram's last word times its routing word's unigram probability.

        A `BEGIN` routing word is scored as `END`, so a text's factors multiply to its probability.
        """
        words = ngrams.numbered_by(self._long_ids)
        order = np.argsort(ngrams.sort_keys())
        routing = words[1].copy()
        classes = self._vocabulary.classes(ngrams.ids(1))
        routing[words[1] == BEGIN] = classes[words[1] == BEGIN] = END
        factors = self._smoothing.unigrams(self._predecessors[routing], classes)

        last, *earlier = words
        lift = np.ones(len(last))
        context_idx = np.zeros(len(last), np.int64)
        for word, (contexts, backoff_weights, keys, lifts) in zip(
            earlier, self._orders
        ):
            context_idx = find_sorted_indices(
                contexts, context_idx * self._base + word[order]
            )
            # An unseen context leaves the lift unchanged, as do all longer contexts.
            seen = np.flatnonzero(context_idx < len(contexts))
            order = order[seen]
            context_idx = context_idx[seen]
            ngram_idx = find_sorted_indices(
                keys, context_idx * self._base + last[order]
            )
            lift[order] = lift[order] * backoff_weights[context_idx] + lifts[ngram_idx]
        return factors * lift


def compute_adjusted_counts(
    ngrams: Ngrams, counts: np.ndarray, min_order: int
) -> dict[int, Counts]:
    """Return counts by order, down to `min_order`. Lower orders count distinct preceding words."""
    counts_by_order = {len(ngrams.words): (ngrams, counts)}
    for order in range(len(ngrams.words) - 1, min_order - 1, -1):
        ones = np.broadcast_to(1, len(counts))
        ngrams, counts = Ngrams(ngrams.long_ids, ngrams.words[:order]).summed(ones)
        counts_by_order[order] = ngrams, counts
    return counts_by_order


def count_histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to defaults on sparse data."""
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    count = np.arange(1, 4)
    discounts = (
        count - (count + 1) * ratio * counts_of_counts[1:] / counts_of_counts[:-1]
    )
    return np.r_[0, discounts] if (discounts > 0).all() else _FALLBACK_DISCOUNTS
