"""Top-k inner product search over vectors bucketed by length (Teflioudi et al., 2015).

A query's *threshold* is the match a vector must beat to enter its top k. The threshold score
divided by the query's length is the minimum vector length. Dividing again by the bucket's maximum
length gives the *local threshold*, the minimum cosine in that bucket, which selects the strategy:

- above 1, the bucket and all later buckets are skipped;
- if it is high, a vector must be close to the query in every coordinate. Sorted per-coordinate
  indexes yield the few candidates (coordinate pruning);
- otherwise all sufficiently long vectors are scored in one matrix product (length pruning).

Bounds use floating point with a tolerance, while inner products are exact integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from panelcast.llm.arrays import concat_ranges, find_run_offsets

# Well above the rounding error of lengths and cosines.
PRUNING_TOLERANCE = 1e-6
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_MIN_BUCKET, _MAX_BUCKET = 64, 1024
_MIN_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
_MIN_COORDINATE_COSINE = 0.5
# Gathering one vector from the index costs about as much as scoring this many in a matrix product.
_GATHER_COST_FACTOR = 8


@dataclass(frozen=True)
class VectorBatch:
    """Integer vectors with their ids and lengths."""

    ids: np.ndarray
    points: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return type(self)(self.ids[rows], self.points[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors are unchanged."""
        return self.points / np.maximum(self.lengths, 1)[:, None]


class TopKMatches:
    """Tracks the running top `count` matches and the threshold for each query in a batch."""

    def __init__(
        self,
        queries: VectorBatch,
        count: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ) -> None:
        """Initialize with thresholds from earlier searches, or `LOWEST` and `HIGHEST` if none."""
        self.queries, self._count = queries, count
        self._bar_scores = threshold_scores.copy()
        self._bar_ids = threshold_ids.copy()
        self.askers = self.ids = self.scores = np.empty(0, np.int64)
        self.products_taken = 0

    def needed_lengths(self) -> np.ndarray:
        """Return the minimum vector length that can reach each query's threshold."""
        return (
            (1 - PRUNING_TOLERANCE)
            * np.maximum(self._bar_scores, 0)
            / np.maximum(self.queries.lengths, 1)
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exactly scored matches into the top k. `query_idx` and `ids` are broadcast."""
        self.products_taken += scores.size
        threshold = self._bar_scores[query_idx]
        qualifies = (scores > threshold) | (
            (scores == threshold) & (ids <= self._bar_ids[query_idx])
        )
        qualifies &= ids != self.queries.ids[query_idx]
        if qualifies.any():
            incoming = (
                values[qualifies]
                for values in np.broadcast_arrays(query_idx, ids, scores)
            )
            current = self.askers, self.ids, self.scores
            self._keep_best(*map(np.concatenate, zip(current, incoming)))

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        by_id = np.lexsort((~scores, ids, query_idx))
        deduped = by_id[find_run_offsets(query_idx[by_id], ids[by_id])[:-1]]
        order = deduped[np.lexsort((~scores[deduped], query_idx[deduped]))]
        ranks = concat_ranges(1, np.diff(find_run_offsets(query_idx[order])))
        top_k = order[ranks <= self._count]
        kth = order[ranks == self._count]
        self.askers, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]
        self._bar_scores[query_idx[kth]], self._bar_ids[query_idx[kth]] = (
            scores[kth],
            ids[kth],
        )


class LengthBucket:
    """Vectors of similar length, sorted by descending length."""

    def __init__(self, vectors: VectorBatch) -> None:
        self.vectors = vectors

    def search(self, top_k: TopKMatches) -> None:
        """Score every vector in the bucket that could meet a query's threshold and update `top_k`."""
        min_lengths = top_k.needed_lengths()
        max_length = max(self.vectors.lengths[0], 1)
        num_candidates = np.searchsorted(
            -self.vectors.lengths, -min_lengths, side="right"
        )
        min_cosines = min_lengths / max_length

        selective = np.flatnonzero(
            (num_candidates > 0) & (min_cosines >= _MIN_COORDINATE_COSINE)
        )
        if len(selective):
            focus, values = _select_focus_coordinates(top_k.queries[selective])
            starts, counts = self._narrowest_stretches(
                focus, values, min_cosines[selective]
            )
            use_index = counts * _GATHER_COST_FACTOR <= num_candidates[selective]
            pair_queries = np.repeat(np.flatnonzero(use_index), counts[use_index])
            pair_rows = self._lists[1][
                concat_ranges(starts[use_index], counts[use_index])
            ]
            max_cosines = self._best_cosines(
                pair_rows, focus[pair_queries], values[pair_queries]
            )
            feasible = (
                max_cosines * self.vectors.lengths[pair_rows]
                >= min_lengths[selective[pair_queries]]
            )
            self._verify_pairs(
                top_k, selective[pair_queries[feasible]], pair_rows[feasible]
            )
            num_candidates[selective[use_index]] = 0

        if len(query_idx := np.flatnonzero(num_candidates)):
            queries = top_k.queries[query_idx]
            candidates = self.vectors[: num_candidates.max()]
            scores = _exact_matmul(
                queries.points, candidates.points.T, queries.lengths.max() * max_length
            )
            top_k.offer(query_idx[:, None], candidates.ids, scores)

    @cached_property
    def _directions(self) -> np.ndarray:
        return self.vectors.directions()

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The per-coordinate index: sorted values (coordinate c offset by 4 * c) and their rows."""
        by_coordinate = (
            self._directions.T + 4 * np.arange(self._directions.shape[1])[:, None]
        )
        rows = np.argsort(by_coordinate, axis=1)
        return np.take_along_axis(by_coordinate, rows, 1).ravel(), rows.ravel()

    def _narrowest_stretches(
        self, focus: np.ndarray, values: np.ndarray, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the smallest index range that each query must scan.

        A vector's angle to an axis differs from the query's by no more than the angle between them.
        """
        axis_angles = np.arccos(np.clip(values, -1, 1))
        max_angles = np.arccos(min_cosines)[:, None]
        lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - PRUNING_TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + PRUNING_TOLERANCE
        starts, ends = np.searchsorted(self._lists[0], 4 * focus + [lower, upper])
        shortest = np.arange(len(focus)), np.argmin(ends - starts, axis=1)
        return starts[shortest], (ends - starts)[shortest]

    def _best_cosines(
        self, rows: np.ndarray, focus: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Upper-bound each pair's cosine by assuming alignment outside the focus coordinates."""
        row_values = self._directions[rows[:, None], focus]
        residuals = [
            np.maximum(1 - np.square(side).sum(axis=1), 0)
            for side in (row_values, values)
        ]
        return (
            (row_values * values).sum(axis=1)
            + np.sqrt(residuals[0] * residuals[1])
            + PRUNING_TOLERANCE
        )

    def _verify_pairs(
        self, top_k: TopKMatches, query_idx: np.ndarray, rows: np.ndarray
    ) -> None:
        for start in range(0, len(rows), _MAX_BUCKET):
            batch = slice(start, start + _MAX_BUCKET)
            queries = top_k.queries[query_idx[batch]]
            candidates = self.vectors[rows[batch]]
            bound = queries.lengths.max() * candidates.lengths.max()
            scores = _exact_matmul(
                queries.points[:, None, :], candidates.points[:, :, None], bound
            )
            top_k.offer(query_idx[batch], candidates.ids, scores.ravel())


def bucket_by_length(vectors: VectorBatch) -> Iterator[LengthBucket]:
    """Bucket vectors by descending length, splitting at a 10% drop within the bucket size limits."""
    order = np.lexsort((vectors.ids, -vectors.lengths))
    neg_lengths, start = -vectors.lengths[order], 0
    while start < len(order):
        cutoff = np.searchsorted(
            neg_lengths, _MIN_LENGTH_RATIO * neg_lengths[start], side="right"
        )
        end = start + np.clip(cutoff - start, _MIN_BUCKET, _MAX_BUCKET)
        yield LengthBucket(vectors[order[start:end]])
        start = end


def _select_focus_coordinates(queries: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest-magnitude coordinates of each normalized query, and their values."""
    directions = queries.directions()
    focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    return focus, np.take_along_axis(directions, focus, 1)


def _exact_matmul(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Return the exact matrix product, saturating at the int64 limits. No sum may exceed `bound`."""
    approx = left.astype(np.float64) @ right.astype(np.float64)
    if bound < 2**52:
        return approx.astype(np.int64)
    return np.select(
        [approx >= 2.0**63, approx <= -(2.0**63)], [HIGHEST, LOWEST], left @ right
    )
