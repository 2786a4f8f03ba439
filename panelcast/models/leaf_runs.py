"""Runs of consecutive leaves, each with a small lookup grid built from its split thresholds.

The leaves of a tree share a few thresholds, and all points in a grid cell match the same leaves.
Leaves are therefore evaluated once per cell, and a row needs one lookup per run instead of one
comparison per leaf and bound.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelcast.models.range_model import LeafBlock

_CELLS_PER_RUN = 512
# Number of (row, run) pairs looked up per batch; small enough to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 14

_Cuts = list[set[float]]


@dataclass(frozen=True)
class RunGrids:
    """Maps a point to its grid cell in each run. Cells are indexed consecutively across runs.

    For each feature, `cuts` defines the bins and `strides` holds the offset that each bin adds to
    each run's cell index.
    """

    first_cells: np.ndarray
    cuts: list[np.ndarray]
    strides: list[np.ndarray]

    def cells(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice for each batch of points and its cell indices, shaped (points, runs)."""
        bin_indices = [
            cuts.searchsorted(values, "right")
            for cuts, values in zip(self.cuts, points.T)
        ]
        batch_size = max(1, _PAIRS_PER_BATCH // len(self.first_cells))
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            offsets = (
                strides.take(bins[batch], axis=0)
                for strides, bins in zip(self.strides, bin_indices)
            )
            yield batch, sum(offsets, self.first_cells)

    def add_up(self, cell_values: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Look up each point's cells in `cell_values` and sum those rows across runs."""
        sums = np.zeros((len(points), cell_values.shape[1]))
        for batch, cell_indices in self.cells(points):
            sums[batch] = (
                cell_values.take(cell_indices, axis=0).swapaxes(1, 2).copy().sum(axis=2)
            )
        return sums


@dataclass(frozen=True)
class LeafRuns:
    """Leaf runs, the lower corner of each of their cells, and the grids that index those cells."""

    blocks: list[LeafBlock]
    corners: list[np.ndarray]
    grids: RunGrids

    @classmethod
    def of(
        cls, blocks: Sequence[LeafBlock], feature_count: int, max_elements: int
    ) -> Self | None:
        """Build the runs, or return None if corners and strides would exceed `max_elements`."""
        runs, cuts_by_run = zip(
            *(run for block in blocks for run in _runs(block, feature_count))
        )
        cell_counts = list(map(_cell_count, cuts_by_run))
        cuts = [
            np.array(sorted(set().union(*cut_sets))) for cut_sets in zip(*cuts_by_run)
        ]
        if (
            sum(cell_counts) * feature_count
            + sum(len(edges) + 1 for edges in cuts) * len(runs)
            > max_elements
        ):
            return None

        corners = []
        strides = [np.zeros((len(edges) + 1, len(runs)), np.int32) for edges in cuts]
        for run_idx, run_cuts in enumerate(cuts_by_run):
            cell_indices = np.arange(cell_counts[run_idx])
            columns = []
            stride = 1
            for feature_idx, edges in enumerate(map(sorted, run_cuts)):
                bin_indices = np.searchsorted(edges, cuts[feature_idx], "right")
                strides[feature_idx][1:, run_idx] = stride * bin_indices
                columns.append(
                    np.take(
                        [-math.inf, *edges], cell_indices // stride % (len(edges) + 1)
                    )
                )
                stride *= len(edges) + 1
            corners.append(np.column_stack(columns))
        first_cells = np.cumsum([0, *cell_counts[:-1]], dtype=np.int32)
        return cls(list(runs), corners, RunGrids(first_cells, cuts, strides))


def _runs(block: LeafBlock, feature_count: int) -> Iterator[tuple[LeafBlock, _Cuts]]:
    """Split a block into runs before each leaf that would grow a grid past `_CELLS_PER_RUN`."""
    start = 0
    cuts = [set() for _ in range(feature_count)]
    for leaf_idx, ranges in enumerate(zip(block.feature_nos, block.lows, block.highs)):
        leaf_cuts: _Cuts = [set() for _ in range(feature_count)]
        for feature_idx, *bounds in zip(*ranges):
            leaf_cuts[feature_idx].update(filter(math.isfinite, bounds))
        merged_cuts = list(map(set.union, cuts, leaf_cuts))
        if leaf_idx > start and _cell_count(merged_cuts) > _CELLS_PER_RUN:
            yield block[start:leaf_idx], cuts
            start, merged_cuts = leaf_idx, leaf_cuts
        cuts = merged_cuts
    yield block[start:], cuts


def _cell_count(cuts: _Cuts) -> int:
    return math.prod(len(edges) + 1 for edges in cuts)
