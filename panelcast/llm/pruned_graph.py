"""Vamana search graph for one shard of vectors (Subramanya et al., 2019).

The nodes expanded by a greedy search for each point become its candidate neighbours. Robust pruning
keeps the nearest candidates and drops those that are much closer to a selected neighbour, so the
remaining edges point in diverse directions. Points are searched and pruned in batches.

Rows of node ids are padded with a sentinel id equal to the number of points, which is treated as
infinitely far from every node.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from panelcast.llm.arrays import concat_ranges, find_run_offsets

_BATCH_SIZE = 128
_NUM_ENTRY_POINTS = 32
_RECALL_DEPTH = 20
_BATCH_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the graph.

    Pruning limits a node to `degree` edges and reruns once the node exceeds that by over 25%.
    A candidate is pruned if it is `alpha` times closer to a selected neighbour than to the node.
    `build_beam` and `search_beam` are the beam widths at build time and at query time.

    High-dimensional or uniformly distributed vectors need a wider beam. Each graph therefore
    doubles its `search_beam` until recall@20 reaches `min_recall` on `recall_sample` of its vectors.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 64
    search_beam: int = 128
    min_recall: float = 0.95
    recall_sample: int = 64

    def __post_init__(self) -> None:
        if (
            min(
                self.degree,
                self.build_beam,
                self.search_beam,
                self.alpha,
                self.recall_sample,
            )
            < 1
        ):
            raise ValueError(
                "The degree, both beams, alpha and the sample must be at least 1"
            )


class _VisitedSet:
    """Tracks visited nodes per search. Generation stamps avoid clearing the array on every batch."""

    def __init__(self, num_nodes: int) -> None:
        self._stamps = np.zeros((_BATCH_SIZE, num_nodes + 1), np.uint8)
        self._batch_no = 0

    def next_batch(self) -> Self:
        self._batch_no = self._batch_no % 255 + 1
        if self._batch_no == 1:
            self._stamps.fill(0)
        return self

    def first_time(self, search_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark each search's nodes as visited and return them, with padding for repeat visits."""
        stamps = self._stamps.reshape(-1)
        sentinel = self._stamps.shape[1] - 1
        flat_indices = search_ids[:, None] * (sentinel + 1) + nodes
        unvisited = np.where(stamps[flat_indices] == self._batch_no, sentinel, nodes)
        stamps[flat_indices] = self._batch_no
        return unvisited


@dataclass(frozen=True)
class Graph:
    """A search graph, stored as padded adjacency lists and a set of entry points."""

    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> Self:
        """Build a graph of distinct, nonzero vectors, all reachable from the entry points."""
        num_nodes = len(vectors)
        points = _append_zero_row(_mobius_transform(vectors))
        half_sq_norms = np.r_[
            0.5 * np.square(points[:-1]).sum(axis=1), np.float32(np.inf)
        ]
        order = np.random.default_rng(0).permutation(num_nodes)
        edges = np.full(
            (num_nodes, settings.degree + settings.degree // 4), num_nodes, np.int32
        )

        num_inserted, visited = 1, _VisitedSet(num_nodes)
        while num_inserted < num_nodes:
            # Points in a batch can't link to each other, so keep batches small relative to the graph.
            nodes = order[
                num_inserted : num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 8)
            ]
            graph = cls(edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
            _, candidates = graph._walk(
                points,
                half_sq_norms,
                points[nodes],
                settings.build_beam,
                visited.next_batch(),
            )
            edges[nodes] = robust_prune(
                points, nodes, candidates, settings, edges.shape[1]
            )
            _add_reverse_edges(points, edges, nodes, settings)
            num_inserted += len(nodes)
        return cls(edges, _complete_entry_points(edges, order[:_NUM_ENTRY_POINTS]))

    def search(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        beam_width: int,
        hidden: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return up to `beam_width` approximate best nodes per query, by descending inner product.

        Each query's `hidden` node and that node's edges are excluded from its search.
        """
        points = _append_zero_row(vectors)
        offsets = np.r_[np.zeros(len(vectors)), np.inf]
        visited, beams = _VisitedSet(len(vectors)), []
        bytes_per_step = (
            _expansions_per_step(beam_width) * self.edges.shape[1] * points[0].nbytes
        )
        batch_size = np.clip(_BATCH_BYTES // bytes_per_step, 1, _BATCH_SIZE)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            visited.next_batch()
            if hidden is not None:
                visited.first_time(
                    np.arange(len(batch)), hidden[start : start + batch_size, None]
                )
            beams.append(self._walk(points, offsets, batch, beam_width, visited)[0])
        return np.concatenate(beams)

    def sufficient_beam(self, vectors: np.ndarray, settings: GraphSettings) -> int:
        """Find a beam width that reaches the target recall on sampled leave-one-out queries."""
        num_nodes = len(vectors)
        beam_width = settings.search_beam
        if num_nodes <= max(beam_width, _RECALL_DEPTH):
            return beam_width
        sample = np.random.default_rng(1).permutation(num_nodes)[
            : settings.recall_sample
        ]
        ground_truth = []
        for node in sample:
            scores = np.where(
                np.arange(num_nodes) == node, -np.inf, vectors @ vectors[node]
            )
            ground_truth.append(
                np.argpartition(scores, -_RECALL_DEPTH)[-_RECALL_DEPTH:]
            )
        while beam_width < num_nodes:
            results = self.search(vectors, vectors[sample], beam_width, hidden=sample)
            if (
                np.mean(list(map(np.isin, ground_truth, results)))
                >= settings.min_recall
            ):
                break
            beam_width *= 2
        return beam_width

    def _walk(
        self,
        points: np.ndarray,
        offsets: np.ndarray,
        queries: np.ndarray,
        beam_width: int,
        visited: _VisitedSet,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Minimize `offset - point @ query` by beam search; return the beams and expanded nodes."""
        sentinel = len(self.edges)
        num_queries = len(queries)
        nodes = np.full((num_queries, beam_width), sentinel, np.int32)
        costs = np.full(nodes.shape, np.inf, points.dtype)
        is_open = np.zeros(nodes.shape, bool)

        active, expanded = np.arange(num_queries), []
        candidates = visited.first_time(active, self.entries)
        while len(active):
            products = (points.take(candidates, axis=0) @ queries[active, :, None])[
                :, :, 0
            ]
            updates = (
                (costs, offsets[candidates] - products),
                (nodes, candidates),
                (is_open, candidates < sentinel),
            )
            pools = [np.hstack([current[active], new]) for current, new in updates]
            top_indices = np.argsort(pools[0], axis=1)[:, :beam_width]
            for (current, _), pool in zip(updates, pools):
                current[active] = np.take_along_axis(pool, top_indices, 1)

            active = active[is_open[active].any(axis=1)]
            open_first = np.argsort(~is_open[active], axis=1, kind="stable")
            indices = active[:, None], open_first[:, : _expansions_per_step(beam_width)]
            to_expand = np.where(is_open[indices], nodes[indices], sentinel)
            is_open[indices] = False
            expanded.append(
                np.full((num_queries, to_expand.shape[1]), sentinel, np.int32)
            )
            expanded[-1][active] = to_expand
            targets = [
                visited.first_time(active, self._targets(column))
                for column in to_expand.T
            ]
            candidates = _compact_rows(np.hstack(targets), sentinel)
        return nodes, np.hstack(expanded)

    def _targets(self, nodes: np.ndarray) -> np.ndarray:
        sentinel = len(self.edges)
        return np.where(
            nodes[:, None] < sentinel, self.edges[nodes % sentinel], sentinel
        )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
    width: int,
) -> np.ndarray:
    """Select each node's neighbours from its row of distinct candidates, padded to `width`.

    Candidates closer to the node than to any selected neighbour take priority. Those that pass only
    the alpha-relaxed rule fill the remaining slots, so a dense cluster keeps its outgoing edges.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    candidates = _compact_rows(candidates, sentinel)
    deltas = points[candidates] - points[nodes][:, None]
    products = deltas @ deltas.transpose(0, 2, 1)
    node_sq_dist = np.einsum("nii->ni", products).copy()
    relaxed_mask = candidates < sentinel
    strict_mask = relaxed_mask.copy()

    selected = np.full((len(nodes), width), sentinel, np.int32)
    for slot in range(settings.degree):
        eligible = np.where(
            strict_mask.any(axis=1, keepdims=True), strict_mask, relaxed_mask
        )
        nearest = np.where(eligible, node_sq_dist, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], sentinel
        )
        selected_sq_dist = (
            node_sq_dist
            + node_sq_dist[rows, nearest, None]
            - 2 * products[rows, nearest]
        )
        relaxed_mask[rows, nearest] = False
        relaxed_mask &= settings.alpha**2 * selected_sq_dist >= node_sq_dist
        strict_mask &= relaxed_mask & (selected_sq_dist > node_sq_dist)
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges for newly inserted nodes, and prune adjacency lists that overflow."""
    sentinel, width = edges.shape
    sources = np.repeat(nodes, width)
    targets = edges[nodes].ravel()
    order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets < sentinel)]
    run_offsets = find_run_offsets(targets[order])
    unique_targets = targets[order[run_offsets[:-1]]]
    counts = np.diff(run_offsets)
    reverse_edges = np.full((len(unique_targets), counts.max()), sentinel, np.int32)
    reverse_edges[
        np.repeat(np.arange(len(unique_targets)), counts), concat_ranges(0, counts)
    ] = sources[order]

    merged = np.sort(np.hstack([edges[unique_targets], reverse_edges]), axis=1)
    edges[unique_targets] = merged[:, :width]
    overflow_rows = np.flatnonzero(merged[:, width] < sentinel)
    for start in range(0, len(overflow_rows), 4 * _BATCH_SIZE):
        batch = overflow_rows[start : start + 4 * _BATCH_SIZE]
        edges[unique_targets[batch]] = robust_prune(
            points, unique_targets[batch], merged[batch], settings, width
        )


def _complete_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, adding one for each subgraph that pruning left unreachable."""
    reached = np.r_[np.zeros(len(edges), bool), True]
    entry_points = frontier = entry_points.tolist()
    while True:
        while len(frontier):
            reached[frontier] = True
            targets = np.unique(edges[frontier])
            frontier = targets[~reached[targets]]
        if reached.all():
            return np.array(entry_points, np.int32)
        frontier = [int(reached.argmin())]
        entry_points = entry_points + frontier


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the sphere inversion x / |x|^2 (Zhou et al., 2019) and centre on the median.

    High-norm vectors have the largest inner products. Inversion moves them to the centre, where a
    Euclidean neighbour graph has the most edges. Vectors of equal norm keep their relative distances.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    log_norms = np.log(scaled_norms) + np.log(max_abs)
    radii = np.exp(np.clip(np.median(log_norms) - log_norms, -20, 20))
    points = vectors / max_abs / scaled_norms * radii
    return (points - np.median(points, axis=0)).astype(np.float32)


def _expansions_per_step(beam_width: int) -> int:
    """Return how many nodes to expand per step, scaled so that wide beams need no extra sorts."""
    return max(4, beam_width // 32)


def _append_zero_row(points: np.ndarray) -> np.ndarray:
    return np.vstack([points, np.zeros_like(points[:1])])


def _compact_rows(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort padding to the end of each row and truncate to the longest unpadded length."""
    max_length = np.count_nonzero(nodes < sentinel, axis=1).max(initial=1)
    return np.sort(nodes, axis=1)[:, :max_length]
