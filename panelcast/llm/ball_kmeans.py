"""The assignment step of Ball k-means (Xia et al., 2020), for one batch of integer points.

The points last assigned to a centroid (codebook entry) form its *ball*, whose radius is the largest
distance to any of them. A point at distance d can only move to a centroid within 2d of its own:

- centroids within twice the radius are the ball's *neighbours*, and all others are skipped;
- points closer than halfway to the nearest neighbour are in the *stable area* and do not move;
- an *annulus* starts halfway to each neighbour, and annulus k checks the nearest k neighbours.

All distances are integer squared distances and all bounds are inclusive, so the result matches a
brute-force comparison of every point with every centroid.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Assignment:
    """Each point's nearest centroid and squared distance, plus the number of distances computed."""

    entries: np.ndarray
    errors: np.ndarray
    distances_taken: int


def reassign(
    points: np.ndarray, codebook: np.ndarray, prev_labels: np.ndarray
) -> Assignment:
    """Reassign points from `prev_labels` to the nearest centroid, breaking ties by lowest index."""
    labels = prev_labels.copy()
    errors = _squared_norms(points - codebook[prev_labels])
    distance_count = len(points)
    for cluster in np.unique(prev_labels):
        members = np.flatnonzero(prev_labels == cluster)
        # Distances are squared, so the 2x bound becomes 4x.
        bounds = 4 * errors[members]
        centroid_distances = _squared_norms(codebook - codebook[cluster])
        neighbours = np.flatnonzero(
            (centroid_distances <= bounds.max()) & (np.arange(len(codebook)) != cluster)
        )
        for neighbour in neighbours[np.argsort(centroid_distances[neighbours])]:
            # The first iteration prunes the stable area; each later one prunes another annulus.
            is_candidate = bounds >= centroid_distances[neighbour]
            members = members[is_candidate]
            bounds = bounds[is_candidate]
            distances = _squared_norms(points[members] - codebook[neighbour])
            best_distances = errors[members]
            is_better = (distances < best_distances) | (
                (distances == best_distances) & (neighbour < labels[members])
            )
            labels[members[is_better]], errors[members[is_better]] = (
                neighbour,
                distances[is_better],
            )
            distance_count += len(members)
    return Assignment(labels, errors, distance_count)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
