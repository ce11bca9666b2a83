"""Cluster vectors into cells and compute per-cell upper bounds on the dot product.

Uses the cone bound from Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (KDD 2012).
"""

from typing import NamedTuple

import numpy as np

SAMPLE_PER_CELL = 32

# Sentinel score threshold used until a top-k list is full.
NO_SCORE_THRESHOLD = -1e300

# The norm dominates most dot products, so clustering weights it much more heavily than direction.
_LENGTH_WEIGHT = 8.0
_LLOYD_STEPS = 5
_CHUNK_SIZE = 512
_COSINE_TOLERANCE = 1e-6


class ConeBounds(NamedTuple):
    """Per-cell bounding cones: unit axis, minimum member cosine to that axis, and norm range."""

    axis: np.ndarray
    cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def ceiling(
        self, directions: np.ndarray, cells: int | slice = slice(None)
    ) -> np.ndarray:
        """Return an upper bound on each unit vector's score in the given cell or cells."""
        axis_cos = np.clip(directions @ self.axis[cells].T, -1.0, 1.0)
        cone_cos = np.clip(self.cosine[cells], -1.0, 1.0)
        boundary_cos = axis_cos * cone_cos + np.sqrt(
            (1.0 - axis_cos * axis_cos) * (1.0 - cone_cos * cone_cos)
        )
        max_cos = np.where(axis_cos >= cone_cos, 1.0, boundary_cos) + _COSINE_TOLERANCE
        return np.maximum(max_cos * self.longest[cells], max_cos * self.shortest[cells])

    def most_promising(self, directions: np.ndarray) -> np.ndarray:
        """Select a cell for each unit vector that is likely to contain high scores."""
        return (directions @ (self.axis.T * self.longest) + self.longest).argmax(axis=1)


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose vectors into unit directions and norms. Zero vectors get a zero direction."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1.0)[:, None], norms


def fit_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit up to ``n_cells`` k-means centroids on direction and log norm, for ``nearest_cell``."""
    sample_indices = np.random.default_rng(0).permutation(len(sample))[
        : n_cells * SAMPLE_PER_CELL
    ]
    sample = sample[sample_indices]
    features = _clustering_features(sample)
    centroids = features[:n_cells]
    for _ in range(_LLOYD_STEPS):
        assignments = nearest_cell(sample, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, features)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest_cell(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids * centroids).sum(axis=1) / 2
    chunks = np.array_split(
        _clustering_features(vectors), len(vectors) // _CHUNK_SIZE + 1
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def centroid_axes(centroids: np.ndarray) -> np.ndarray:
    return to_polar(centroids[:, :-1])[0]


def _clustering_features(vectors: np.ndarray) -> np.ndarray:
    directions, norms = to_polar(vectors)
    return np.column_stack(
        [directions, _LENGTH_WEIGHT * np.log(np.maximum(norms, 1e-30))]
    )
