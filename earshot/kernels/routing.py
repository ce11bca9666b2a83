"""Batch kernels that assign artists to catalogue cells and route queries to the cells to search.

The last cell is the *head* cell. It contains the highest-norm vectors, which alone determine most
top-k lists, and the smallest ids, which break the tie for zero-vector queries, where all artists
score equally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import to_matrix
from earshot.kernels.cones import ConeBounds, centroid_axes, nearest_cell, to_polar

Batches = Iterator[pa.RecordBatch]

_CHUNK_SIZE = 256


def cell_axes(centroids: np.ndarray) -> np.ndarray:
    axes = centroid_axes(centroids)
    return np.vstack([axes, np.zeros(axes.shape[1])])


def assign_artists(
    batches: Batches,
    centroids: np.ndarray,
    head_id_cutoff: int,
    head_norm_threshold: float,
) -> Batches:
    """Add each artist's ``cell``, its ``cosine`` similarity to the cell axis and its ``norm``."""
    axes = cell_axes(centroids)
    for batch in batches:
        vectors = to_matrix(batch["features"], axes.shape[1])
        directions, norms = to_polar(vectors)
        is_head = (np.asarray(batch["artist_id"]) <= head_id_cutoff) | (
            norms > head_norm_threshold
        )
        cells = np.where(is_head, len(centroids), nearest_cell(vectors, centroids))
        yield (
            _with_cell_column(batch, cells)
            .append_column("cosine", pa.array((directions * axes[cells]).sum(axis=1)))
            .append_column("norm", pa.array(norms))
        )


def to_home_cell(batches: Batches, cones: ConeBounds) -> Batches:
    """Add the ``cell`` to search first for each query, chosen as likely to contain high scores."""
    for queries, directions, norms in _iter_query_chunks(batches, cones):
        head_cell = len(cones.axis) - 1
        yield _with_cell_column(
            queries, np.where(norms > 0, cones.most_promising(directions), head_cell)
        )


def to_further_cells(batches: Batches, cones: ConeBounds) -> Batches:
    """Replicate each query to every other cell whose upper bound meets its ``_floor`` threshold."""
    for queries, directions, norms in _iter_query_chunks(batches, cones):
        thresholds = np.asarray(queries["_floor"])
        is_candidate = norms[:, None] * cones.ceiling(directions) >= thresholds[:, None]
        is_candidate[np.arange(len(queries)), np.asarray(queries["cell"])] = False
        query_indices, cells = np.nonzero(is_candidate)
        yield _with_cell_column(queries.drop_columns("cell").take(query_indices), cells)


def _iter_query_chunks(batches: Batches, cones: ConeBounds) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_SIZE):
            queries = batch.slice(start, _CHUNK_SIZE)
            yield queries, *to_polar(
                to_matrix(queries["features"], cones.axis.shape[1])
            )


def _with_cell_column(batch: pa.RecordBatch, cells: np.ndarray) -> pa.RecordBatch:
    return batch.append_column("cell", pa.array(cells, pa.int32()))
