"""Least-squares step of implicit-feedback ALS for one block of confidence matrix cells.

Each normal equation is stored as a row of sums, ``[sum(w * y @ y.T), sum(t * y), n]``, so the
partial sums of an id that spans several blocks can be combined by addition.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import (
    concat_and_clear,
    narrow,
    find_runs,
    to_lists,
    to_matrix,
    rebatch_by_key,
)

# Approximate number of cells that a task buffers as table rows at a time.
SLICE_CELLS = 100_000

_BATCH_VALUES = 500_000


class GroupedCells(NamedTuple):
    """Cells sorted and grouped by id. ``others`` indexes rows of the fixed factor matrix."""

    ids: np.ndarray
    sizes: np.ndarray
    n_positive: np.ndarray
    others: np.ndarray
    absolute_plays: np.ndarray
    positive_plays: np.ndarray
    positive_rows: np.ndarray


def group_cells(cells: pa.Table, key: str, factor_indices: np.ndarray) -> GroupedCells:
    """Group a table of confidence cells by the ``key`` column."""
    order = np.argsort(cells[key].to_numpy(), stable=True)
    ids, *sums = (
        cells[name].to_numpy()[order]
        for name in (key, "absolute_plays", "positive_plays", "n_positive")
    )
    starts, sizes = find_runs(ids)
    downcast_columns = map(narrow, (factor_indices[order], *sums))
    return GroupedCells(
        ids[starts], sizes, np.add.reduceat(sums[-1], starts), *downcast_columns
    )


def compute_equation_sums(
    cells: GroupedCells, factors: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the normal equation sums over ``cells``, with one row per id."""
    rank = factors.shape[1]
    sums = np.empty((len(cells.ids), rank * rank + rank + 1))
    for rows, batch_factors, weight, target in _iter_padded_batches(
        cells, factors, alpha
    ):
        lhs = (batch_factors * weight).mT @ batch_factors
        rhs = batch_factors.mT @ target
        terms = [lhs.reshape(len(rows), -1), rhs[:, :, 0], cells.n_positive[rows]]
        sums[rows] = np.column_stack(terms)
    return sums


def solve_sums(sums: np.ndarray, gram: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve each fully aggregated row of normal equation sums for its factor vector."""
    rank = len(gram)
    lhs, rhs, n_positive = np.split(sums, [rank * rank, -1], axis=1)
    ridge = reg_param * n_positive.clip(1)[:, :, None] * np.eye(rank)
    return np.linalg.solve(lhs.reshape(-1, rank, rank) + gram + ridge, rhs[:, :, None])[
        :, :, 0
    ]


def to_eigenbasis(
    factors: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rotate ``factors`` in place into the eigenbasis of ``gram``.

    Returns the eigenvalues and eigenvectors.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    for chunk in np.array_split(factors, factors.size // _BATCH_VALUES + 1):
        chunk[:] = chunk @ eigenvectors
    return eigenvalues, eigenvectors


def solve_cells(
    cells: GroupedCells,
    factors: np.ndarray,
    eigendecomposition: tuple,
    alpha: float,
    reg_param: float,
) -> np.ndarray:
    """Solve for each id's factor vector. ``cells`` must contain all the cells of each id.

    ``factors`` must already be rotated by ``to_eigenbasis``, which returns ``eigendecomposition``.
    In that basis, every term except the cells' own contribution is diagonal. Most ids have fewer
    cells than the rank, so the Woodbury identity reduces their system to one equation per cell.
    """
    eigenvalues, eigenvectors = eigendecomposition
    rank = len(eigenvectors)
    solutions = np.empty((len(cells.ids), rank))
    for rows, batch_factors, weight, target in _iter_padded_batches(
        cells, factors, alpha
    ):
        diagonal = eigenvalues.clip(0) + reg_param * cells.n_positive[rows, None].clip(
            1
        )
        if batch_factors.shape[1] < rank:
            scaled = (batch_factors / diagonal[:, None]).mT
            lhs = weight * (batch_factors @ scaled) + np.eye(batch_factors.shape[1])
            solutions[rows] = (scaled @ np.linalg.solve(lhs, target))[:, :, 0]
        else:
            lhs = (batch_factors * weight).mT @ batch_factors
            lhs[:, range(rank), range(rank)] += diagonal
            solutions[rows] = np.linalg.solve(lhs, batch_factors.mT @ target)[:, :, 0]
    return solutions @ eigenvectors.T


def solve_block(
    batches: Iterator[pa.RecordBatch], gram: np.ndarray, alpha: float, reg_param: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row per id, with its factor vector in ``values``, or partial sums if ``is_split``.

    The input must contain the ``features`` rows first and then the cells, each sorted by ``id``.
    Only the vectors are kept in memory; cells are streamed and solved in slices. An ``other_id``
    with no vector is treated as a zero vector.
    """
    rank = len(gram)
    id_chunks = [np.zeros(0, np.int64)]
    vector_chunks = []
    for is_cell, batch_group in groupby(
        _split_vectors_and_cells(batches),
        lambda batch: not batch["other_id"].null_count,
    ):
        if not is_cell:
            for batch in batch_group:
                id_chunks.append(batch["id"].to_numpy().copy())
                vector_chunks.append(
                    batch["features"].flatten().to_numpy().reshape(-1, rank).copy()
                )
            continue
        vector_chunks.append(np.zeros((1, rank)))
        vector_ids, vectors = concat_and_clear(id_chunks), concat_and_clear(
            vector_chunks
        )
        for cells in rebatch_by_key(batch_group, "id", SLICE_CELLS):
            other_ids, factor_indices = np.unique(
                cells["other_id"], return_inverse=True
            )
            start, end = (
                np.searchsorted(vector_ids, other_ids, side)
                for side in ("left", "right")
            )
            factors = vectors[np.where(start < end, start, -1)].astype(np.float64)
            is_split = cells["is_split"].to_numpy()
            unsplit_cells, split_cells = (
                group_cells(cells.filter(mask), "id", factor_indices[mask])
                for mask in (~is_split, is_split)
            )
            yield from _build_result_table(
                split_cells.ids,
                True,
                compute_equation_sums(split_cells, factors, alpha),
            ).to_batches()
            solutions = solve_cells(
                unsplit_cells, factors, to_eigenbasis(factors, gram), alpha, reg_param
            )
            yield from _build_result_table(
                unsplit_cells.ids, False, solutions
            ).to_batches()


def solve_partial_sums(
    partial_sums: pa.Table, gram: np.ndarray, reg_param: float
) -> pa.Table:
    """Aggregate one split id's partial sums (one row per block) and solve for its factor vector."""
    rank = len(gram)
    sums = to_matrix(partial_sums["values"], rank * rank + rank + 1).sum(
        axis=0, keepdims=True
    )
    return _build_result_table(
        np.asarray(partial_sums["id"])[:1], False, solve_sums(sums, gram, reg_param)
    )


def _split_vectors_and_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at the boundary between vector rows and cell rows."""
    for batch in batches:
        n_vectors = batch["other_id"].null_count
        yield from filter(len, (batch[:n_vectors], batch[n_vectors:]))


def _iter_padded_batches(
    cells: GroupedCells, factors: np.ndarray, alpha: float
) -> Iterator[tuple]:
    """Bucket ids by cell count and yield padded batches for batched matrix multiplication."""
    rank = factors.shape[1]
    starts = np.cumsum(cells.sizes) - cells.sizes
    pad_multiple = 2 ** (np.log2(cells.sizes).astype(int) - 1).clip(0)
    padded_sizes = -(-cells.sizes // pad_multiple) * pad_multiple
    for size in np.unique(padded_sizes):
        bucket_rows = np.flatnonzero(padded_sizes == size)
        batch_size = max(1, _BATCH_VALUES // (rank * (size + rank)))
        for offset in range(0, len(bucket_rows), batch_size):
            rows = bucket_rows[offset : offset + batch_size]
            valid_mask = np.arange(size) < cells.sizes[rows, None]
            indices = starts[rows, None] + np.arange(size) * valid_mask
            weight = alpha * cells.absolute_plays[indices] * valid_mask
            target = (
                alpha * cells.positive_plays[indices] + cells.positive_rows[indices]
            ) * valid_mask
            yield rows, factors.take(cells.others[indices], axis=0), weight[
                ..., None
            ], target[..., None]


def _build_result_table(
    ids: np.ndarray, is_split: bool, values: np.ndarray
) -> pa.Table:
    split_flags = np.full(len(ids), is_split)
    return pa.table({"id": ids, "is_split": split_flags, "values": to_lists(values)})
