"""Top-k maximum inner product search between one block of queries and one block of artists."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import flatten, index_within_run, concat_ranges, to_matrix
from earshot.kernels.cones import (
    NO_SCORE_THRESHOLD,
    ConeBounds,
    centroid_axes,
    fit_centroids,
    nearest_cell,
    to_polar,
)

_LEAF_SIZE = 256
_QUERY_BATCH = 4096
_TRIAL_QUERIES = 256
_MAX_UNSORTED = 20_000


class _Queries(NamedTuple):
    vectors: np.ndarray
    lengths: np.ndarray
    floors: np.ndarray
    banned_rows: np.ndarray
    banned_items: np.ndarray


class Tile:
    """A block of artists, split into leaves that are pruned if they can't improve a top-k list."""

    def __init__(
        self, artists: pa.Table, rank: int, max_candidates: int, decimals: int | None
    ):
        self.rank, self.decimals = rank, decimals
        artists = artists.sort_by("id")
        ids = np.asarray(artists["id"])
        vectors = to_matrix(artists["vector"], rank)
        centroids = fit_centroids(vectors, len(ids) // _LEAF_SIZE + 1)
        cells, (directions, norms) = nearest_cell(vectors, centroids), to_polar(vectors)

        order = np.lexsort((norms, cells))
        is_new_vector = np.r_[
            True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
        ]
        # Ties go to the smaller id, so duplicate vectors beyond max_candidates are never returned.
        order = order[index_within_run(np.cumsum(is_new_vector)) < max_candidates]

        self.ids = ids[order]
        self.vectors = vectors[order]
        self.by_id = np.argsort(order)
        self.starts = np.flatnonzero(
            index_within_run(cells[order]) % (4 * _LEAF_SIZE) == 0
        )
        self.ends = np.r_[self.starts[1:], len(order)]
        axes = centroid_axes(centroids)[cells[order]]
        self.cones = ConeBounds(
            axes[self.starts],
            np.minimum.reduceat((axes * directions[order]).sum(axis=1), self.starts),
            np.minimum.reduceat(norms[order], self.starts),
            np.maximum.reduceat(norms[order], self.starts),
        )

    def answer(
        self, queries: pa.Table, passthrough_cols: list[str], recall: float
    ) -> pa.Table:
        """Return each query's top-k rows: ``passthrough_cols``, position, artist_id and score."""
        slack = self._slack_for(queries, recall) if recall < 1.0 else 0.0
        results = []
        for start in range(0, len(queries), _QUERY_BATCH):
            batch = queries.slice(start, _QUERY_BATCH)
            rows, items, scores = self._search(self._unpack(batch), slack)
            columns = {name: batch[name].take(rows) for name in passthrough_cols}
            columns["position"] = pa.array(index_within_run(rows) + 1, pa.int32())
            results.append(
                pa.table(columns | {"artist_id": self.ids[items], "score": scores})
            )
        return pa.concat_tables(results)

    def _unpack(self, queries: pa.Table) -> _Queries:
        banned_ids, banned_counts = flatten(queries["_banned"])
        positions = np.searchsorted(self.ids, banned_ids, sorter=self.by_id)
        items = self.by_id[np.minimum(positions, len(self.ids) - 1)]
        in_tile = np.flatnonzero(self.ids[items] == banned_ids)
        in_tile = in_tile[np.argsort(items[in_tile])]
        return _Queries(
            to_matrix(queries["features"], self.rank),
            np.asarray(queries["_length"], dtype=np.int64),
            np.asarray(queries["_floor"]),
            np.repeat(np.arange(len(queries)), banned_counts)[in_tile],
            items[in_tile],
        )

    def _slack_for(self, queries: pa.Table, recall: float) -> float:
        """Estimate from a query sample how far bounds can be lowered while meeting ``recall``."""
        sample_rows = np.random.default_rng(0).permutation(len(queries))[
            :_TRIAL_QUERIES
        ]
        sample = self._unpack(queries.take(sample_rows))
        rows, items, scores = self._search(sample, 0.0)
        kth_scores = np.full(len(sample_rows), np.inf)
        np.minimum.at(kth_scores, rows, scores)
        leaves = np.searchsorted(self.starts, items, side="right") - 1
        directions, norms = to_polar(sample.vectors)
        rows, leaves = rows[norms[rows] > 0], leaves[norms[rows] > 0]
        bound_gaps = (
            self.cones.ceiling(directions)[rows, leaves]
            - kth_scores[rows] / norms[rows]
        )
        # The extra zero keeps the search exact when the sample has too few results for an estimate.
        return float(np.quantile(np.r_[0.0, bound_gaps], 1.0 - recall, method="lower"))

    def _search(self, queries: _Queries, slack: float) -> tuple[np.ndarray, ...]:
        """Get a threshold from each query's best leaf, then scan leaves whose bound reaches it."""
        directions, norms = to_polar(queries.vectors)
        # Matrix products only select candidates. Their low-order bits vary, so thresholds
        # include a tolerance.
        rounding_error = 0.0 if self.decimals is None else 2 * 10.0**-self.decimals
        tolerance = 1e-12 * norms * self.cones.longest.max() + rounding_error
        thresholds = np.where(norms > 0, queries.floors - tolerance, np.inf)
        candidates = [self._smallest_ids(queries, np.flatnonzero(norms == 0))]

        def add_candidates(rows: np.ndarray, leaf: int, scores: np.ndarray) -> int:
            hits, items = np.divmod(
                np.flatnonzero(scores >= thresholds[rows, None]), scores.shape[1]
            )
            candidates.append((rows[hits], items + self.starts[leaf]))
            return len(hits)

        seed_leaves = self.cones.most_promising(directions)
        for leaf in np.unique(seed_leaves):
            rows = np.flatnonzero(seed_leaves == leaf)
            scores = self._score_leaf(queries, rows, leaf)
            kth_index = scores.shape[1] - queries.lengths[rows]
            kth_scores = (
                np.sort(scores, axis=1)[np.arange(len(rows)), np.maximum(kth_index, 0)]
                - tolerance[rows]
            )
            thresholds[rows] = np.maximum(
                thresholds[rows],
                np.where(kth_index >= 0, kth_scores, NO_SCORE_THRESHOLD),
            )
            add_candidates(rows, leaf, scores)

        n_unsorted = 0
        for leaf in np.argsort(-self.cones.longest):
            if (norms * (self.cones.longest[leaf] - slack) < thresholds).all():
                break
            upper_bounds = norms * (self.cones.ceiling(directions, leaf) - slack)
            rows = np.flatnonzero((upper_bounds >= thresholds) & (seed_leaves != leaf))
            if len(rows):
                n_unsorted += add_candidates(
                    rows, leaf, self._score_leaf(queries, rows, leaf)
                )
            if n_unsorted > _MAX_UNSORTED + len(candidates[0][0]):
                rows, items, scores = self._best_of(queries, candidates)
                is_kth = index_within_run(rows) + 1 == queries.lengths[rows]
                np.maximum.at(
                    thresholds, rows[is_kth], scores[is_kth] - tolerance[rows[is_kth]]
                )
                candidates, n_unsorted = [(rows, items)], 0
        return self._best_of(queries, candidates)

    def _score_leaf(self, queries: _Queries, rows: np.ndarray, leaf: int) -> np.ndarray:
        start, end = self.starts[leaf], self.ends[leaf]
        scores = queries.vectors[rows] @ self.vectors[start:end].T
        in_leaf = slice(*np.searchsorted(queries.banned_items, (start, end)))
        banned_rows = queries.banned_rows[in_leaf]
        banned_items = queries.banned_items[in_leaf]
        positions = np.minimum(np.searchsorted(rows, banned_rows), len(rows) - 1)
        is_present = rows[positions] == banned_rows
        scores[positions[is_present], banned_items[is_present] - start] = -np.inf
        return scores

    def _smallest_ids(
        self, queries: _Queries, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smallest allowed ids for zero-vector queries, which tie on every artist."""
        n_banned = np.bincount(queries.banned_rows, minlength=len(queries.lengths))
        counts = np.minimum((queries.lengths + n_banned)[rows], len(self.ids))
        rows = np.repeat(rows, counts)
        items = self.by_id[concat_ranges(0, counts)]
        banned_keys = queries.banned_rows * len(self.ids) + queries.banned_items
        is_allowed = ~np.isin(rows * len(self.ids) + items, banned_keys)
        return rows[is_allowed], items[is_allowed]

    def _best_of(
        self, queries: _Queries, candidates: list[tuple]
    ) -> tuple[np.ndarray, ...]:
        """Rescore candidates term by term, so equal vectors tie exactly, and keep the top k."""
        rows, items = (np.concatenate(arrays) for arrays in zip(*candidates))
        scores = np.zeros(len(rows))
        for dim in range(self.rank):
            scores += queries.vectors[rows, dim] * self.vectors[items, dim]
        sort_scores = scores if self.decimals is None else scores.round(self.decimals)
        order = np.lexsort((self.ids[items], -sort_scores, rows))
        order = order[index_within_run(rows[order]) < queries.lengths[rows[order]]]
        return rows[order], items[order], scores[order]


def search_tile(
    queries: pa.Table,
    artists: pa.Table,
    passthrough_cols: list[str],
    rank: int,
    decimals: int | None,
    recall: float,
) -> pa.Table:
    """Find the top-k artists (id, vector) for each query (features, _length, _floor, _banned)."""
    if not len(queries) or not len(artists):
        return pa.table({})
    max_candidates = (
        np.asarray(queries["_length"]) + flatten(queries["_banned"])[1]
    ).max()
    return Tile(artists, rank, max_candidates, decimals).answer(
        queries, passthrough_cols, recall
    )
