"""Shingle sets and MinHash signatures for a batch of texts, and similarity edges within a tile."""

import numpy as np
import pyarrow as pa
import xxhash

from earshot.kernels.arrays import flatten, index_within_run, concat_ranges, find_runs
from earshot.llm.kernels.words import (
    WHITE_SPACE,
    TokenizedBatch,
    sizes_to_offsets,
    splitmix64,
)

N_COORDINATES = 128

_COORDINATES_PER_PROBE = 32
_PAIRS_PER_PROBE = 50_000
_LONGEST_MERGED_LIST = 8
_LISTS_PER_PRODUCT = 1_000


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = TokenizedBatch(texts, WHITE_SPACE)
    hashes = words.hashes()
    words_remaining = np.repeat(words.sizes, words.sizes) - concat_ranges(
        0, words.sizes
    )
    shingles = splitmix64(hashes)
    for offset in range(1, shingle_size):
        extended = splitmix64(shingles + np.roll(hashes, -offset))
        shingles = np.where(words_remaining > offset, extended, shingles)
    ends = words.first + np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(words.first, ends)
    ]


def sketch(texts: list[bytes], shingle_size: int) -> dict:
    """Compute each text's ``shingles``, their count, a set ``digest`` and a MinHash ``signature``.

    Each signature entry is a hash of a coordinate and the set's minimum hash at that coordinate.
    An empty set has an empty signature.
    """
    sets = shingle_sets(texts, shingle_size)
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    offsets = sizes_to_offsets(sizes)
    coordinates = np.arange(1, N_COORDINATES + 1, dtype=np.uint64)
    starts = offsets[:-1][sizes > 0]
    min_hashes = [
        np.minimum.reduceat(all_shingles * factor, starts)
        for factor in splitmix64(coordinates) | 1
    ]
    postings = (
        splitmix64(np.column_stack(min_hashes) + coordinates).view(np.int64).ravel()
    )
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "shingles": pa.ListArray.from_arrays(offsets, all_shingles.view(np.int64)),
        "signature": pa.ListArray.from_arrays(
            sizes_to_offsets((sizes > 0) * N_COORDINATES), postings
        ),
    }


def find_tile_edges(
    tile: pa.Table, min_matches: int, min_jaccard_percent: int
) -> pa.Table:
    """Return at most one edge per row, preserving the connected components of the similar pairs."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    shingles, sizes = flatten(tile["shingles"])

    postings, n_postings = flatten(tile["prefix"])
    is_candidate = _intersection_sizes(postings, n_postings) > 0
    is_candidate &= components[:, None] < components
    left, right = (side.astype(np.int32) for side in np.nonzero(is_candidate))
    signatures = flatten(tile["signature"])[0].astype(np.int32).reshape(len(tile), -1)
    has_enough_matches = _has_min_matches(signatures, left, right, min_matches)
    left = left[has_enough_matches]
    right = right[has_enough_matches]

    is_paired = np.zeros(len(tile), np.bool_)
    is_paired[left] = is_paired[right] = True
    overlap = _intersection_sizes(
        shingles[np.repeat(is_paired, sizes)], sizes * is_paired
    )
    overlap = overlap[left, right].astype(np.int64)
    is_similar = 100 * overlap >= min_jaccard_percent * (
        sizes[left] + sizes[right] - overlap
    )
    roots = doc_ids[
        _find_component_roots(left[is_similar], right[is_similar], len(tile))
    ]
    return pa.table({"high": doc_ids[roots != doc_ids], "low": roots[roots != doc_ids]})


def _has_min_matches(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: int
) -> np.ndarray:
    """Check which pairs match on at least ``min_matches`` coordinates, pruning failures early."""
    mismatches = np.zeros(len(left), np.int16)
    max_mismatches = N_COORDINATES - min_matches
    for start in range(0, N_COORDINATES, _COORDINATES_PER_PROBE):
        chunk = np.ascontiguousarray(
            signatures[:, start : start + _COORDINATES_PER_PROBE]
        )
        candidates = np.flatnonzero(mismatches <= max_mismatches)
        for pairs in np.array_split(
            candidates, 1 + len(candidates) // _PAIRS_PER_PROBE
        ):
            mismatches[pairs] += (chunk[left[pairs]] != chunk[right[pairs]]).sum(
                axis=1, dtype=np.int16
            )
    return mismatches <= max_mismatches


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of distinct sets, using an inverted index."""
    sort_order = np.argsort(values, stable=True)
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[sort_order]
    starts, lengths = find_runs(values[sort_order])
    counts = np.zeros((len(sizes), len(sizes)), np.int32)

    is_short = lengths <= _LONGEST_MERGED_LIST
    positions = index_within_run(values[sort_order]) * np.repeat(is_short, lengths)
    for lag in range(1, _LONGEST_MERGED_LIST):
        pair_ends = np.flatnonzero(positions >= lag)
        pairs = set_indices[pair_ends] * len(sizes) + set_indices[pair_ends - lag]
        np.add.at(counts.ravel(), pairs, np.int32(1))
    counts = counts + counts.T

    # Count long posting lists by multiplying 0/1 incidence matrices. Sort them by first entry,
    # since lists that start with the same set mostly contain the same sets.
    long_lists = np.flatnonzero(~is_short)
    long_lists = long_lists[np.argsort(set_indices[starts[long_lists]], stable=True)]
    for batch in np.array_split(long_lists, 1 + len(long_lists) // _LISTS_PER_PRODUCT):
        entries = set_indices[concat_ranges(starts[batch], lengths[batch])]
        batch_sets, rows = np.unique(entries, return_inverse=True)
        incidence = np.zeros((len(batch_sets), len(batch)), np.float32)
        incidence[rows, np.repeat(np.arange(len(batch)), lengths[batch])] = 1
        counts[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return counts


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows, dtype=np.int32)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
