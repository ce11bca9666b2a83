"""N-gram scoring stages: explode a segment, aggregate and join counts, and score a segment.

Rows are shuffled between stages in blocks, one per segment and partition. Partitions are ranges of
n-gram hashes and blocks are sorted by key, so totals can be sent back without their keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from earshot.kernels.arrays import concat_ranges, find_runs
from earshot.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    iter_bounded_slices,
    splitmix64,
)


def explode_ngrams(
    segment: pa.Table, order: int, key_bits: int, n_partitions: int
) -> pa.Table:
    """Return a segment's distinct n-grams up to ``order``, with counts from ``is_counted`` texts."""
    hashes, text_indices, positions = _hash_words(segment)
    is_counted = segment["is_counted"].to_numpy()[text_indices]
    ngrams = list(_iter_ngrams(hashes, positions, order, key_bits))
    keys = np.sort(np.concatenate([keys for _, keys in ngrams]))
    keys = keys[find_runs(keys)[0]]
    counted_keys = np.sort(
        np.concatenate([keys[is_counted[ends]] for ends, keys in ngrams])
    )
    counts = np.diff(np.searchsorted(counted_keys, keys), append=len(counted_keys))
    return _partition_into_blocks(
        segment["segment"][0].as_py(), keys, counts, key_bits, n_partitions
    )


def combine_blocks(
    blocks: pa.Table, group_size: int, key_bits: int, n_partitions: int
) -> pa.Table:
    """Pre-aggregate a group of segments into one segment, repartitioned into finer key ranges."""
    keys, counts, _ = _aggregate_counts(blocks)
    return _partition_into_blocks(
        blocks["segment"][0].as_py() // group_size, keys, counts, key_bits, n_partitions
    )


def join_totals(blocks: pa.Table) -> pa.Table:
    """Aggregate one partition's counts by key and join the totals back to each block."""
    _, totals, block_rows = _aggregate_counts(blocks)
    return _build_block_totals(blocks, totals, block_rows)


def pass_back(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Join ``answers``, the totals for the output of ``combine_blocks``, to its input blocks."""
    *_, block_rows = _aggregate_counts(blocks)
    return _build_block_totals(blocks, _unpack_totals(answers), block_rows)


def score(
    segment: pa.Table, answers: pa.Table, order: int, key_bits: int, backoff: float
) -> pa.Table:
    """Sum each text's log scores. Unigram counts are not yet normalized by corpus size."""
    hashes, text_indices, positions = _hash_words(segment)
    is_counted = segment["is_counted"].to_numpy()
    totals = _unpack_totals(answers)

    # Leave-one-out counts for each position and n-gram length: exclude the text's own occurrences.
    lookups, distinct_keys = [], []
    for ends, keys in _iter_ngrams(hashes, positions, order, key_bits):
        sort_order = np.argsort(keys, stable=True)
        ends, keys = ends[sort_order], keys[sort_order]
        starts, sizes = find_runs(keys)
        _, n_in_text = find_runs(
            splitmix64(keys) + text_indices[ends].astype(np.uint64)
        )
        lookups.append(
            (
                ends,
                sizes.astype(np.int32),
                np.repeat(n_in_text.astype(np.int32), n_in_text),
            )
        )
        distinct_keys.append(keys[starts])
    segment_keys = np.sort(np.concatenate(distinct_keys), stable=True)
    segment_keys = segment_keys[find_runs(segment_keys)[0]]

    max_order = np.minimum(positions + 1, order)
    log_scores = np.zeros(len(hashes))
    matched_order = np.zeros(len(hashes), np.int8)
    prev_counts = None
    for length, ((ends, sizes, n_in_text), keys) in enumerate(
        zip(lookups, distinct_keys), 1
    ):
        counts = np.zeros(len(hashes))
        counts[ends] = np.repeat(totals[np.searchsorted(segment_keys, keys)], sizes)
        counts[ends] -= n_in_text * is_counted[text_indices[ends]]
        seen = np.flatnonzero(counts)
        context_counts = (
            1 if length == 1 else np.maximum(prev_counts[seen - 1], counts[seen])
        )
        log_scores[seen], matched_order[seen] = (
            np.log(counts[seen] / context_counts),
            length,
        )
        prev_counts = counts
    log_scores += (max_order - matched_order) * np.log(backoff)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, minlength=len(segment)).astype(
            np.float64
        )

    count_masks = {
        "n_words": positions >= 0,
        "n_unseen": matched_order == 0,
        "n_single": matched_order <= 1,
        "n_full_order": matched_order == order,
    }
    count_columns = {
        name: sum_by_text(mask).astype(np.int64) for name, mask in count_masks.items()
    }
    passthrough_columns = {name: segment[name] for name in ("doc_id", "is_counted")}
    return pa.table(
        passthrough_columns | count_columns | {"partial_score": sum_by_text(log_scores)}
    )


def _partition_into_blocks(
    segment_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    key_bits: int,
    n_partitions: int,
) -> pa.Table:
    partitions = ((keys >> (key_bits - 32)) * n_partitions >> 32).astype(np.int32)
    starts, sizes = find_runs(partitions)
    blocks = [slice(start, start + size) for start, size in zip(starts, sizes)]
    columns = {
        "segment": np.full(len(blocks), segment_id, np.int32),
        "partition": partitions[starts],
        "gaps": pa.array(
            [
                _compress_integers(np.diff(keys[b], prepend=np.uint64(0)))
                for b in blocks
            ],
            "binary",
        ),
        "counts": pa.array(
            [_compress_integers(counts[block]) for block in blocks], "binary"
        ),
    }
    return pa.table(columns)


def _aggregate_counts(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each block's indices into them."""
    keys = [np.cumsum(_unpack(deltas)) for deltas in blocks["gaps"].to_pylist()]
    ends = np.cumsum([len(block) for block in keys])
    keys = np.concatenate(keys)
    counts = np.concatenate([_unpack(block) for block in blocks["counts"].to_pylist()])
    sort_order = np.argsort(keys, stable=True)
    keys, rows = keys[sort_order], np.empty(len(keys), np.int32)
    starts, sizes = find_runs(keys)
    rows[sort_order] = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    return (
        keys[starts],
        np.add.reduceat(counts[sort_order], starts),
        np.split(rows, ends[:-1]),
    )


def _build_block_totals(
    blocks: pa.Table, totals: np.ndarray, block_rows: list[np.ndarray]
) -> pa.Table:
    compressed = pa.array(
        [_compress_integers(totals[rows]) for rows in block_rows], "binary"
    )
    return blocks.select(["segment", "partition"]).append_column("totals", compressed)


def _unpack_totals(answers: pa.Table) -> np.ndarray:
    totals = map(_unpack, answers.sort_by("partition")["totals"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *totals])


def _hash_words(segment: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash, text index and position within that text."""
    hashes, sizes = [], []
    for texts in iter_bounded_slices(segment["text"].chunks):
        words = TokenizedBatch(texts.to_pylist(), NOT_ALPHANUMERIC)
        hashes.append(words.hashes())
        sizes.append(words.sizes)
    sizes = np.concatenate(sizes)
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return (
        np.concatenate(hashes),
        text_indices,
        concat_ranges(0, sizes).astype(np.int32),
    )


def _iter_ngrams(
    hashes: np.ndarray, positions: np.ndarray, order: int, key_bits: int
) -> Iterator[tuple]:
    """For each length, yield the end indices and keys of the n-grams that fit within one text."""
    keys = hashes
    for length in range(1, order + 1):
        ends = np.flatnonzero(positions >= length - 1).astype(np.int32)
        yield ends, keys[ends] >> (64 - key_bits)
        keys = splitmix64(splitmix64(np.roll(keys, 1)) + hashes)


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress with zstd after splitting into byte planes, which helps with small integers."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()
