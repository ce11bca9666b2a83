"""Byte-pair encoding (BPE) and decoding for one partition, using embedded DuckDB queries."""

import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from earshot.kernels.arrays import flatten, concat_ranges
from earshot.llm.kernels import pretokens
from earshot.llm.kernels.words import (
    iter_bounded_slices,
    to_binary_array,
    sizes_to_offsets,
)

# Each row stores its next token, so iterations need no sort. A merge drops the pair's first row,
# writes the merged token to its second row, and updates next_token on the preceding row.
_MERGE_SQL = """
WITH RECURSIVE state(word, place, token, next_token, is_final) AS (
    SELECT word, place, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN place > chosen THEN place - 1 ELSE place END,
           CASE WHEN place = chosen + 1 THEN merged ELSE token END,
           CASE WHEN place = chosen - 1 THEN merged ELSE next_token END,
           chosen IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 16)::INTEGER AS merged, (best & 65535)::INTEGER AS chosen
        FROM (
            SELECT word, min(merged::BIGINT * 65536 + place) AS best
            FROM state JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM chosen
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

# Bytes are hex-encoded because a token may end mid-character and string_agg only accepts text.
_DECODE_SQL = """
SELECT text_no, unhex(string_agg(hex, '' ORDER BY place)), count(*)
FROM token_rows JOIN vocabulary USING (token)
GROUP BY text_no
"""

# The query runs one iteration per merge, so its cost is quadratic in word length.
_LONGEST_QUERY_WORD = 256
_BYTES_PER_SPLIT = 700_000
_BYTES_PER_MERGE = 250_000
_TOKENS_PER_DECODE = 400_000
_REMEMBERED_BYTES = 8_000_000


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return all token pairs that concatenate to a token. The merged ID is also the merge rank."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), ["token", "next_token", "merged"])


def pack_token_ids(token_ids: pa.Array, id_bytes: int) -> pa.Array:
    """Serialize each list of IDs as little-endian unsigned integers of ``id_bytes`` bytes."""
    ids, sizes = flatten(token_ids)
    return to_binary_array(
        ids.astype(f"<u{id_bytes}").tobytes(), sizes_to_offsets(sizes) * id_bytes
    )


class BpeCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(
        self, ranks: dict[bytes, int], merges: pa.Table, char_classes: np.ndarray
    ) -> None:
        self._ranks, self._classes = ranks, char_classes
        ids = pa.array(ranks.values(), pa.int32())
        # Cache of word to token IDs: the vocabulary first, then words from earlier batches.
        self._known = pa.array(list(ranks), pa.binary())
        self._known_ids = pa.ListArray.from_arrays(np.arange(len(ids) + 1), ids)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        vocabulary = pa.table({"token": ids, "hex": [token.hex() for token in ranks]})
        self._database.from_arrow(vocabulary).create("vocabulary")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's token IDs, slice by slice. Each distinct word is encoded only once."""
        slices = iter_bounded_slices([texts], _BYTES_PER_SPLIT)
        chunks = [pretokens.split(chunk.to_pylist(), self._classes) for chunk in slices]
        text_offsets = [offsets for _, offsets in chunks]
        words = (
            pa.chunked_array([chunk for chunk, _ in chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        del chunks
        pa.default_memory_pool().release_unused()
        word_token_ids = self._encode_words(words.dictionary)
        start = 0
        pa.default_memory_pool().release_unused()
        for offsets in text_offsets:
            ids = word_token_ids.take(words.indices.slice(start, offsets[-1]))
            start += offsets[-1]
            yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes, or to null if it contains an unknown or null ID."""
        ids, sizes = flatten(token_ids)
        text_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        chunks = [[] for _ in sizes]
        n_decoded = np.zeros_like(sizes)
        for start in range(0, len(ids), _TOKENS_PER_DECODE):
            batch = slice(start, start + _TOKENS_PER_DECODE)
            positions = np.arange(len(ids[batch]), dtype=np.int32)
            rows = pa.table(
                {
                    "text_no": text_indices[batch],
                    "place": positions,
                    "token": ids[batch],
                }
            )
            self._database.register("token_rows", rows)
            for text_index, chunk, n_tokens in self._database.execute(
                _DECODE_SQL
            ).fetchall():
                chunks[text_index].append(chunk)
                n_decoded[text_index] += n_tokens
        return pa.array(
            list(map(b"".join, chunks)), pa.binary(), mask=n_decoded != sizes
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, running BPE only on cache misses.

        If the cache exceeds its size limit, it is reset to the vocabulary plus ``words``.
        """
        uncached = words.filter(pc.invert(pc.is_in(words, self._known)))
        is_long = pc.binary_length(uncached).to_numpy() > _LONGEST_QUERY_WORD
        short_words = uncached.filter(~is_long)
        long_words = uncached.filter(is_long)
        short_ids = map(
            self._merge, iter_bounded_slices([short_words], _BYTES_PER_MERGE)
        )
        long_ids = [
            _merge_long_word(word, self._ranks) for word in long_words.to_pylist()
        ]
        long_ids = pa.array(long_ids, self._known_ids.type)
        self._known = pa.concat_arrays([self._known, short_words, long_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *short_ids, long_ids])
        word_token_ids = self._known_ids.take(pc.index_in(words, self._known))
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = pa.concat_arrays([self._known[: len(self._ranks)], words])
            self._known_ids = pa.concat_arrays(
                [self._known_ids[: len(self._ranks)], word_token_ids]
            )
        return word_token_ids

    def _merge(self, words: pa.Array) -> pa.Array:
        sizes = pc.binary_length(words).to_numpy()
        tokens = self._byte_ids[
            np.frombuffer(b"".join(words.to_numpy(False)), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(sizes) - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "place": concat_ranges(0, sizes).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        merged = self._database.execute(_MERGE_SQL).fetchnumpy()
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(merged["word"])), merged["token"]
        )


class TiktokenCodec(BpeCodec):
    """Produces the same IDs as ``BpeCodec``, but delegates merging to native ``tiktoken`` code."""

    def __init__(
        self, ranks: dict[bytes, int], merges: pa.Table, char_classes: np.ndarray
    ) -> None:
        super().__init__(ranks, merges, char_classes)
        self._encoding = tiktoken.Encoding(
            "whole words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(False)
        return pa.array(
            list(map(self._encoding.encode_ordinary, texts)), pa.list_(pa.int32())
        )


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as ``_MERGE_SQL``, using a heap of candidate pairs."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, boundary, end))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
