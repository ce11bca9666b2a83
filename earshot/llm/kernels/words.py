"""Vectorised tokenisation of batches of UTF-8 texts into words and word n-grams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earshot.kernels.arrays import find_runs

# Word separators: either ASCII whitespace or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def iter_bounded_slices(
    columns: Iterable[pa.Array], n_bytes: int = 2_000_000
) -> Iterator[pa.Array]:
    """Yield slices of about ``n_bytes`` from binary columns, in order, never splitting a text."""
    for column in columns:
        ends = sizes_to_offsets(pc.binary_length(column))[1:]
        for start, count in zip(*find_runs(ends // n_bytes)):
            yield column.slice(start, count)


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive slices, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_values(values: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_words(texts: list[bytes], separators: bytes) -> list[int]:
    """Return the number of words in each text."""
    word_byte_mask = _build_word_byte_mask(separators)
    return [(b" " + text).translate(word_byte_mask).count(b"\0\1") for text in texts]


def _build_word_byte_mask(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))


class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts, in order, with ASCII letters lowercased.

    Word ``i`` is ``vocabulary[ids[i]]``. Text ``t`` has ``sizes[t]`` words, starting at index
    ``first[t]``.
    """

    def __init__(self, texts: list[bytes], separators: bytes) -> None:
        self._joined = b" ".join([b"", *texts, b""]).lower()
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(
            self._joined.translate(_build_word_byte_mask(separators)), np.bool_
        )
        self._edges = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        starts, ends = self._edges.T

        word_bytes = self._joined.translate(None, separators)
        encoded = to_binary_array(
            word_bytes, sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self.vocabulary: list[bytes] = encoded.dictionary.to_numpy(False).tolist()
        self.ids = encoded.indices.to_numpy()
        bounds = np.searchsorted(starts, self._text_starts)
        self.first = bounds[:-1]
        self.sizes = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_values(self.vocabulary)[self.ids]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def spans(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given words in their texts, in code points."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self._text_starts[
            np.searchsorted(self.first, word_indices, "right") - 1
        ]
        offsets = np.column_stack([text_starts, self._edges[word_indices]])
        offsets -= np.searchsorted(continuation_bytes, offsets)
        return offsets[:, 1:] - offsets[:, :1]
