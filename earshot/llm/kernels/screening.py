"""A blocked Bloom filter of test items' n-gram windows, used to rule out overlap for most texts."""

from collections.abc import Iterator

import numpy as np

from earshot.kernels.arrays import concat_ranges
from earshot.llm.kernels.words import NOT_ALPHANUMERIC, TokenizedBatch, splitmix64

# With one 64-bit slot per window, the false positive rate is 1 in 20,000 n-grams.
_BITS_PER_WINDOW = 6


def hash_item_windows(items: list[bytes], window_size: int) -> dict:
    """Return the ``length`` and the Bloom filter ``slot`` and ``bits`` of every item window."""
    words = TokenizedBatch(items, NOT_ALPHANUMERIC)
    target_lengths = np.minimum(words.sizes, window_size)[words.owners()]
    keys_by_length = [
        keys[is_valid & (target_lengths == length)]
        for length, is_valid, keys in _iter_ngram_hashes(words, window_size)
    ]
    keys = np.concatenate(keys_by_length)
    lengths = np.repeat(np.arange(1, window_size + 1), list(map(len, keys_by_length)))
    return {
        "length": lengths,
        "slot": keys.view(np.int64),
        "bits": _bloom_filter_bits(keys),
    }


def prefilter_texts(
    bloom_filter: np.ndarray, lengths: list[int], texts: list[bytes]
) -> dict:
    """Count each text's words and flag texts that may contain an item window of these lengths."""
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC)
    text_indices = words.owners()
    is_suspect = np.zeros(len(texts), np.bool_)
    for length, is_valid, keys in _iter_ngram_hashes(words, max(lengths, default=0)):
        if length in lengths:
            missing_bits = (
                _bloom_filter_bits(keys)
                & ~bloom_filter[keys.view(np.int64) % len(bloom_filter)]
            )
            is_suspect[text_indices[is_valid & (missing_bits == 0)]] = True
    return {"n_words": words.sizes, "is_suspect": is_suspect}


def _iter_ngram_hashes(
    words: TokenizedBatch, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, validity mask, hashes) for the n-grams ending at each word.

    An n-gram is valid if it does not cross a text boundary.
    """
    keys = hashes = words.hashes()
    positions = concat_ranges(0, words.sizes)
    for length in range(1, max_length + 1):
        yield length, positions >= length - 1, keys
        keys = splitmix64(np.roll(keys, 1)) + hashes


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    hashes = splitmix64(keys)
    bits = np.zeros_like(keys)
    for i in range(_BITS_PER_WINDOW):
        bits |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return bits.view(np.int64)
