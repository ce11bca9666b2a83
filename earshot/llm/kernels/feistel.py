"""A keyed permutation of ``range(size)`` for any size, computed independently for each index.

A Feistel network permutes the integers of an even bit width. Cycle-walking (reapplying the network
until the result is in range) restricts it to ``range(size)`` in fewer than four iterations on
average (Black and Rogaway, CT-RSA 2002).
"""

import numpy as np

from earshot.llm.kernels.words import splitmix64

_N_KEYS = 6


def permute(
    indices: np.ndarray, size: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation, or its inverse, to ``indices``, which must be in ``[0, size)``."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = splitmix64(
        splitmix64(np.full(_N_KEYS, seed % 2**64, np.uint64))
        + np.uint64(range(_N_KEYS))
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(2**half_bits))
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) >> (64 - half_bits))
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
