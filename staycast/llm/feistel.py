"""A seeded permutation of an integer range that each task can evaluate independently, without a lookup table."""

import numpy as np

from staycast.llm.arrays import mix64

ROUNDS = 6


def permute(values: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map ``values`` through the permutation of 0 to ``size - 1`` determined by ``seed``.

    A Feistel network permutes the range up to the next power of four. Out-of-range outputs are fed back in until they
    are in range ("cycle walking", Black and Rogaway, 2002), which takes fewer than four passes on average.
    """
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"Values must lie from 0 to {size - 1}")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = mix64(np.arange(ROUNDS), seed)
    result = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)
