"""A keyed permutation of `range(size)` that needs no lookup table (Black and Rogaway, 2002)."""

import hashlib

import numpy as np

from whirlgauge.llm.words import mix64

ROUNDS = 8


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Return the permuted position of each of `numbers`. Deterministic across tasks for a given `size` and `key`.

    A Feistel network permutes the range up to the next power of four. Results outside `range(size)` are permuted again
    (cycle-walking), which takes fewer than four passes on average.
    """
    if len(numbers) and not 0 <= numbers.min() <= numbers.max() < size:
        raise ValueError(f"numbers must lie in range({size})")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * ROUNDS), "<u8"
    )

    values = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & half_mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.view(np.int64)
