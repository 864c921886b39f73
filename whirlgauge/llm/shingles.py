"""MinHash sketches and exact Jaccard similarity for sets of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whirlgauge.llm.batches import sizes_to_bounds, group_bounds, bounds_to_group_ids
from whirlgauge.llm.words import find_words, hash_ngrams, hash_words, mix64

SKETCH_SIZE = 128
DIGEST_BYTES = SKETCH_SIZE // 4

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, including duplicates, and the bounds of each text within them.

    Texts are lowercased and split on whitespace. A text with fewer than `width` words is padded to one shingle.
    """
    words = find_words(pc.utf8_lower(texts))
    pad_counts = (width - np.diff(words.bounds)).clip(0)
    padded = np.insert(hash_words(words), np.repeat(words.bounds[1:], pad_counts), 1)
    return hash_ngrams(padded, words.bounds + sizes_to_bounds(pad_counts), width)


def compute_minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a MinHash sketch of `SKETCH_SIZE` tokens per set.

    Two sets match on each token with probability equal to their Jaccard similarity.
    """
    odd_hashes = shingles.astype(np.uint32) | 1
    return np.column_stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, bounds[:-1])
            for multiplier in _HASH_MULTIPLIERS
        ]
    )


def digest(sketches: np.ndarray) -> np.ndarray:
    """Compress each sketch to `DIGEST_BYTES` bytes by keeping two bits per token (b-bit MinHash)."""
    return np.packbits(np.hstack([sketches & 2, sketches & 4]) > 0, axis=1)


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching tokens in each pair of digests. Different tokens collide with probability 1/4."""
    low_bit_diff, high_bit_diff = np.hsplit(
        left.view(np.uint64) ^ right.view(np.uint64), 2
    )
    return SKETCH_SIZE - sum(
        np.bitwise_count(part) for part in (low_bit_diff | high_bit_diff).T
    )


def jaccard(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity matrix between the sets indexed by `left` and by `right`."""
    n_sets = len(bounds) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = bounds_to_group_ids(bounds)[order]
    unique_idx = group_bounds(shingles, set_ids)[:-1]
    shingles = shingles[unique_idx]
    set_ids = set_ids[unique_idx]
    sizes = np.bincount(set_ids, minlength=n_sets)

    # Only shingles that occur in multiple sets get a column in the incidence matrix, which is built in column chunks.
    set_counts = np.diff(group_bounds(shingles))
    set_ids = set_ids[np.repeat(set_counts > 1, set_counts)]
    column_bounds = sizes_to_bounds(set_counts[set_counts > 1])
    intersection = np.zeros((len(left), len(right)))
    chunk_size = max(_MAX_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(column_bounds) - 1, chunk_size):
        chunk_bounds = column_bounds[start : start + chunk_size + 1]
        incidence = np.zeros((n_sets, len(chunk_bounds) - 1), np.float32)
        incidence[
            set_ids[chunk_bounds[0] : chunk_bounds[-1]],
            bounds_to_group_ids(chunk_bounds),
        ] = 1
        intersection += incidence[left] @ incidence[right].T
    return np.where(
        left[:, None] == right,
        1,
        intersection / (sizes[left, None] + sizes[right] - intersection),
    )
