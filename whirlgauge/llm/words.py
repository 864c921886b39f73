"""Vectorised word splitting and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from whirlgauge.llm.batches import sizes_to_bounds, flatten_bytes, concat_ranges

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The odd integer nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Word positions in a batch of texts.

    Word i is `data[starts[i]:ends[i]]`. Text j starts at byte `offsets[j]` and at word `bounds[j]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: pa.Array, is_word_byte: np.ndarray = NON_WHITESPACE) -> WordSpans:
    data, offsets = flatten_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    return WordSpans(
        data,
        offsets,
        starts,
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_words(words: WordSpans, max_bytes: int | None = None) -> np.ndarray:
    """Hash each word, using only its first `max_bytes` bytes if specified."""
    sizes = (words.ends - words.starts).clip(max=max_bytes)
    blocks = sliding_uint64(words.data)
    hashes = mix64(
        (blocks[words.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        next_blocks = (
            blocks[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[(sizes[pending] - offset).clip(max=8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[sizes[pending] > offset + 8]
        if not len(pending):
            break
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(words.data[words.starts[i] :][: sizes[i]])
    return hashes


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, and each text's bounds in that array."""
    counts = (np.diff(bounds) - (n - 1)).clip(0)
    rolling_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[step : step + len(rolling_hashes)]
    return mix64(rolling_hashes[concat_ranges(bounds[:-1], counts)]), sizes_to_bounds(
        counts
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Hashes are compared by their upper 32 bits, and ties resolve to the first. The selection depends only on the
    window's content, so identical windows select the same relative position (winnowing; Schleimer et al., 2003).
    """
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return an array whose element i is `data[i:i + 8]` read as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
