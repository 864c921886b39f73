"""Utilities for processing Arrow batches as flat NumPy arrays, in chunks that bound per-task memory."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Intermediate arrays are about 30 times the size of the input text; at this chunk size they fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. The array must not contain nulls."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row i holds the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), values)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` in the `text` column; an oversized row gets its own slice."""
    for batch in batches:
        start = 0
        offsets = flatten_bytes(batch["text"])[1]
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, yielding each batch with its group bounds."""
    pending = []
    for batch in batches:
        last_group_start = (
            group_bounds(*columns(batch, *keys))[-2] if batch.num_rows else 0
        )
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            combined = pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            yield combined, group_bounds(*columns(combined, *keys))
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        combined = pa.concat_batches(pending)
        yield combined, group_bounds(*columns(combined, *keys))


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by integer `keys`, with the most significant key first.

    `np.sort` is many times faster than `np.argsort`, so this is a radix sort: each pass packs as many key bits as
    fit above the row index in a 64-bit integer and sorts the packed values.
    """
    order = np.arange(len(keys[0]))
    row_bits = len(keys[0]).bit_length()
    if not len(order):
        return order
    digits, used_bits = [], 64
    for key in reversed(keys):
        key = (key.astype(np.int64, copy=False) - key.min().astype(np.int64)).view(
            np.uint64
        )
        n_bits = int(key.max()).bit_length()
        for key_part, width in (
            [(key, n_bits)]
            if n_bits <= 32
            else [(key & 0xFFFFFFFF, 32), (key >> 32, n_bits - 32)]
        ):
            if not digits or used_bits + width > 64:
                digits.append(np.zeros(len(order), np.uint64))
                used_bits = row_bits
            digits[-1] |= key_part << used_bits
            used_bits += width
    row_indices = order.view(np.uint64)
    for digit in digits:
        order = order[
            (np.sort(digit[order] | row_indices) & (2**row_bits - 1)).view(np.int64)
        ]
    return order


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted 64-bit hashes. One sort on the high bits almost always suffices."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        fallback_order = np.argsort(hashes, kind="stable")
        return order[fallback_order], hashes[fallback_order]
    return order, hashes


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key, and return them sorted by key and start."""
    if not len(keys):
        return keys, starts, ends
    start_order = stable_argsort(keys, starts)
    end_order = stable_argsort(keys, ends)
    keys = keys[start_order]
    starts = starts[start_order]
    ends = ends[end_order]
    is_boundary = (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return keys[is_first], starts[is_first], ends[is_last]
