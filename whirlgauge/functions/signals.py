"""Signal representations and Arrow UDF helpers for processing batches of signals in NumPy.

A signal holds the samples of one frame in one of two formats:

* one array column per channel, as in decoded messages;
* one packed binary column, as produced by framing: doubles in sample-major order, with channels interleaved.
  Spark shuffles and serialises a packed signal with a single copy instead of element by element.

A `signal` parameter is a list of the signal's columns, so both formats are accepted.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from whirlgauge.spec import FrameSpec

Signal = Sequence[Column | str]

PACKED = ("signal",)

# Sentinel NaN bit pattern that encodes null in a packed signal, distinguishing it from a measured NaN.
NULL_BITS = 0x7FF8_0000_4E55_4C4C

# Number of signals processed at a time, to keep intermediate arrays small.
ROWS_PER_TILE = 64


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per slice `values[bounds[i]:bounds[i + 1]]`."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * (values.nbytes // len(values))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def from_binary(column: pa.Array, dtype) -> np.ndarray:
    """Return the concatenated contents of all binary values as a flat NumPy array."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )
    return np.frombuffer(
        data[bounds[column.offset] : bounds[column.offset + len(column)]], dtype
    )


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow array with one row per index of the first axis; remaining axes become nested lists."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def from_lists(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix. Every list must have `width` values."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def pad_or_truncate(values: Column, length: int) -> Column:
    """Truncate the array to `length`, or right-pad it with zeros of the same element type."""
    padding = F.array_repeat(F.lit(0), F.lit(length) - F.array_size(values))
    return F.concat(F.slice(values, 1, length), padding)


def unpack_channels(packed: Column | str, names: Sequence[str]) -> Column:
    """Unpack a packed signal into a struct with one array per channel, restoring nulls."""

    def unpack(column):
        channels = np.ascontiguousarray(
            from_binary(column, np.float64).reshape(-1, len(names)).T
        )
        channel_arrays = (
            pa.array(channel, mask=channel.view(np.uint64) == NULL_BITS)
            for channel in channels
        )
        return pa.StructArray.from_arrays(
            [
                _to_list_array(channel, column, 8 * len(names))
                for channel in channel_arrays
            ],
            names,
        )

    fields = ", ".join(f"`{name}`: array<double>" for name in names)
    return nondeterministic_arrow_udf(unpack, f"struct<{fields}>")(packed)


def unpack_ids(packed: Column | str) -> Column:
    """Unpack a binary column of 64-bit integers into an array column."""
    return nondeterministic_arrow_udf(
        lambda column: _to_list_array(from_binary(column, np.int64), column, 8),
        "array<bigint>",
    )(packed)


def map_signals(
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
    signal: Signal,
    spec: FrameSpec,
) -> Column:
    """Apply `func` to float64 arrays of shape (frames, channels, samples).

    Rows whose signal is null or has the wrong length return null without affecting the rest of the batch.
    """
    shape = (len(spec.channels), spec.length)

    def apply(*columns):
        is_valid = np.logical_and.reduce(
            [_has_shape(column, shape) for column in columns]
        )
        valid_columns = (
            columns
            if is_valid.all()
            else [column.filter(is_valid) for column in columns]
        )
        tile_starts = range(0, max(is_valid.sum(), 1), ROWS_PER_TILE)
        results = pa.concat_arrays(
            [
                func(
                    _stack_signals(
                        [c.slice(start, ROWS_PER_TILE) for c in valid_columns], shape
                    )
                )
                for start in tile_starts
            ]
        )
        return (
            results
            if is_valid.all()
            else results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        )

    return nondeterministic_arrow_udf(apply, return_type)(*signal)


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so Catalyst cannot inline it into a filter or explode and run it twice."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def _to_list_array(values, packed: pa.Array, item_bytes: int) -> pa.Array:
    sizes = pc.binary_length(packed).fill_null(0).to_numpy() // item_bytes
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), values, mask=packed.is_null()
    )


def _has_shape(column: pa.Array, shape: tuple[int, int]) -> np.ndarray:
    if pa.types.is_nested(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy() == shape[1]
    return pc.binary_length(column).fill_null(0).to_numpy() == 8 * shape[0] * shape[1]


def _stack_signals(columns: Sequence[pa.Array], shape: tuple[int, int]) -> np.ndarray:
    if pa.types.is_nested(columns[0].type):
        return np.stack(
            [from_lists(column, shape[1]) for column in columns],
            axis=1,
            dtype=np.float64,
        )
    samples = from_binary(columns[0], np.float64).reshape(-1, shape[1], shape[0])
    return np.ascontiguousarray(samples.transpose(0, 2, 1))
