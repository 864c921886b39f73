"""Sort samples into time order in blocks of bounded size.

Samples are tiny and number in the trillions, so they are never shuffled row by row. Each scan task packs its rows
into chunks by recording and id range. A block consists of all chunks in one such range. Ids are unique within a
recording, so a block holds at most `IDS_PER_BLOCK` samples and a long recording is distributed across the cluster.
For sparse ids, such as timestamps, the ranges are widened until they hold roughly that many samples.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.functions.signals import NULL_BITS, from_binary, to_binary
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.operators.ordering import with_preceding_total
from whirlgauge.session import BATCH_BY_ROWS, set_arrow_batch_limits

BLOCK_BITS = 16
IDS_PER_BLOCK = 2**BLOCK_BITS
MAX_BLOCK_BITS = 62

# Id density is estimated from one in this many samples.
PROBE_SAMPLING_INTERVAL = 1024

# A task packs this many rows at a time, into chunks that are smaller than a frame.
PACK_BATCH_ROWS = 65_536
CHUNK_ROWS = 1024

# Sorting needs on the order of 100 bytes per sample, so a sort batch only includes blocks starting within this many rows.
SORT_BATCH_ROWS = 131_072


@dataclass(frozen=True)
class SortedBlocks:
    """The concatenated samples of one or more complete blocks, sorted by id within each block."""

    recordings: pa.Array
    block_starts: np.ndarray
    sample_id: np.ndarray
    seq: np.ndarray
    values: np.ndarray

    def runs(self, run_starts: np.ndarray) -> np.ndarray:
        """Return the run boundaries, starting a new run at every block and at every index in `run_starts`."""
        is_boundary = np.zeros(len(self.seq) + 1, bool)
        is_boundary[run_starts] = is_boundary[self.block_starts] = is_boundary[-1] = (
            True
        )
        return np.flatnonzero(is_boundary)

    def recording_at(self, indices: np.ndarray) -> pa.Array:
        return self.recordings.take(
            np.searchsorted(self.block_starts, indices, side="right") - 1
        )


def offset_type(width: int | str) -> np.dtype:
    """Return the integer dtype for chunk offsets within a range of `width`, which may be a column name."""
    return (
        np.dtype(np.int64) if isinstance(width, str) else np.min_scalar_type(width - 1)
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly `batch_size`. The last batch may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        while n_buffered + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffered, batch.slice(0, batch_size - n_buffered)]
            )
            batch = batch.slice(batch_size - n_buffered)
            buffered = []
            n_buffered = 0
        buffered.append(batch)
        n_buffered += len(batch)
    if n_buffered:
        yield pa.concat_batches(buffered)


def pack_chunks(
    samples: DataFrame, position_col: str, width: int | str, columns: Sequence[str]
) -> DataFrame:
    """Pack each task's samples by `recording` and `block` = floor(`position_col` / `width`), without a shuffle.

    In each chunk, `offsets` holds the sample positions within the block and `values` holds `columns` as a packed
    signal. Samples are deduplicated within each packing batch, so heavy duplication does not overload a single task.
    """

    def pack_partition(batches):
        for batch in rebatch(batches, PACK_BATCH_ROWS):
            yield _pack_batch(batch, width)

    value_exprs = (
        f"CAST(`{name}` AS DOUBLE) AS value_{i}" for i, name in enumerate(columns)
    )
    width_cols = [width] if isinstance(width, str) else []
    projected = samples.selectExpr(
        "recording", f"CAST(`{position_col}` AS BIGINT)", *value_exprs, *width_cols
    )
    return projected.mapInArrow(
        pack_partition, "recording string, block bigint, offsets binary, values binary"
    )


def map_sorted_blocks(
    samples: DataFrame,
    columns: Sequence[str],
    func: Callable[[SortedBlocks], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to the samples in time order, each with `seq`, its gap-free position in its recording.

    Each block's start position comes from a count that reads only the two key columns. It is added to the block as
    a header row (an empty chunk), so the samples are shuffled only once. Sets `BATCH_BY_ROWS` on the session where
    the caller has not configured a limit.
    """
    set_arrow_batch_limits(samples.sparkSession, BATCH_BY_ROWS)
    samples = samples.filter("recording IS NOT NULL AND sample_id IS NOT NULL")
    n_columns = len(columns)
    bits, width = BLOCK_BITS, IDS_PER_BLOCK
    if (recording_bits := _choose_block_bits(samples)) is not None:
        bits, width = f"coalesce(_bits, {MAX_BLOCK_BITS})", "_width"
        samples = samples.join(recording_bits, "recording", "left").withColumn(
            width, F.expr(f"shiftleft(1L, {bits})")
        )

    def process_partition(batches):
        for chunks in _align_batches_to_blocks(batches):
            yield from (
                func(_sort_blocks(group, n_columns, offset_type(width)))
                for group in _split_block_groups(chunks)
            )

    block = f"coalesce(shiftright(bigint(sample_id), {bits}), 0)"
    keys = samples.selectExpr(
        "recording", f"{block} AS block", f"shiftleft({block}, {bits}) AS base"
    )
    sizes = keys.groupBy("recording", "block", "base").count()
    headers = with_preceding_total(
        sizes,
        ["recording"],
        ["block"],
        F.col("count"),
        F.shiftright("block", BLOCK_BITS),
    )
    return (
        pack_chunks(samples, "sample_id", width, columns)
        .unionByName(headers.drop("total"), allowMissingColumns=True)
        .repartition("recording", "block")
        .sortWithinPartitions("block", "recording", F.asc_nulls_last("preceding"))
        .mapInArrow(process_partition, schema)
    )


def _choose_block_bits(samples: DataFrame) -> DataFrame | None:
    """Return the largest `_bits` per recording that avoids oversized blocks, or None unless most blocks are sparse.

    The densest range sets the limit, so a recording with dense bursts between long gaps keeps narrow ranges. A
    recording missing from the result had no samples probed, so it is short enough for any range width.
    """
    probed = samples.selectExpr("recording", "bigint(sample_id) AS id").filter(
        f"pmod(xxhash64(id), {PROBE_SAMPLING_INTERVAL}) = 0"
    )
    n_blocks = (
        f"approx_count_distinct(xxhash64(recording, shiftright(id, {BLOCK_BITS})), 0.2)"
    )
    probes_per_block = IDS_PER_BLOCK // PROBE_SAMPLING_INTERVAL
    if not probed.selectExpr(
        f"{n_blocks} > greatest(count(*) / 4, {probes_per_block})"
    ).first()[0]:
        return None
    candidates = probed.selectExpr(
        "*", f"explode(sequence({BLOCK_BITS}, {MAX_BLOCK_BITS})) AS _bits"
    )
    sizes = candidates.groupBy(
        "recording", "_bits", F.expr("shiftright(id, _bits)")
    ).count()
    bits = f"greatest(coalesce(min(_bits) FILTER (WHERE count > {2 * probes_per_block}) - 1, {MAX_BLOCK_BITS}), {BLOCK_BITS})"
    return broadcast_if_small(
        sizes.groupBy("recording").agg(F.expr(f"{bits} AS _bits"))
    )


def _pack_batch(batch: pa.RecordBatch, width: int | str) -> pa.RecordBatch:
    recordings, positions, *columns = batch.columns
    recordings = recordings.dictionary_encode()
    dtype = offset_type(width)
    codes = recordings.indices.to_numpy()
    positions = positions.to_numpy()
    order = np.lexsort((positions, codes))
    order = order[_change_mask(codes[order], positions[order])]
    codes, positions = codes[order], positions[order]
    if isinstance(width, str):
        width = columns.pop().to_numpy()[order]
    blocks = positions // width

    values = np.empty((len(batch), len(columns)))
    for i, column in enumerate(columns):
        values[:, i] = column.to_numpy(zero_copy_only=False)
        if column.null_count:
            values.view(np.uint64)[
                column.is_null().to_numpy(zero_copy_only=False), i
            ] = NULL_BITS

    is_chunk_start = _change_mask(codes, blocks)
    is_chunk_start[::CHUNK_ROWS] = True
    bounds = np.append(np.flatnonzero(is_chunk_start), len(order))
    return pa.record_batch(
        {
            "recording": recordings.dictionary.take(codes[is_chunk_start]),
            "block": blocks[is_chunk_start],
            "offsets": to_binary((positions - blocks * width).astype(dtype), bounds),
            "values": to_binary(values.take(order, axis=0), bounds),
        }
    )


def _change_mask(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and for each row that differs from the previous one."""
    return np.r_[True, (codes[1:] != codes[:-1]) | (values[1:] != values[:-1])]


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move batch boundaries back to the previous block header, the row that holds the block's start position."""
    buffered = []
    for batch in batches:
        header_indices = np.flatnonzero(
            batch["preceding"].is_valid().to_numpy(zero_copy_only=False)
        )
        if len(header_indices) and (buffered or header_indices[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, header_indices[-1])])
            buffered = []
            batch = batch.slice(header_indices[-1])
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _split_block_groups(chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into groups of complete blocks, each with at most `SORT_BATCH_ROWS` samples plus one block."""
    header_indices = np.flatnonzero(
        chunks["preceding"].is_valid().to_numpy(zero_copy_only=False)
    )
    sizes = chunks["count"].take(header_indices).to_numpy()
    split_points = header_indices[1:][
        np.diff((np.cumsum(sizes) - sizes) // SORT_BATCH_ROWS) > 0
    ]
    return (
        chunks.slice(start, stop - start)
        for start, stop in pairwise([0, *split_points.tolist(), len(chunks)])
    )


def _sort_blocks(
    chunks: pa.RecordBatch, n_columns: int, dtype: np.dtype
) -> SortedBlocks:
    headers = chunks.select(["recording", "base", "count", "preceding"]).drop_null()
    sizes = headers["count"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    offsets = from_binary(chunks["offsets"], dtype)

    cumulative_counts = (
        np.cumsum(pc.binary_length(chunks["offsets"]).fill_null(0).to_numpy())
        // offsets.itemsize
    )
    is_header = chunks["preceding"].is_valid().to_numpy(zero_copy_only=False)
    if len(offsets) != sizes.sum() or not np.array_equal(
        cumulative_counts[is_header], starts
    ):
        raise RuntimeError(
            "a recording repeats a sample id, or the samples changed while they were being read"
        )

    block_nos = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort(
        [block_nos << BLOCK_BITS | offsets]
        if dtype == offset_type(IDS_PER_BLOCK)
        else [offsets, block_nos]
    )
    return SortedBlocks(
        recordings=headers["recording"],
        block_starts=starts,
        sample_id=np.repeat(headers["base"].to_numpy(), sizes) | offsets[order],
        seq=np.repeat(headers["preceding"].to_numpy() - starts, sizes)
        + np.arange(len(order)),
        values=from_binary(chunks["values"], np.float64)
        .reshape(len(order), n_columns)
        .take(order, axis=0),
    )
