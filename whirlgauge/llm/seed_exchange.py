"""Join each seed to its first occurrence.

Every word has a seed and many have a hit, so both are shuffled as serialised blocks instead of as individual rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from whirlgauge.llm.batches import (
    group_bounds,
    concat_ranges,
    sort_hashes,
    stable_argsort,
)
from whirlgauge.llm.words import mix64

# Columnar records: one array per field, all of the same length.
Records = dict[str, np.ndarray]

# A seed covers `length` words starting at position `x`. Matching seeds are aligned at `x - shift`.
SEED_DTYPES = {
    "seed": "<u8",
    "doc_id": "<i8",
    "x": "<i4",
    "length": "<i4",
    "shift": "<i4",
}
HIT_DTYPES = {
    "doc_id": "<i8",
    "source_doc_id": "<i8",
    "x": "<i4",
    "y": "<i4",
    "length": "<i4",
}
HIT_FIELDS = tuple(HIT_DTYPES)
SEED_BLOCK_SCHEMA = "bucket long, is_repeat boolean, n_records long, records binary"
HIT_BLOCK_SCHEMA = "bucket long, n_records long, records binary"

# Approximate number of seeds or hits sorted at a time.
SEEDS_PER_BATCH = 400_000


def make_seed_records(
    seeds: np.ndarray, doc_ids: np.ndarray, x: np.ndarray, length, shift=0
) -> Records:
    fields = zip(SEED_DTYPES.items(), (seeds, doc_ids, x, length, shift))
    return {
        name: np.broadcast_to(np.asarray(values, dtype), len(seeds))
        for (name, dtype), values in fields
    }


def select_records(records: Records, selector: np.ndarray) -> Records:
    return {name: values[selector] for name, values in records.items()}


def partition_seeds(
    records: Iterable[Records], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition uniformly hashed seeds into buckets. Repeats of a seed within a batch go into separate blocks."""
    for batch in map(_concat_records, _batch_by_size(records, _count_records)):
        block_ids = ((batch["seed"] >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(2 * n_buckets)
        ) * 2 + 1
        block_ids[_find_first_occurrences(batch)[0]] -= 1
        block_ids, serialised = _serialise_records(
            batch, block_ids, np.argsort(block_ids, kind="stable")
        )
        yield pa.record_batch(
            {"bucket": block_ids // 2, "is_repeat": block_ids % 2 == 1, **serialised}
        )


def find_first_occurrence_hits(
    seed_blocks: DataFrame, n_buckets: int, n_hit_buckets: int
) -> DataFrame:
    """Emit a hit pairing each seed from `partition_seeds` with its first occurrence, if that has a lower `doc_id`.

    A task holds one bucket's non-repeat blocks in memory and streams the repeats, so frequent seeds do not inflate
    memory use. Hits are also returned as serialised blocks, partitioned by document into `n_hit_buckets`; read them
    with `iter_hits_by_bucket`.
    """

    def join_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for (_, is_repeat), group in groupby(_iter_rows(batches), itemgetter(0, 1)):
            if not is_repeat:
                bucket = _deserialise_records(group, SEED_DTYPES)
                first_idx, duplicate_idx, source_idx = _find_first_occurrences(bucket)
                yield _make_hit_records(bucket, duplicate_idx, bucket, source_idx)
                continue
            unique_seeds = bucket["seed"][first_idx]
            for rows in _batch_by_size(group, itemgetter(2)):
                repeats = _deserialise_records(rows, SEED_DTYPES)
                order, seeds = sort_hashes(repeats["seed"])
                yield _make_hit_records(
                    repeats,
                    order,
                    bucket,
                    first_idx[np.searchsorted(unique_seeds, seeds)],
                )

    def build_hit_blocks(batches):
        for hits in map(
            _concat_records, _batch_by_size(join_seeds(batches), _count_records)
        ):
            buckets = (mix64(hits["doc_id"].view(np.uint64)) >> 32) * np.uint64(
                n_hit_buckets
            ) >> 32
            buckets, serialised = _serialise_records(
                hits, buckets, stable_argsort(buckets, hits["doc_id"], hits["x"])
            )
            yield pa.record_batch({"bucket": buckets, **serialised})

    n_partitions = max(
        n_buckets // 8,
        min(n_buckets, 4 * seed_blocks.sparkSession.sparkContext.defaultParallelism),
    )
    partitioned = seed_blocks.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket", "is_repeat"
    )
    return partitioned.mapInArrow(build_hit_blocks, HIT_BLOCK_SCHEMA)


def iter_hits_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Yield each bucket's hits from the output of `find_first_occurrence_hits`, which must be sorted by bucket."""
    return (
        _deserialise_records(group, HIT_DTYPES)
        for _, group in groupby(_iter_rows(batches), itemgetter(0))
    )


def _make_hit_records(
    seeds: Records, seed_idx: np.ndarray, sources: Records, source_idx: np.ndarray
) -> Records:
    later_idx = np.flatnonzero(
        seeds["doc_id"][seed_idx] > sources["doc_id"][source_idx]
    )
    seed_idx = seed_idx[later_idx]
    source_idx = source_idx[later_idx]
    y = (
        sources["x"][source_idx]
        - sources["shift"][source_idx]
        + seeds["shift"][seed_idx]
    )
    return dict(
        zip(
            HIT_DTYPES,
            (
                seeds["doc_id"][seed_idx],
                sources["doc_id"][source_idx],
                seeds["x"][seed_idx],
                y,
                seeds["length"][seed_idx],
            ),
        )
    )


def _find_first_occurrences(
    records: Records,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of each seed's first occurrence (lowest `doc_id`, then `x`), ordered by seed.

    Also returns the indices of all occurrences of duplicated seeds and, for each, the index of its first occurrence.
    """
    order, seeds = sort_hashes(records["seed"])
    bounds = group_bounds(seeds)
    first_idx = order[bounds[:-1]]
    sizes = np.diff(bounds)
    duplicate_groups = np.flatnonzero(sizes > 1)
    duplicate_idx = order[
        concat_ranges(bounds[duplicate_groups], sizes[duplicate_groups])
    ]
    group_ids = np.repeat(duplicate_groups, sizes[duplicate_groups])
    candidates = duplicate_idx
    candidate_groups = group_ids
    for name in ("doc_id", "x", "shift"):
        if len(candidates) > len(duplicate_groups):
            values = records[name][candidates]
            bounds = group_bounds(candidate_groups)
            min_idx = np.flatnonzero(
                values
                == np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))
            )
            candidates = candidates[min_idx]
            candidate_groups = candidate_groups[min_idx]
    first_idx[candidate_groups] = candidates
    return first_idx, duplicate_idx, first_idx[group_ids]


def _count_records(records: Records) -> int:
    return len(records["doc_id"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _batch_by_size(parts: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += size_fn(part)
        if size >= SEEDS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if size:
        yield batch


def _concat_records(parts: Sequence[Records]) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _serialise_records(
    records: Records, block_ids: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Serialise records into blocks, returning the distinct block ids and their `n_records` and `records` columns.

    `order` must sort `block_ids` in ascending order. A block stores byte planes (the first byte of every record, then
    the second, and so on), which compresses well.
    """
    planes = np.zeros(
        (sum(values.itemsize for values in records.values()), len(order)), np.uint8
    )
    offset = 0
    for values in records.values():
        if n_bytes := (
            values.itemsize
            if values.min() < 0
            else (int(values.max()).bit_length() + 7) // 8
        ):
            planes[offset : offset + n_bytes] = (
                values.take(order).view(np.uint8).reshape(len(order), -1).T[:n_bytes]
            )
        offset += values.itemsize
    bounds = group_bounds(block_ids[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(part.copy().data) for part in np.split(planes, bounds[1:-1], axis=1)
    ]
    return block_ids[order[bounds[:-1]]].astype(np.int64), {
        "n_records": np.diff(bounds),
        "records": payloads,
    }


def _deserialise_records(rows: Iterable[tuple], dtypes: Mapping[str, str]) -> Records:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(payload), np.uint8).reshape(-1, size)
        for *_, size, payload in rows
    ]
    planes = np.concatenate(parts, axis=1)
    records = {name: np.zeros(planes.shape[1], dtype) for name, dtype in dtypes.items()}
    targets = (
        target
        for values in records.values()
        for target in values.view(np.uint8).reshape(len(values), -1).T
    )
    for target, plane in zip(targets, planes, strict=True):
        if plane.max():
            target[:] = plane
    return records
