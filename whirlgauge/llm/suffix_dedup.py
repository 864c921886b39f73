"""Exact substring deduplication using a distributed merge sort of suffixes.

Only a subset of suffixes is sorted. Each window selects a content-defined anchor (a minimizer), so identical windows
have their anchors at the same offset and the suffixes starting there sort together. About one byte in 85 is an anchor.
Its sort key is the suffix up to the end of its last window, followed by the reversed left context (the bytes before
the anchor that its windows cover).

Each task sorts its keys and emits one front-coded run per bucket. A loser tree merges each bucket's runs, and the
resulting longest common prefix (LCP) lengths identify duplicate windows. Matches are based on byte comparison; hashes
are used only to select anchors and buckets.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import (
    columns,
    flatten_bytes,
    group_bounds,
    merge_spans,
    rebatch_by_group,
)
from whirlgauge.llm.corpus import deduplicate_by_id, select_texts
from whirlgauge.llm.spans import remove_spans
from whirlgauge.llm.string_runs import (
    FrontCodedRun,
    front_code,
    merge_runs,
    compute_lcp_array,
)
from whirlgauge.llm.words import GOLDEN_RATIO_64, sliding_uint64, mix64, sliding_argmin
from whirlgauge.session import checkpoint

# Safe as delimiters because neither byte occurs in UTF-8.
_END_OF_SUFFIX, _BETWEEN_KEYS = b"\xff", b"\xfe"

_WINDOW_BATCH_SIZE = 1 << 15
_MAX_MERGE_TASKS = 200_000
_DENSE_CELL_THRESHOLD = 1 << 22
_RUN_COLUMNS = "bucket int, shared binary, tails binary, places binary, spans binary"


@dataclass(frozen=True)
class SuffixSettings:
    """Substring deduplication settings. Only `window` affects the result; the others limit per-task memory.

    A task flushes its runs once it has buffered `run_keys` keys, and there is one bucket per `bucket_bytes` of text.
    An anchor with roughly `crowd` or more distinct keys, estimated from one in `sample_one_in` documents, is skewed
    and would overload its bucket. Its windows are instead emitted as individual keys and hashed across all buckets.
    """

    window: int = 200
    run_keys: int = 100_000
    bucket_bytes: int = 8 << 20
    crowd: int = 65_536
    sample_one_in: int = 64

    def __post_init__(self):
        if not 8 <= self.window < 2**15:
            raise ValueError("window must have 8 to 32767 bytes")

    @property
    def anchor_bytes(self) -> int:
        return 8 * min(max(self.window // 48, 1), 4)


def remove_repeats(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once, within or across documents.

    Returns `doc_id`, `n_bytes`, `removed` (the merged spans, as `start` and `end`) and `kept` (the remaining bytes,
    which may be cut mid-character). All occurrences are removed, including the first. Windows never cross document
    boundaries.

    Null text is treated as empty, and text shorter than the window is unchanged. Null and duplicate ids are handled
    by `deduplicate_by_id`. Empty input returns no rows.
    """
    docs = deduplicate_by_id(select_texts(docs))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // settings.bucket_bytes,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    runs = _build_sorted_runs(
        docs, n_buckets, _find_skewed_anchors(docs, settings), settings
    )
    partitioned_runs = runs.repartitionById(
        min(n_buckets, _MAX_MERGE_TASKS), "bucket"
    ).sortWithinPartitions("bucket")
    spans = checkpoint(_find_repeated_spans(partitioned_runs, settings))
    byte_length = F.octet_length("text").cast("long")
    return remove_spans(docs, spans).select(
        "doc_id", byte_length.alias("n_bytes"), "removed", "kept"
    )


def _iter_anchor_keys(
    batch: pa.RecordBatch, settings: SuffixSettings
) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Yield sort keys, their anchor hashes, and the locations (document id, start, end) that their windows cover."""
    window = settings.window
    width = settings.anchor_bytes
    (data, offsets), (doc_ids,) = flatten_bytes(batch["text"]), columns(batch, "doc_id")
    for base in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[base : base + _WINDOW_BATCH_SIZE + window - 1]
        blocks = sliding_uint64(chunk).copy()
        hashes = np.zeros(len(chunk) - width + 1, np.uint64)
        for i in range(0, width, 8):
            hashes = (
                (hashes >> 29) ^ hashes ^ blocks[i : i + len(hashes)]
            ) * GOLDEN_RATIO_64
        window_anchors = sliding_argmin(hashes, window - width + 1)
        bounds = group_bounds(window_anchors)
        anchors = window_anchors[bounds[:-1]]
        doc_indices = np.searchsorted(offsets, base + anchors, "right") - 1
        starts = np.maximum(bounds[:-1], offsets[doc_indices] - base)
        ends = np.minimum(bounds[1:] - 1 + window, offsets[doc_indices + 1] - base)
        doc_indices, starts, anchors, ends = np.array(
            [doc_indices, starts, anchors, ends]
        )[:, ends - starts >= window]

        text, shift = chunk.tobytes(), base - offsets[doc_indices]
        key_ranges = zip(starts.tolist(), anchors.tolist(), ends.tolist())
        keys = [
            text[anchor:end] + _END_OF_SUFFIX + text[start:anchor][::-1]
            for start, anchor, end in key_ranges
        ]
        yield keys, mix64(hashes[anchors]), np.column_stack(
            [doc_ids[doc_indices], starts + shift, ends + shift]
        )


def _find_skewed_anchors(docs: DataFrame, settings: SuffixSettings) -> np.ndarray:
    """Find anchors with too many distinct keys, and return their cells in a fixed-size hash table.

    Collisions affect performance but not correctness.
    """

    def hash_anchor_keys(batches):
        for batch in batches:
            for keys, hashes, _ in _iter_anchor_keys(batch, settings):
                digests = np.fromiter(
                    map(xxhash.xxh32_intdigest, keys), np.int64, len(keys)
                )
                yield pa.record_batch(
                    {"anchor": (hashes >> 1).view(np.int64), "key": digests}
                )

    skewed_cells = (
        docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(settings.sample_one_in)) == 0)
        .mapInArrow(hash_anchor_keys, "anchor long, key long")
        .groupBy("anchor")
        .agg(F.count_distinct("key").alias("n_keys"))
        .filter(F.col("n_keys") * settings.sample_one_in >= settings.crowd)
        .select((F.col("anchor") % _DENSE_CELL_THRESHOLD).cast("int").alias("cell"))
    )
    return skewed_cells.distinct().toArrow()["cell"].to_numpy()


def _build_sorted_runs(
    docs: DataFrame, n_buckets: int, skewed_cells: np.ndarray, settings: SuffixSettings
) -> DataFrame:
    """Build sorted, front-coded runs with the schema `_RUN_COLUMNS`.

    A key duplicated within a task's buffer is emitted once, and its occurrences are recorded directly in `spans`.
    """
    window = settings.window
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(skewed_cells)

    def encode_runs(
        key_to_index: dict[bytes, int],
        hashes: np.ndarray,
        locations: np.ndarray,
        duplicates: list[int],
    ) -> pa.RecordBatch:
        is_skewed = np.isin(
            (hashes >> 1) % _DENSE_CELL_THRESHOLD, broadcast_cells.value
        ).tolist()
        bucket_ids = (hashes % n_buckets).tolist()
        buckets = defaultdict(list)
        for key, index in key_to_index.items():
            if not is_skewed[index]:
                buckets[bucket_ids[index]].append((key, index, 0))
                continue
            suffix, left_context = key.split(_END_OF_SUFFIX)
            span_bytes = left_context[::-1] + suffix
            for shift in range(len(span_bytes) - window + 1):
                window_key = span_bytes[shift : shift + window] + _END_OF_SUFFIX
                buckets[xxhash.xxh3_64_intdigest(window_key) % n_buckets].append(
                    (window_key, index, shift)
                )

        compress = zstandard.ZstdCompressor(3).compress
        duplicate_spans = np.array_split(
            np.column_stack(merge_spans(*locations[duplicates].T)), len(buckets)
        )
        rows = []
        for (bucket, entries), spans in zip(buckets.items(), duplicate_spans):
            keys, indices, shifts = zip(*sorted(entries))
            run = front_code(keys)
            run_locations = locations[list(indices), :2]
            run_locations[:, 1] += shifts
            shared = np.array(run.shared, np.uint16).tobytes()
            tails = compress(_BETWEEN_KEYS.join(run.tails))
            rows.append(
                (bucket, shared, tails, run_locations.tobytes(), spans.tobytes())
            )
        bucket, *payload = map(list, zip(*rows))
        return pa.record_batch(
            [np.int32(bucket), *payload],
            ["bucket", "shared", "tails", "places", "spans"],
        )

    def sort_partition(batches):
        key_to_index = {}
        hash_chunks = []
        location_chunks = []
        duplicates = []
        n_seen = 0
        for keys, hashes, locations in (
            chunk for batch in batches for chunk in _iter_anchor_keys(batch, settings)
        ):
            for index, key in enumerate(keys, n_seen):
                if (first_index := key_to_index.setdefault(key, index)) != index:
                    duplicates += first_index, index
            n_seen += len(keys)
            hash_chunks.append(hashes)
            location_chunks.append(locations)
            if n_seen >= settings.run_keys:
                yield encode_runs(
                    key_to_index,
                    np.concatenate(hash_chunks),
                    np.vstack(location_chunks),
                    duplicates,
                )
                key_to_index = {}
                hash_chunks = []
                location_chunks = []
                duplicates = []
                n_seen = 0
        if key_to_index:
            yield encode_runs(
                key_to_index,
                np.concatenate(hash_chunks),
                np.vstack(location_chunks),
                duplicates,
            )

    return docs.mapInArrow(sort_partition, _RUN_COLUMNS)


def _find_repeated_spans(runs: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Merge each bucket's runs and return the spans (`doc_id`, `start`, `end`) covered by duplicate windows."""

    def merge_bucket(rows: pa.RecordBatch) -> pa.RecordBatch:
        decoded_runs = [
            FrontCodedRun(
                np.frombuffer(shared, np.uint16).tolist(),
                zstandard.decompress(tails).split(_BETWEEN_KEYS),
            )
            for shared, tails in zip(*columns(rows, "shared", "tails"))
        ]
        run_ids, lcps, keys = zip(*merge_runs(decoded_runs))
        locations = np.empty((len(keys), 2), np.int64)
        locations[np.argsort(run_ids, kind="stable")] = (
            flatten_bytes(rows["places"])[0].view(np.int64).reshape(-1, 2)
        )
        key_indices, starts, ends = _find_duplicate_windows(
            keys, np.array(lcps), settings
        )
        doc_ids, offsets = locations[key_indices].T
        map_side_spans = flatten_bytes(rows["spans"])[0].view(np.int64).reshape(-1, 3).T
        doc_ids, starts, ends = merge_spans(
            *np.hstack([[doc_ids, offsets + starts, offsets + ends], map_side_spans])
        )
        return pa.record_batch(
            {"doc_id": doc_ids, "start": np.int32(starts), "end": np.int32(ends)}
        )

    def merge_partition(batches):
        for batch, bounds in rebatch_by_group(batches, ["bucket"]):
            for start, stop in zip(bounds, bounds[1:]):
                yield merge_bucket(batch[start:stop])

    return runs.mapInArrow(merge_partition, "doc_id long, start int, end int")


def _find_duplicate_windows(
    keys: tuple[bytes, ...], lcps: np.ndarray, settings: SuffixSettings
) -> np.ndarray:
    """Return the index and duplicate range (start, end) of each sorted key that shares a window with another key.

    Ranges are relative to the start of the text that the key covers. Two windows starting `n_left` bytes before their
    anchors are equal if their suffixes match for `window - n_left` bytes and their left contexts for `n_left` bytes.
    All windows of a key contain its anchor, so their union is one contiguous range.
    """
    window = settings.window
    shares_anchor = lcps >= settings.anchor_bytes
    candidates = np.flatnonzero(shares_anchor | np.append(shares_anchor[1:], False))
    suffix_lengths = np.array(
        [keys[i].index(_END_OF_SUFFIX) for i in candidates], np.int64
    )
    left_contexts = [
        keys[i][length + 1 :] for i, length in zip(candidates, suffix_lengths)
    ]
    left_order = sorted(range(len(candidates)), key=left_contexts.__getitem__)
    suffix_lcps = np.minimum(lcps[candidates], suffix_lengths)
    left_lcps = np.array(compute_lcp_array([left_contexts[i] for i in left_order]))
    left_ranks = np.argsort(left_order)

    min_left = np.full(len(candidates), window)
    max_left = np.full(len(candidates), -1)
    for n_left in range(window - settings.anchor_bytes + 1):
        group_ids = (
            np.cumsum(suffix_lcps < window - n_left) * (len(candidates) + 1)
            + np.cumsum(left_lcps < n_left)[left_ranks]
        )
        order = np.argsort(group_ids, kind="stable")
        adjacent_matches = np.flatnonzero(np.diff(group_ids[order]) == 0)
        duplicates = order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
        min_left[duplicates], max_left[duplicates] = (
            np.minimum(min_left[duplicates], n_left),
            n_left,
        )
    left_lengths = np.array([len(context) for context in left_contexts], np.int64)
    return np.array(
        [candidates, left_lengths - max_left, left_lengths - min_left + window]
    )[:, max_left >= 0]
