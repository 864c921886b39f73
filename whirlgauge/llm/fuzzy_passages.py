"""Detect exact and near-duplicate passages across documents using seed-chain-align.

Every word k-mer is a seed, and k is small enough that some k-mers in a passage stay intact wherever its edits fall.
Each occurrence is joined to the seed's first occurrence in the corpus, which keeps the work linear in the number of
copies and preserves the first copy. Matches are chained per document and source, then aligned at the word level.

A passage's seeds may all first occur in other documents, none of which contains enough of the passage. Regions not
covered by a long match therefore go through a second self-join, using longer seeds (up to the minimum passage length)
and pairs of nearby source pieces, which are robust to edits. This guarantees that no exact duplicate is missed. A
near-duplicate can only be missed if everything it shares with its source, including piece pairs, first occurs elsewhere.

Most matches are spurious, increasingly so as the corpus grows. Chains are therefore kept only where matched k-mers are
as dense as in a real passage, and then prefiltered using a one-byte-per-word sketch. Every large shuffle is split into
enough passes to keep its shuffle files at roughly the size of the input text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import (
    binary_array,
    columns,
    flatten_bytes,
    group_bounds,
    list_array,
    merge_spans,
    bounds_to_group_ids,
    concat_ranges,
    sort_hashes,
    stable_argsort,
    iter_text_chunks,
    rebatch_by_group,
)
from whirlgauge.llm.chaining import (
    ROUNDING_TOLERANCE,
    Alignment,
    Match,
    align,
    chain_matches,
    select_minimal_cover,
)
from whirlgauge.llm.corpus import (
    deduplicate_by_id,
    split_by_id,
    select_texts,
    clean_text_column,
)
from whirlgauge.llm.hot_keys import count_rows_per_key, salted_join
from whirlgauge.llm.seed_exchange import (
    HIT_FIELDS,
    SEED_BLOCK_SCHEMA,
    Records,
    iter_hits_by_bucket,
    select_records,
    find_first_occurrence_hits,
    partition_seeds,
    make_seed_records,
)
from whirlgauge.llm.spans import remove_spans
from whirlgauge.llm.text_statistics import WORD_PATTERN
from whirlgauge.llm.words import (
    GOLDEN_RATIO_64,
    WordSpans,
    find_words,
    hash_ngrams,
    hash_words,
    mix64,
)
from whirlgauge.llm.workspace import HashPartition, MultiPassRunner, Store, workspace
from whirlgauge.session import checkpoint

PASSAGE_FIELDS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "n_edits",
)
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "low": pa.int32(),
        "high": pa.int32(),
    }
    | {"matches": pa.list_(pa.list_(pa.int32()))}
)

# Target number of seeds per bucket.
SEEDS_PER_BUCKET = 400_000

# Target total seed count of the documents in one hit bucket, and the approximate batch size for merging hits.
HIT_BUCKET_SEEDS, _MERGED_HITS = 1_000_000, 32_768

# Shuffle budget per pass: proportional to the corpus word count, with a lower bound.
PASS_BYTES_PER_WORD = 6
MIN_PASS_BYTES = 64_000_000

# Estimated shuffle size in bytes of a packed seed, a hit or match row, and a chain row.
_SEED_BYTES, _HIT_BYTES, _CHAIN_BYTES = 11, 16, 60

# Chains per prefilter batch and bits per bigram hash, chosen so that the lookup table fits in the CPU cache.
_SCREENED_CHAINS, _PAIR_BITS = 64, 14

# Approximate number of (chain, nearby match) pairs evaluated per batch.
_PAIR_BATCH_SIZE = 65_536

# Words per piece, a fixed-size segment of a source document. Matches are keyed by the source pieces they overlap.
PIECE_WORDS = 16


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for duplicate passage detection.

    A passage has at least `min_words` words, at least a `min_identity` fraction of them unedited, and at most
    `max_edit_run` consecutive edits. Seeds are `seed_words` words long, and chains can bridge gaps of up to `max_gap`
    words between seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit_run: int = 10
    seed_words: int = 4
    max_gap: int = 100

    def __post_init__(self):
        if self.min_intact(self.seed_words) < 1:
            raise ValueError(
                "seed_words is so large that edits can break every seed of a passage"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words the source of a minimum-length passage can extend beyond one of its seeds."""
        return (
            int(self.min_words / self.min_identity + ROUNDING_TOLERANCE)
            - self.seed_words
        )

    def min_intact(self, n: int) -> int:
        """Return the minimum number of word n-grams a passage shares with its source within `2 * min_words` words."""
        return int(
            np.ceil(
                self.min_words * (1 - n * (1 - self.min_identity))
                - n
                + 1
                - ROUNDING_TOLERANCE
            )
        )


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage that a document shares with a lower-id document.

    Passages may overlap, but none is redundant. `start` and `end` are word offsets in `doc_id`, and `source_start` and
    `source_end` are word offsets in `source_doc_id`. `n_edits` is the number of words substituted, inserted or deleted.
    `start_byte` and `end_byte` give the byte range to delete in order to remove the passage.

    Text is split on whitespace and compared without normalization. Null, empty and short texts yield no passages, and a
    document is not compared with itself. Null and duplicate ids are handled as described in `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with workspace(docs.sparkSession, "passages") as store:
        sketches = store(_compute_sketches(docs))
        n_words = _sum_expression(sketches, "n_words")
        runner = MultiPassRunner(max(PASS_BYTES_PER_WORD * n_words, MIN_PASS_BYTES))
        with workspace(docs.sparkSession, "chains") as store_chains:
            chained = _find_all_chains(docs, n_words, runner, store_chains, settings)
            n_bytes = _sum_expression(chained, f"high - low + {_CHAIN_BYTES}") + n_words
            chained = runner.run(
                store,
                n_bytes,
                partial(_filter_chains_by_sketch, chained, sketches, settings),
            )
        # Most sources are shared across passes, so fetch and count them once up front.
        sources = store(_fetch_source_words(docs, chained))
        key_counts = store(count_rows_per_key(chained, "source_doc_id", "low", "high"))

        def align_partition(part: HashPartition) -> DataFrame:
            part_chains = part.of(chained, "doc_id")
            targets, _ = split_by_id(docs, part_chains.select("doc_id").distinct())
            part_sources = sources.filter(
                F.col("sole_doc_id").isNull() | part.has("sole_doc_id")
            ).drop("sole_doc_id")
            return _align_chains(
                targets,
                salted_join(part_chains, part_sources, key_counts, "doc_id"),
                settings,
            )

        return checkpoint(
            runner.run(
                store,
                _sum_expression(chained, f"8L * (high - low) + {_CHAIN_BYTES}"),
                align_partition,
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove `passages` from the `text` column of `docs` and recompute `n_chars`, if present, for modified rows.

    Documents that lose all their words are dropped. Documents without passages are returned unchanged, including those
    with null or empty text. Null and duplicate ids are handled as described in `deduplicate_by_id`.
    """
    df = deduplicate_by_id(docs).select(
        "doc_id", clean_text_column(), F.struct("*").alias("row")
    )
    spans = passages.select(
        "doc_id", F.col("start_byte").alias("start"), F.col("end_byte").alias("end")
    )
    text = F.col("kept").cast("string")
    is_unchanged = F.size("removed") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    df = remove_spans(df, spans).filter(is_unchanged | text.rlike(WORD_PATTERN))
    return df.select(
        F.inline(F.array(F.when(is_unchanged, F.col("row")).otherwise(updated_row)))
    )


def _sum_expression(df: DataFrame, expression: str) -> int:
    return df.agg(F.sum(F.expr(expression))).first()[0] or 0


def _find_all_chains(
    docs: DataFrame,
    n_words: int,
    runner: MultiPassRunner,
    store: Store,
    settings: PassageSettings,
) -> DataFrame:
    """Build chains from the matches of all seed types. Intermediate hits and matches stay on disk only while needed."""
    spark = docs.sparkSession

    def find_hits(
        build_seeds: Callable[[HashPartition, int], DataFrame],
        n_seeds: int,
        n_hit_buckets: int,
        part: HashPartition,
    ) -> DataFrame:
        n_buckets = n_seeds // part.n_parts // SEEDS_PER_BUCKET + 1
        return find_first_occurrence_hits(
            build_seeds(part, n_buckets), n_buckets, n_hit_buckets
        )

    def find_matches(
        store_matches: Store, *seed_specs: tuple[Callable, int]
    ) -> DataFrame:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            sum(n for _, n in seed_specs) // HIT_BUCKET_SEEDS + 1, n_partitions
        )
        with workspace(spark, "hits") as store_hits:
            jobs = (
                (_SEED_BYTES * n, partial(find_hits, build_seeds, n, n_buckets))
                for build_seeds, n in seed_specs
            )
            hits = reduce(
                DataFrame.union, (runner.run(store_hits, *job) for job in jobs)
            )
            return runner.run(
                store_matches,
                _HIT_BYTES * _sum_expression(hits, "n_records"),
                partial(_merge_hits_into_matches, hits, settings),
            )

    with workspace(spark, "matches") as store_matches:
        matches = find_matches(
            store_matches, (partial(_build_kmer_seeds, docs, settings), n_words)
        )
        short_matches = matches.filter(f"has_enough AND length < {settings.min_words}")
        n_pieces = F.sum(
            (F.col("length") - settings.seed_words) / PIECE_WORDS + 1
        ).alias("n")
        pieces_per_window = short_matches.groupBy(
            "doc_id", F.expr(f"x DIV {2 * settings.min_words}")
        ).agg(n_pieces)
        extra_matches = find_matches(
            store_matches,
            (
                partial(_build_region_seeds, docs, matches, settings),
                max(_sum_expression(short_matches, "length"), n_words // 2),
            ),
            (
                partial(_build_piece_seeds, short_matches, settings),
                _sum_expression(pieces_per_window, "ceil(n * n)"),
            ),
        )
        matches = matches.filter("has_enough").selectExpr(
            *HIT_FIELDS, "true AS of_kmers"
        )
        matches = matches.union(
            extra_matches.selectExpr(*HIT_FIELDS, "false AS of_kmers")
        )
        return runner.run(
            store,
            _HIT_BYTES * matches.count(),
            partial(_build_chains, matches, settings),
        )


def _build_kmer_seeds(
    docs: DataFrame, settings: PassageSettings, part: HashPartition, n_buckets: int
) -> DataFrame:
    """Build seed blocks from the k-mers of every document long enough to contain a passage or its source.

    A k-mer that repeats within a document gets an additional seed keyed by its occurrence number. Copies of a
    repetitive text then match in order, instead of all matching its first repetition.
    """
    k = settings.seed_words

    def generate_seeds(chunk: pa.RecordBatch) -> Iterator[Records]:
        words = find_words(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        kmers, bounds = hash_ngrams(hash_words(words), words.bounds, k)
        doc = bounds_to_group_ids(bounds)
        selected = np.flatnonzero(
            (np.diff(words.bounds) >= settings.min_intact(1))[doc] & part.holds(kmers)
        )
        kmers, doc, x = kmers[selected], doc[selected], selected - bounds[doc[selected]]
        occurrence, keep_mask, _ = _find_repeated_seeds(
            kmers, doc, x, settings.min_intact(k), settings
        )
        yield make_seed_records(
            kmers[keep_mask], doc_ids[doc[keep_mask]], x[keep_mask], k
        )
        repeats = np.flatnonzero(occurrence)
        yield make_seed_records(
            mix64(kmers[repeats] + occurrence[repeats].view(np.uint64)),
            doc_ids[doc[repeats]],
            x[repeats],
            k,
        )

    def build_seed_blocks(batches):
        return partition_seeds(
            (
                records
                for chunk in iter_text_chunks(batches)
                for records in generate_seeds(chunk)
            ),
            n_buckets,
        )

    return docs.mapInArrow(build_seed_blocks, SEED_BLOCK_SCHEMA)


def _build_region_seeds(
    docs: DataFrame,
    matches: DataFrame,
    settings: PassageSettings,
    part: HashPartition,
    n_buckets: int,
) -> DataFrame:
    """Build seed blocks with `_build_long_seeds` for regions whose k-mers may all match outside their true source."""

    def generate_seeds(chunk: pa.RecordBatch) -> Iterator[Records]:
        doc = pc.list_parent_indices(chunk["matches"]).to_numpy()
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in chunk["matches"].flatten().flatten()
        ]
        long_seeds = _build_long_seeds(chunk, np.array([doc, *fields]), settings)
        return (
            select_records(records, part.holds(records["seed"]))
            for records in long_seeds
        )

    def build_seed_blocks(batches):
        return partition_seeds(
            (
                records
                for chunk in iter_text_chunks(batches)
                for records in generate_seeds(chunk)
            ),
            n_buckets,
        )

    matches_by_doc = matches.repartition("doc_id").groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        F.collect_list(F.struct(*HIT_FIELDS[1:])).alias("matches")
    )
    return docs.join(matches_by_doc.hint("merge"), "doc_id", "left").mapInArrow(
        build_seed_blocks, SEED_BLOCK_SCHEMA
    )


def _build_piece_seeds(
    matches: DataFrame, settings: PassageSettings, part: HashPartition, n_buckets: int
) -> DataFrame:
    """Build seed blocks from short matches with `_build_pair_seeds`."""

    def generate_seeds(batch: pa.RecordBatch, bounds: np.ndarray) -> Records:
        batch_matches = np.array(
            [bounds_to_group_ids(bounds), *columns(batch, *HIT_FIELDS[1:])]
        )
        return _build_pair_seeds(
            batch["doc_id"].to_numpy()[bounds[:-1]], batch_matches, settings, part
        )

    def build_seed_blocks(batches):
        return partition_seeds(
            (generate_seeds(*group) for group in rebatch_by_group(batches, ["doc_id"])),
            n_buckets,
        )

    return (
        matches.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(build_seed_blocks, SEED_BLOCK_SCHEMA)
    )


def _build_long_seeds(
    chunk: pa.RecordBatch, matches: np.ndarray, settings: PassageSettings
) -> Iterator[Records]:
    """Yield seeds for windows of `min_words` words and of half that length.

    A window qualifies if all of its k-mers are matched or repeated, but no single match covers it.
    """
    k = settings.seed_words
    words = find_words(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    kmers, bounds = hash_ngrams(hash_words(words), words.bounds, k)
    doc = bounds_to_group_ids(bounds)
    x = concat_ranges(0, np.diff(bounds))
    starts = bounds[matches[0]] + matches[2]
    lengths = matches[4]
    _, _, is_duplicate = _find_repeated_seeds(kmers, doc, x, 1, settings)
    is_duplicate[concat_ranges(starts, lengths - k + 1)] = True
    runs = group_bounds(is_duplicate, doc)
    for window_size in (max(settings.min_words // 2, k), settings.min_words):
        is_candidate = np.zeros(len(kmers), bool)
        is_candidate[
            concat_ranges(
                runs[:-1],
                (np.diff(runs) - window_size + k).clip(0) * is_duplicate[runs[:-1]],
            )
        ] = True
        is_candidate[concat_ranges(starts, (lengths - window_size + 1).clip(0))] = False
        window_starts = np.flatnonzero(is_candidate)
        seeds = kmers[window_starts + window_size - k]
        for offset in range(0, window_size - k, k):
            seeds = seeds * GOLDEN_RATIO_64 + kmers[window_starts + offset]
        _, keep_mask, _ = _find_repeated_seeds(
            seeds, doc[window_starts], x[window_starts], 1, settings
        )
        yield make_seed_records(
            mix64(seeds[keep_mask]),
            doc_ids[doc[window_starts[keep_mask]]],
            x[window_starts[keep_mask]],
            window_size,
        )


def _build_pair_seeds(
    doc_ids: np.ndarray,
    matches: np.ndarray,
    settings: PassageSettings,
    part: HashPartition,
) -> Records:
    """Build a seed for each source piece that the matches overlap, and for each pair of nearby, unrelated pieces.

    One intact k-mer is enough to identify a piece, and the distance between pieces is not part of the seed. An edited
    copy of a text composed of earlier pieces therefore has the same seeds. These seeds anchor an alignment between two
    texts but do not guarantee that their words are equal.
    """
    k, (doc, source, x, y, length) = settings.seed_words, matches
    counts = (y + length - k) // PIECE_WORDS - y // PIECE_WORDS + 1
    piece_start = concat_ranges(y // PIECE_WORDS, counts) * PIECE_WORDS
    doc, source, x, y, length = np.repeat(matches, counts, axis=1)
    low = np.maximum(y, piece_start)
    high = np.minimum(y + length, piece_start + PIECE_WORDS + k - 1)
    pieces = np.array(
        [doc, source, x + low - y, high - low, low - piece_start, piece_start, y - x]
    )
    doc, source, x, length, shift, piece_start, diagonal = pieces[
        :, stable_argsort(doc, pieces[2], source, low, high)
    ]

    piece_hashes = mix64(
        mix64(np.uint64(source)) + np.uint64(piece_start + 1) * GOLDEN_RATIO_64
    )
    positions = (doc << 32) + x
    first_neighbor = np.searchsorted(positions, positions - settings.min_words)
    counts = (
        np.searchsorted(positions, positions + settings.min_words, "right")
        - first_neighbor
    )
    anchor = np.repeat(np.arange(len(doc)), counts)
    neighbor = concat_ranges(first_neighbor, counts)
    is_unrelated = (source[anchor] != source[neighbor]) | (
        abs(diagonal[anchor] - diagonal[neighbor]) > settings.max_edit_run
    )
    anchor, neighbor = np.array([anchor, neighbor])[
        :, is_unrelated | (anchor == neighbor)
    ]
    seeds = mix64(piece_hashes[anchor] * GOLDEN_RATIO_64 + piece_hashes[neighbor])
    in_partition = part.holds(seeds)
    seeds = seeds[in_partition]
    anchor = anchor[in_partition]
    _, keep_mask, _ = _find_repeated_seeds(seeds, doc[anchor], x[anchor], 1, settings)
    anchor = anchor[keep_mask]
    return make_seed_records(
        seeds[keep_mask], doc_ids[doc[anchor]], x[anchor], length[anchor], shift[anchor]
    )


def _find_repeated_seeds(
    seeds: np.ndarray,
    doc: np.ndarray,
    x: np.ndarray,
    n_keep_per_side: int,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's occurrence number within its document, whether to keep it, and whether it is repeated.

    Seeds must be in text order. A seed with `n_keep_per_side` nearby duplicates on both sides is redundant, because any
    passage that contains it also contains the duplicates on one side.
    """
    order, keys = sort_hashes(seeds + doc.view(np.uint64) * GOLDEN_RATIO_64)
    equals_previous = np.zeros(len(x) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    duplicates = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
    order, keys = order[duplicates], keys[duplicates]
    occurrence = np.zeros(len(x), np.int64)
    keep_mask = np.ones(len(x), bool)
    is_repeated = np.zeros(len(x), bool)
    occurrence[order], is_repeated[order] = (
        concat_ranges(0, np.diff(group_bounds(keys))),
        True,
    )
    sizes = np.diff(
        group_bounds(keys, x[order] // (settings.min_words - settings.seed_words + 1))
    )
    rank = concat_ranges(0, sizes)
    keep_mask[order] = (rank < n_keep_per_side) | (
        rank >= np.repeat(sizes, sizes) - n_keep_per_side
    )
    return occurrence, keep_mask, is_repeated


def _merge_hits_into_matches(
    hits: DataFrame, settings: PassageSettings, part: HashPartition
) -> DataFrame:
    """Merge overlapping or adjacent hits on the same diagonal into a single `Match`.

    `has_enough` is false when the number of nearby k-mers found in any earlier document is below the minimum for a
    passage. A document has at most one hit per seed, so a bucket's size is bounded by the length of its documents.
    """
    k = settings.seed_words
    radius = 2 * settings.min_words

    def merge_hits(
        doc: np.ndarray,
        source: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        length: np.ndarray,
    ) -> pa.RecordBatch:
        bounds = group_bounds(doc, source, y - x)
        first, start, end = merge_spans(
            bounds[bounds_to_group_ids(bounds)], x, x + length
        )
        doc_offset = bounds_to_group_ids(group_bounds(doc[first])) << 32
        n_kmers = end - start - k + 1
        n_nearby_kmers = _sum_weights_below(
            doc_offset + start, n_kmers, doc_offset + end + radius
        )
        n_nearby_kmers -= _sum_weights_below(
            doc_offset + end, n_kmers, doc_offset + start - radius
        )
        merged = [doc[first], source[first], start, start + (y - x)[first], end - start]
        return pa.record_batch(
            [*merged, n_nearby_kmers >= settings.min_intact(k)],
            [*HIT_FIELDS, "has_enough"],
        )

    def merge_buckets(batches):
        for bucket_hits in iter_hits_by_bucket(batches):
            order = stable_argsort(
                bucket_hits["doc_id"],
                bucket_hits["source_doc_id"],
                bucket_hits["y"] - bucket_hits["x"],
            )
            starts = group_bounds(bucket_hits["doc_id"][order])[:-1]
            for indices in np.split(
                order, starts[1:][np.diff(starts // _MERGED_HITS) > 0]
            ):
                yield merge_hits(
                    *(
                        bucket_hits[name][indices].astype(np.int64)
                        for name in HIT_FIELDS
                    )
                )

    hits = part.of(hits, "bucket").repartition("bucket").sortWithinPartitions("bucket")
    schema = ", ".join(f"{name} long" for name in HIT_FIELDS)
    return hits.mapInArrow(merge_buckets, f"{schema}, has_enough boolean")


def _sum_weights_below(
    positions: np.ndarray, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    order = np.argsort(positions)
    return np.append(0, np.cumsum(weights[order]))[
        np.searchsorted(positions[order], limits)
    ]


def _build_chains(
    matches: DataFrame, settings: PassageSettings, part: HashPartition
) -> DataFrame:
    """Return one row per chain that passes `_has_kmer_support`, with its `matches` and source word range (`low`, `high`)."""
    k, margin = settings.seed_words, settings.margin

    def chain_doc_pair(
        doc_id: int, source: int, rows: Iterator[list[int]]
    ) -> Iterator[dict]:
        for chain in chain_matches(
            list(dict.fromkeys(Match(*row[2:]) for row in rows)),
            k - 1,
            settings.max_gap,
        ):
            low = max(chain[0].y - margin, 0)
            high = max(chain[-1].y + chain[-1].length + margin, 0)
            yield {
                "doc_id": doc_id,
                "source_doc_id": source,
                "low": low,
                "high": high,
                "matches": chain,
            }

    def build_singleton_chains(rows: np.ndarray) -> pa.RecordBatch:
        (doc, source, _, y, length), bounds = rows.T, np.arange(len(rows) + 1)
        match_lists = list_array(
            list_array(
                rows[:, 2:].astype(np.int32).ravel(), bounds * len(Match._fields)
            ),
            bounds,
        )
        source_bounds = np.int32([y - margin, y + length + margin]).clip(0)
        return pa.record_batch(
            [doc, source, *source_bounds, match_lists], _CHAIN_SCHEMA.names
        )

    def chain_batches(batches):
        for batch, _ in rebatch_by_group(batches, ["doc_id"]):
            rows = np.column_stack(columns(batch, *HIT_FIELDS))
            doc, source, x, _, length = rows.T
            bounds = group_bounds(doc, source)
            exceeds_gap = np.append(True, x[1:] - (x + length)[:-1] > settings.max_gap)
            exceeds_gap[bounds[:-1]] = True
            # Fast path: if every gap between a document pair's matches exceeds `max_gap`, each match is its own chain.
            is_singleton = np.repeat(
                np.logical_and.reduceat(exceeds_gap, bounds[:-1]), np.diff(bounds)
            )
            pairs = groupby(rows[~is_singleton].tolist(), lambda row: row[:2])
            chain_rows = [
                row
                for pair, pair_rows in pairs
                for row in chain_doc_pair(*pair, pair_rows)
            ]
            chained = pa.concat_batches(
                [
                    build_singleton_chains(rows[is_singleton]),
                    pa.RecordBatch.from_pylist(chain_rows, _CHAIN_SCHEMA),
                ]
            )
            yield chained.filter(
                _has_kmer_support(
                    chained, rows[columns(batch, "of_kmers")[0]], settings
                )
            )

    schema = (
        "doc_id long, source_doc_id long, low int, high int, matches array<array<int>>"
    )
    sorted_matches = (
        part.of(matches, "doc_id")
        .repartition("doc_id")
        .sortWithinPartitions(*HIT_FIELDS)
    )
    return sorted_matches.mapInArrow(chain_batches, schema)


def _has_kmer_support(
    chained: pa.RecordBatch, kmer_matches: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return a mask of the chains with a nearby span that has enough matched k-mers for a passage of its length.

    A k-mer shared with a source first occurs in that source or an earlier one, so matches to later sources are ignored.
    """
    k = settings.seed_words
    radius = 2 * settings.min_words
    kmers_per_word = 1 - k * (1 - settings.min_identity)
    doc, source, x, _, length = kmer_matches[
        stable_argsort(kmer_matches[:, 0], kmer_matches[:, 2])
    ].T
    chain_doc, chain_source = columns(chained, "doc_id", "source_doc_id")
    flat_matches = chained["matches"].flatten().flatten().to_numpy()
    bounds = chained["matches"].offsets.to_numpy()
    chain_x, _, chain_length = flat_matches.reshape(-1, len(Match._fields)).T

    doc_ids = np.union1d(doc, chain_doc)
    starts = (np.searchsorted(doc_ids, doc) << 32) + x
    doc_offset = np.searchsorted(doc_ids, chain_doc) << 32
    first_neighbor = np.searchsorted(
        np.maximum.accumulate(starts + length),
        doc_offset + chain_x[bounds[:-1]] - radius,
    )
    counts = (
        np.searchsorted(
            starts, doc_offset + (chain_x + chain_length)[bounds[1:] - 1] + radius
        )
        - first_neighbor
    ).clip(0)

    is_supported = np.zeros(len(chained), bool)
    for low, high in pairwise(group_bounds(np.cumsum(counts) // _PAIR_BATCH_SIZE)):
        chain = np.repeat(np.arange(low, high), counts[low:high])
        match = concat_ranges(first_neighbor[low:high], counts[low:high])
        is_eligible = source[match] <= chain_source[chain]
        chain = chain[is_eligible]
        match = match[is_eligible]
        if not len(chain):
            continue
        kmers_through = np.cumsum(length[match] - k + 1)
        kmers_before = np.append(0, kmers_through[:-1])
        latest_start = (
            np.searchsorted(
                kmers_before, kmers_through - settings.min_intact(k), "right"
            )
            - 1
        )
        # A span extends at least from the last k-mer of its first match to the first k-mer of its last match.
        start_score = np.floor(
            kmers_before - kmers_per_word * (x[match] + length[match] - k)
        ).astype(np.int64)
        chain_offset = (chain - low) * (np.ptp(start_score) + 1)
        surplus = (
            kmers_through
            - kmers_per_word * (x[match] + k)
            - (np.minimum.accumulate(start_score - chain_offset) + chain_offset)[
                latest_start
            ]
        )
        is_supported[
            chain[
                (latest_start >= 0)
                & (chain[latest_start] == chain)
                & (np.round(surplus, 3) >= 1 - k)
            ]
        ] = True
    return is_supported


def _compute_sketches(docs: DataFrame) -> DataFrame:
    """Compute each document's word count (`n_words`) and `sketch`, which holds one hash byte per word."""

    def sketch_batches(batches):
        for chunk in iter_text_chunks(batches):
            words = find_words(chunk["text"])
            hash_bytes = binary_array(
                (hash_words(words) >> 24).astype(np.uint8), words.bounds
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "sketch": hash_bytes,
                }
            )

    return docs.mapInArrow(sketch_batches, "doc_id long, n_words long, sketch binary")


def _filter_chains_by_sketch(
    chained: DataFrame,
    sketches: DataFrame,
    settings: PassageSettings,
    part: HashPartition,
) -> DataFrame:
    """Keep the chains whose surrounding target and source sketches share enough word bigrams for a passage.

    Equal words hash to equal bytes, so the count is an upper bound and the filter has no false negatives.
    """
    radius = 2 * settings.min_words
    min_bigrams = settings.min_intact(2)

    def filter_batches(batches):
        for batch in batches:
            keep_mask = (
                _count_shared_bigrams(batch["here"], batch["there"]) >= min_bigrams
            )
            yield batch.drop_columns(["here", "there"]).filter(keep_mask)

    chained = part.of(chained, "doc_id")
    sketches = sketches.drop("n_words")
    source_sketches = sketches.withColumnRenamed("doc_id", "source_doc_id")
    with_source = salted_join(
        chained, source_sketches, count_rows_per_key(chained, "source_doc_id"), "doc_id"
    )
    with_source = with_source.selectExpr(
        *chained.columns, "substring(sketch, low + 1, high - low) AS there"
    )
    start = f"greatest(matches[0][0] - {radius}, 0)"
    end = f"element_at(matches, -1)[0] + element_at(matches, -1)[2] + {radius}"
    with_sketches = with_source.join(
        part.of(sketches, "doc_id").hint("merge"), "doc_id"
    )
    with_sketches = with_sketches.selectExpr(
        *with_source.columns, f"substring(sketch, {start} + 1, {end} - {start}) AS here"
    )
    return with_sketches.mapInArrow(filter_batches, chained.schema)


def _count_shared_bigrams(
    target_sketches: pa.Array, source_sketches: pa.Array
) -> np.ndarray:
    """Return a per-row upper bound on the number of byte bigrams in the target sketch that also occur in the source."""

    def iter_table_slots(values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = flatten_bytes(values)
        bigrams = data.astype(np.uint16)
        bigrams[:-1] |= bigrams[1:] << 8
        bigrams = bigrams * np.uint16(0x9E37) >> 16 - _PAIR_BITS
        for batch_start in range(0, len(values), _SCREENED_CHAINS):
            bounds = offsets[batch_start : batch_start + _SCREENED_CHAINS + 1]
            row_offsets = np.repeat(
                np.arange(len(bounds) - 1) << _PAIR_BITS, np.diff(bounds)
            )
            yield row_offsets + bigrams[bounds[0] : bounds[-1]], bounds - bounds[0]

    table = np.zeros(_SCREENED_CHAINS << _PAIR_BITS, bool)
    counts = [np.zeros(0, np.int64)]
    for (target_slots, bounds), (source_slots, _) in zip(
        iter_table_slots(target_sketches), iter_table_slots(source_sketches)
    ):
        table[source_slots] = True
        counts.append(
            np.diff(np.searchsorted(np.flatnonzero(table[target_slots]), bounds))
        )
        table[source_slots] = False
    return np.concatenate(counts)


def _fetch_source_words(docs: DataFrame, chained: DataFrame) -> DataFrame:
    """Return the word hashes for each distinct (`source_doc_id`, `low`, `high`), shuffling each source text only once.

    If only one document references a range, its id is stored in `sole_doc_id` so that other passes can skip the range.
    """
    sole_doc_id_col = F.expr(
        "if(min(doc_id) = max(doc_id), min(doc_id), NULL) AS sole_doc_id"
    )
    source_ranges = chained.groupBy("source_doc_id", "low", "high").agg(sole_doc_id_col)
    source_ranges = source_ranges.selectExpr(
        "source_doc_id AS doc_id", "array(low, high, sole_doc_id) AS range"
    )
    source_ranges = source_ranges.groupBy("doc_id").agg(
        F.collect_list("range").alias("ranges")
    )

    def iter_slices(chunk: pa.RecordBatch) -> Iterator[tuple]:
        words = find_words(chunk["text"])
        hashes = np.split(hash_words(words).astype(np.uint32), words.bounds[1:-1])
        for doc_id, doc_hashes, ranges in zip(
            chunk["doc_id"].to_pylist(), hashes, chunk["ranges"].to_pylist()
        ):
            yield from (
                (doc_id, low, high, doc_hashes[low:high].tobytes(), sole_id)
                for low, high, sole_id in ranges
            )

    def slice_batches(batches):
        for chunk in iter_text_chunks(batches):
            for rows in batched(iter_slices(chunk), 256):
                doc_ids, lows, highs, words, sole_ids = map(list, zip(*rows))
                yield pa.record_batch(
                    {
                        "source_doc_id": doc_ids,
                        "low": np.int32(lows),
                        "high": np.int32(highs),
                        "words": words,
                    }
                    | {"sole_doc_id": pa.array(sole_ids, pa.int64())}
                )

    sources, _ = split_by_id(
        docs, chained.select(F.col("source_doc_id").alias("doc_id")).distinct()
    )
    schema = "source_doc_id long, low int, high int, words binary, sole_doc_id long"
    return sources.join(source_ranges.hint("merge"), "doc_id").mapInArrow(
        slice_batches, schema
    )


def _align_chains(
    targets: DataFrame, chained: DataFrame, settings: PassageSettings
) -> DataFrame:
    chain_struct = F.struct("source_doc_id", "low", "matches", "words")
    chains_by_doc = chained.groupBy("doc_id").agg(
        F.collect_list(chain_struct).alias("chains")
    )

    def align_document(
        target: list[int], doc_chains: Iterator[tuple]
    ) -> dict[Alignment, int]:
        """Map each alignment that meets the minimum length to its source document id."""
        source_by_alignment = {}
        covered = bytearray(len(target))
        radius = 2 * settings.min_words
        longest_first = sorted(
            doc_chains, key=lambda chain: (-sum(match[2] for match in chain[2]), chain)
        )
        for source_id, low, matches, source in longest_first:
            start = max(matches[0][0] - radius, 0)
            end = matches[-1][0] + matches[-1][2] + radius
            if covered.find(0, start, end) < 0:
                continue
            source = np.frombuffer(source, np.uint32).tolist()
            matches = [Match(x, y - low, length) for x, y, length in matches]
            for alignment in align(
                target,
                source,
                matches,
                settings.min_identity,
                settings.max_edit_run,
                settings.min_words,
            ):
                shifted = alignment._replace(
                    source_start=low + alignment.source_start,
                    source_end=low + alignment.source_end,
                )
                source_by_alignment.setdefault(shifted, source_id)
                covered[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
        return source_by_alignment

    def iter_passages(chunk: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        words = find_words(chunk["text"])
        target_hashes = np.split(
            hash_words(words).astype(np.uint32), words.bounds[1:-1]
        )
        chain_rows = _iter_chain_rows(chunk["chains"].flatten())
        chain_counts = chunk["chains"].value_lengths().to_pylist()
        for doc_index, (doc_id, n_chains) in enumerate(
            zip(chunk["doc_id"].to_pylist(), chain_counts)
        ):
            source_by_alignment = align_document(
                target_hashes[doc_index].tolist(), islice(chain_rows, n_chains)
            )
            for alignment in select_minimal_cover(source_by_alignment):
                yield doc_id, source_by_alignment[
                    alignment
                ], *alignment, *_get_removal_byte_range(
                    words, doc_index, alignment.start, alignment.end
                )

    column_names = [*PASSAGE_FIELDS, "start_byte", "end_byte"]

    def align_batches(batches):
        for chunk in iter_text_chunks(batches):
            passage_columns = (
                np.array(list(iter_passages(chunk)), np.int64)
                .reshape(-1, len(column_names))
                .T
            )
            yield pa.record_batch(
                [
                    *passage_columns[:2].copy(),
                    *passage_columns[2:].astype(np.int32, order="C"),
                ],
                column_names,
            )

    schema = ", ".join(
        f"{name} {'long' if name.endswith('doc_id') else 'int'}"
        for name in column_names
    )
    return targets.join(chains_by_doc.hint("merge"), "doc_id").mapInArrow(
        align_batches, schema
    )


def _iter_chain_rows(chained: pa.StructArray) -> Iterator[tuple]:
    source_ids, lows, matches, words = chained.flatten()
    flat_matches = iter(
        matches.flatten().flatten().to_numpy().reshape(-1, len(Match._fields)).tolist()
    )
    match_lists = (
        list(islice(flat_matches, size))
        for size in matches.value_lengths().to_numpy().tolist()
    )
    return zip(
        source_ids.to_numpy().tolist(),
        lows.to_numpy().tolist(),
        match_lists,
        words.to_numpy(zero_copy_only=False),
    )


def _get_removal_byte_range(
    words: WordSpans, doc_index: int, start: int, end: int
) -> tuple[int, int]:
    """Return the byte range of words `start` to `end` plus the whitespace on one side, preserving a following line break.

    At the start or end of the document, the whitespace on both sides is included.
    """
    (first_word, stop_word), (doc_start, doc_end) = (
        words.bounds[doc_index : doc_index + 2],
        words.offsets[doc_index : doc_index + 2],
    )
    is_first = start == 0
    is_last = first_word + end == stop_word
    inner = words.starts[first_word + start], words.ends[first_word + end - 1]
    outer = doc_start if is_first else words.ends[first_word + start - 1], (
        doc_end if is_last else words.starts[first_word + end]
    )
    if is_first or is_last:
        return outer[0] - doc_start, outer[1] - doc_start
    if ord("\n") in words.data[inner[1] : outer[1]]:
        return outer[0] - doc_start, inner[1] - doc_start
    return inner[0] - doc_start, outer[1] - doc_start
