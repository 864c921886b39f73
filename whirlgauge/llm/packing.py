"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). The packing plan is built from
one count per length, so its size depends on the sequence length and not on the size of the corpus.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import (
    binary_array,
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
)
from whirlgauge.llm.corpus import select_texts
from whirlgauge.llm.tokens import END_OF_DOCUMENT_ID, Vocabulary
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.operators.ordering import with_position
from whirlgauge.session import checkpoint, create_small_df

SEQUENCE_LENGTH = 2048


class Placement(NamedTuple):
    """Assigns `count` pieces of `length`, starting at `first_rank`, to consecutive sequences from `first_sequence`."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def tokenise_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each row, append the end-of-document id, and split it into pieces of `max_length` ids and a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `ids` (little-endian uint32) and
    `doc_tokens`. A null or empty text yields only the end-of-document id. Rows with a null or duplicate `doc_id` are
    included.
    """

    def tokenise_partition(batches):
        for chunk, ids, bounds in vocabulary.encode(batches):
            doc_tokens = np.diff(bounds)
            n_pieces = -(-doc_tokens // max_length)
            doc_idx = bounds_to_group_ids(sizes_to_bounds(n_pieces))
            start = concat_ranges(0, n_pieces) * max_length
            length = np.minimum(doc_tokens[doc_idx] - start, max_length)
            pieces = binary_array(
                ids.astype("<u4", copy=False), sizes_to_bounds(length)
            )
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(doc_idx),
                    start,
                    length,
                    pieces,
                    doc_tokens[doc_idx],
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    return select_texts(docs).mapInArrow(
        tokenise_partition,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it, contiguous from 0.

    Pieces of equal length are ranked by `doc_id` and `start`; exact ties get consecutive ranks. Other columns are
    passed through, and existing `sequence_id` and `offset` columns are replaced. Empty input returns no rows.

    Only the keys are ranked, so the other columns are materialised once and shuffled once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = checkpoint(
        pieces.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.struct("*").alias("piece"),
        )
    )
    keys = checkpoint(
        rows.select("row_no", "piece.length", "piece.doc_id", "piece.start")
    )
    histogram = dict(keys.groupBy("length").count().take(max_length + 1))
    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = broadcast_if_small(
        create_small_df(
            pieces.sparkSession, schema, shortest_pack_first(histogram, max_length)
        )
    )
    assignments = (
        with_position(keys, ["length"], ["doc_id", "start"])
        .join(plan, "length")
        .filter("position >= first_rank AND position < first_rank + count")
        .select(
            "row_no",
            F.expr("first_sequence + position - first_rank").alias("sequence_id"),
            "offset",
        )
    )
    return rows.join(assignments.hint("shuffle_hash"), "row_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    pad_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence, ready for training.

    Returns `sequence_id`, `ids` (padded to `max_length`), `n_tokens` (excluding padding) and the ordered `pieces`,
    whose boundaries can be used to mask cross-document attention. Empty input returns no rows.
    """
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padding = pad_id.to_bytes(4, "little")
    return packed.groupBy("sequence_id").agg(
        F.rpad(ids, max_length * len(padding), F.lit(padding)).alias("ids"),
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start"))
        ).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[Placement]:
    """Build a packing plan by assigning lengths, in descending order, to the currently shortest packs.

    Packs with the same pattern of lengths share one heap entry: (tokens used, first sequence id, number of packs).
    Placing a length extends whole patterns and splits at most one, so there are never more than two per length.
    """
    if not all(length and 0 < length <= max_length for length in histogram):
        raise ValueError(f"pieces must have 1 to {max_length} tokens")
    patterns, placements, n_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            if patterns and patterns[0][0] + length <= max_length:
                used_tokens, first_sequence, n_packs = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = -(-n_remaining // (max_length // length))
                n_sequences += n_packs
            count = min(n_remaining, n_packs)
            placements.append(
                Placement(length, n_placed, count, first_sequence, used_tokens)
            )
            heapq.heappush(patterns, (used_tokens + length, first_sequence, count))
            if count < n_packs:
                heapq.heappush(
                    patterns, (used_tokens, first_sequence + count, n_packs - count)
                )
            n_placed += count
    return placements
