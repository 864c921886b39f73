import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    deduplicate_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from whirlgauge.llm import queries
from whirlgauge.llm.packing import (
    assemble_sequences,
    tokenise_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from whirlgauge.llm.tokens import DEFAULT_TOKENIZER_FILE, load_vocabulary
from whirlgauge.llm.training_order import (
    read_training_order,
    shard_name,
    write_training_order,
)
from whirlgauge.session import shared_folder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


def assert_contiguous_packing(pieces, max_length: int) -> int:
    """Assert that pieces are packed contiguously within `max_length`, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_cached_word_encoding_matches_reference_tokenizer(vocabulary, ids_of):
    fragments = [
        *" \n\t\r \u0085 　\x00\x1f.1é中𝄞",
        "  ",
        "'s",
        "'",
        "ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    for batch, ids, offsets in vocabulary.encode(
        pa.table({"text": texts}).to_batches(500)
    ):
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, batch["text"].to_pylist())
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_packing_plan_assigns_each_piece_once_within_max_length(histogram):
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for length, first_rank, count, first_sequence, offset in shortest_pack_first(
        histogram, 20
    ):
        ranks[length] += range(first_rank, first_rank + count)
        for sequence_id in range(first_sequence, first_sequence + count):
            assert sequence_lengths[sequence_id] == offset <= 20 - length
            sequence_lengths[sequence_id] += length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_packing_plan_fills_shortest_pack_first_and_stays_small_for_large_counts():
    assert shortest_pack_first({7: 1, 6: 1, 2: 1}, 10)[-1] == (2, 0, 1, 1, 6)
    assert len(shortest_pack_first({10: 10**12}, 2048)) == 204
    with pytest.raises(ValueError):
        shortest_pack_first({11: 1}, 10)


def test_packing_preserves_all_tokens_of_every_row(spark, vocabulary, ids_of):
    rows = [
        (n, generate_text(n % 25, n % 25 * 9)) for n in range(60)
    ] + make_edge_case_rows()
    pieces = pack_pieces(
        tokenise_into_pieces(make_documents_df(spark, rows), vocabulary, 256), 256
    ).collect()
    assert_contiguous_packing(pieces, 256)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(ids_of(text), "<u4")
        expected.update(
            (doc_id, start, ids[start : start + 256].tobytes(), len(ids))
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            (piece.doc_id, piece.start, bytes(piece.ids), piece.doc_tokens)
            for piece in pieces
        )
        == expected
    )


def test_documents_round_trip_through_padded_sequences(spark, vocabulary, ids_of):
    texts = deduplicate_texts_by_id(
        [(n, generate_text(n, 7 * n)) for n in range(30)] + make_edge_case_rows()
    )
    packed_df = pack_pieces(
        tokenise_into_pieces(
            make_documents_df(spark, list(texts.items())), vocabulary, 256
        ),
        256,
    )
    ids_by_piece = {}
    for sequence in assemble_sequences(packed_df, 256, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (256 - sequence.n_tokens)
        ids_by_piece |= {
            (doc_id, start): ids[offset : offset + length]
            for offset, length, doc_id, start in sequence.pieces
        }
    ids_by_doc = defaultdict(list)
    for (doc_id, _), ids in sorted(ids_by_piece.items()):
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert assemble_sequences(packed_df.limit(0)).count() == 0


def test_packing_query_has_valid_checksums_and_under_one_percent_padding(
    spark, small_tables, ids_of
):
    pieces = queries.packed_pieces(spark, small_tables).collect()
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        sum(map(len, ids_by_doc.values()))
        == n_tokens
        > 0.99 * 2048 * assert_contiguous_packing(pieces, 2048)
    )


def test_shards_store_token_stream_in_permuted_order(
    spark, vocabulary, ids_of, tmp_path
):
    rows = [
        (n + n // 7, generate_text(n, n * 5)) for n in range(40)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "shards")
    shard_options = {"sequence_length": 128, "sequences_per_shard": 400}
    index = (
        write_training_order(
            make_documents_df(spark, rows), output_dir, vocabulary, **shard_options
        )
        .orderBy("sequence_id")
        .collect()
    )
    sequences = list(read_training_order(output_dir))
    assert (
        [row.slot for row in index]
        != sorted(row.slot for row in index)
        == list(range(len(sequences)))
    )
    token_stream = [
        token
        for text in deduplicate_texts_by_id(rows).values()
        for token in ids_of(text)
    ]
    assert [token for row in index for token in sequences[row.slot]] == token_stream + [
        1
    ] * (-len(token_stream) % 128)
    assert sum(row.n_tokens for row in index) == len(token_stream)
    shards = [
        Path(output_dir, shard_name(n)).read_bytes()
        for n in range(max(row.shard for row in index) + 1)
    ]
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:256]) == row.ids_crc32
        for row in index
    )
    for slot in (399, 400, 523, len(sequences)):
        assert np.array_equal(
            list(read_training_order(output_dir, slot)), sequences[slot:]
        )

    sorted_df = (
        make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    rerun_index_df = write_training_order(
        sorted_df, f"{output_dir}-again", vocabulary, **shard_options
    )
    assert rerun_index_df.orderBy("sequence_id").collect() == index
    with pytest.raises(FileExistsError):
        write_training_order(sorted_df, output_dir, vocabulary)


def test_empty_input_produces_no_pieces_or_shards(spark, vocabulary, tmp_path):
    assert (
        pack_pieces(
            tokenise_into_pieces(make_documents_df(spark, []), vocabulary)
        ).count()
        == 0
    )
    assert (
        write_training_order(
            make_documents_df(spark, []), str(tmp_path / "shards"), vocabulary
        ).count()
        == 0
    )
    assert not list(read_training_order(str(tmp_path / "shards")))


def test_packing_materializes_token_ids_only_once(spark):
    pieces_df = spark.range(500).selectExpr(
        "id % 50 AS doc_id", "0L AS start", "1000L AS length"
    )
    pieces_df = pieces_df.selectExpr(
        "*", "binary(rpad(string(doc_id), 4000, 'x')) AS ids"
    )
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    packed_df = pack_pieces(pieces_df)
    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - existing_files
        )
        < 1.2 * 500 * 4000
    )
    placements = sorted(
        (row.sequence_id, row.offset, len(row.ids)) for row in packed_df.collect()
    )
    assert placements == [
        (sequence_id, offset, 4000)
        for sequence_id in range(250)
        for offset in (0, 1000)
    ]
