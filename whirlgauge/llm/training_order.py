"""Write token sequences to shards in the order a trainer will read them.

Token ids are concatenated in `doc_id` order and split into sequences, and a keyed permutation assigns each sequence
a slot. Shards store the slots in order with a fixed stride, so a trainer can read sequentially and resume with a
single seek:

    shard-00000000.bin   slots 0 to `sequences_per_shard` - 1 as little-endian token ids; later shards continue
    index/               Parquet, one row per sequence
    layout/              Parquet, a single `ShardLayout` row

Tasks write the shards through Arrow, which must be able to open the folder: a mounted path, HDFS, S3, GCS or Azure.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import binary_array, columns, group_bounds, rebatch_by_group
from whirlgauge.llm.corpus import deduplicate_by_id, select_texts
from whirlgauge.llm.feistel import permute
from whirlgauge.llm.packing import SEQUENCE_LENGTH
from whirlgauge.llm.tokens import Vocabulary
from whirlgauge.llm.workspace import write_table
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.operators.ordering import with_preceding_total
from whirlgauge.session import checkpoint, create_small_df
from whirlgauge.sources.files import exists, open_folder, qualify_path, write_atomically

LAYOUT_COLUMNS = "n_tokens long, sequence_length long, sequences_per_shard long, dtype string, pad_id long, key string"
INDEX_COLUMNS = "sequence_id long, slot long, shard long, byte_offset long, n_tokens long, ids_crc32 long"

MAX_WRITING_TASKS = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to locate a sequence in the shard files."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: str = "epoch-0",
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Atomically write the training shards to `folder`, which must not exist, and return their index.

    The index has `sequence_id` (the position in document order), `slot`, `shard`, `byte_offset`, `n_tokens` and
    `ids_crc32` (computed over the full stride). Only the last sequence can be short; it is padded with the
    end-of-document id. Token ids are 16-bit if the vocabulary fits, otherwise 32-bit. The output bytes do not depend
    on how `docs` is ordered or partitioned.

    Null or empty text produces only the end-of-document id, and long text spans multiple sequences. Null and duplicate
    document ids are handled by `deduplicate_by_id`. Empty input produces no shards and an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    dtype = "<u2" if vocabulary.size <= 2**16 else "<u4"
    runs = checkpoint(
        _build_token_runs(deduplicate_by_id(select_texts(docs)), vocabulary, dtype)
    )
    sizes = checkpoint(runs.select("first_doc_id", "n_tokens"))
    offsets = with_preceding_total(
        sizes.withColumn("stream", F.lit(0)),
        ["stream"],
        ["first_doc_id"],
        F.col("n_tokens"),
    )
    n_tokens = sizes.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, dtype, vocabulary.end_id, key
    )
    fragments = _split_into_fragments(
        runs.join(
            broadcast_if_small(offsets.select("first_doc_id", "preceding")),
            "first_doc_id",
        ),
        layout,
    )

    def write_output(staging_dir: str) -> None:
        write_table(
            create_small_df(spark, LAYOUT_COLUMNS, [astuple(layout)]),
            f"{staging_dir}/layout",
        )
        write_table(
            _write_shards(fragments, staging_dir, layout), f"{staging_dir}/index"
        )

    parent, _, name = qualify_path(spark, folder).rpartition("/")
    write_atomically(spark, parent, name, write_output)
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences starting at `first_slot`, without requiring Spark. `folder` must be an absolute path or a URI."""
    filesystem, path = open_folder(folder)
    layout = ShardLayout(
        **pq.read_table(f"{path}/layout", filesystem=filesystem).to_pylist()[0]
    )
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _make_compressor(level: int, usual_bytes: int = 0) -> Callable[[bytes], bytes]:
    """Return a zstd compressor tuned to match repeated token pairs and triples, which the default settings miss."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=usual_bytes, min_match=4
    )
    return zstandard.ZstdCompressor(compression_params=params).compress


def _build_token_runs(docs: DataFrame, vocabulary: Vocabulary, dtype: str) -> DataFrame:
    """Return the compressed token ids of each run of consecutive `doc_id`s in a batch.

    No other document can sort between consecutive ids, so each run is contiguous in the token stream.
    """

    def tokenize_partition(batches):
        compress = _make_compressor(level=5)
        for chunk, ids, bounds in vocabulary.encode(batches):
            (doc_ids,) = columns(chunk, "doc_id")
            run_bounds = group_bounds(doc_ids - np.arange(len(doc_ids)))
            compressed = [
                compress(run.as_buffer())
                for run in binary_array(ids.astype(dtype), bounds[run_bounds])
            ]
            sizes = np.diff(bounds[run_bounds])
            yield pa.record_batch(
                {
                    "first_doc_id": doc_ids[run_bounds[:-1]],
                    "n_tokens": sizes,
                    "ids": compressed,
                }
            )

    return docs.mapInArrow(
        tokenize_partition, "first_doc_id long, n_tokens long, ids binary"
    )


def _split_into_fragments(runs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split the runs at sequence boundaries and assign each fragment its sequence's slot."""
    sequence_length = layout.sequence_length

    def split_runs(batches):
        compress = _make_compressor(level=3, usual_bytes=layout.stride)
        for batch in batches:
            for start, compressed in zip(batch["preceding"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(
                    zstandard.decompress(compressed.as_buffer()), layout.dtype
                )
                sequence_ids = np.arange(
                    start // sequence_length,
                    (start + len(ids) - 1) // sequence_length + 1,
                )
                slots = permute(sequence_ids, layout.n_sequences, layout.key)
                offsets = np.maximum(sequence_ids * sequence_length, start)
                fragments = [
                    compress(fragment)
                    for fragment in np.split(ids, offsets[1:] - start)
                ]
                yield pa.record_batch(
                    [
                        slots // layout.sequences_per_shard,
                        slots,
                        sequence_ids,
                        offsets % sequence_length,
                        fragments,
                    ],
                    ["shard", "slot", "sequence_id", "offset", "ids"],
                )

    return runs.mapInArrow(
        split_runs, "shard long, slot long, sequence_id long, offset long, ids binary"
    )


def _write_shards(fragments: DataFrame, folder: str, layout: ShardLayout) -> DataFrame:
    """Write each shard from a single task and return its index rows. Task retries are idempotent."""
    per_shard = layout.sequences_per_shard

    def write_partition(batches):
        filesystem, path = open_folder(folder)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch, bounds in rebatch_by_group(batches, ["shard"]):
            for start, stop in zip(bounds, bounds[1:]):
                rows = batch[start:stop]
                shard = rows["shard"][0].as_py()
                slots = np.arange(
                    shard * per_shard, min((shard + 1) * per_shard, layout.n_sequences)
                )
                sequences = np.full(
                    (len(slots), layout.sequence_length), layout.pad_id, layout.dtype
                )
                sequence_ids = np.zeros_like(slots)
                n_tokens = np.zeros_like(slots)
                for slot, sequence_id, offset, compressed in zip(
                    *columns(rows, "slot", "sequence_id", "offset", "ids")
                ):
                    ids = np.frombuffer(decompress(compressed), layout.dtype)
                    sequences[slot % per_shard, offset : offset + len(ids)] = ids
                    sequence_ids[slot % per_shard] = sequence_id
                    n_tokens[slot % per_shard] += len(ids)

                temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(pa.py_buffer(sequences))
                filesystem.move(temp_path, f"{path}/{shard_name(shard)}")
                checksums = [zlib.crc32(sequence) for sequence in sequences]
                yield pa.record_batch(
                    [
                        sequence_ids,
                        slots,
                        slots // per_shard,
                        slots % per_shard * layout.stride,
                        n_tokens,
                        checksums,
                    ],
                    [
                        "sequence_id",
                        "slot",
                        "shard",
                        "byte_offset",
                        "n_tokens",
                        "ids_crc32",
                    ],
                )

    # Slots are contiguous, so balanced range partitions can be computed without sampling.
    shards_per_task = max(-(-layout.n_shards // MAX_WRITING_TASKS), 1)
    n_tasks = max(-(-layout.n_shards // shards_per_task), 1)
    partitioned_fragments = fragments.repartitionById(
        n_tasks, F.expr(f"CAST(shard DIV {shards_per_task} AS INT)")
    )
    return partitioned_fragments.sortWithinPartitions("shard").mapInArrow(
        write_partition, INDEX_COLUMNS
    )
