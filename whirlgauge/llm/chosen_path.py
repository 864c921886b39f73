"""Jaccard self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingles are deduplicated into one set, represented by a MinHash sketch.
2. Each run partitions the sets into buckets by shared sampled tokens and recursively splits large buckets. Runs execute
   in parallel, and more are added until the target recall is met at the observed split depth.
3. Small buckets are compared by brute force on the sketch digests, and candidate matches are merged into one cluster.
   Large buckets whose sets are too similar to split are merged whole.
4. Clusters are verified against the actual shingles, so there are no false positive links.

No step emits pairs. Tasks return spanning forests and link counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import (
    binary_array,
    flatten_bytes,
    iter_text_chunks,
    rebatch_by_group,
)
from whirlgauge.llm.cluster_check import SimilaritySettings, verify_clusters
from whirlgauge.llm.components import connected_components, union_components
from whirlgauge.llm.corpus import deduplicate_by_id, select_texts
from whirlgauge.llm.hot_keys import salted_join
from whirlgauge.llm.shingles import (
    DIGEST_BYTES,
    SKETCH_SIZE,
    count_matching_tokens,
    digest,
    hash_shingles,
    compute_minhash,
)
from whirlgauge.llm.words import GOLDEN_RATIO_64, mix64
from whirlgauge.llm.workspace import workspace
from whirlgauge.session import checkpoint

_FINGERPRINT_COLUMNS = ["shingle_sum", "sketch_hash"]
_PATH_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityJoinSettings(SimilaritySettings):
    """Settings for the similarity self-join.

    `recall` is the minimum probability of finding a pair at exactly `threshold`; it is higher for more similar pairs.
    The initial number of runs assumes `expected_depth` splits. Buckets of up to `block_sets` sets count as small.
    """

    recall: float = 0.999
    expected_depth: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @property
    def sampling_rate(self) -> float:
        """Probability that a token extends a path, set so that a pair at the threshold shares one path on average."""
        return min(1 / (self.threshold * SKETCH_SIZE), 0.5)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching digest tokens, set to use a tenth of the false negative budget."""
        pmf = _binomial_pmf(self.threshold + (1 - self.threshold) / 4)
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 10))

    def runs(self, depth: int) -> int:
        """Return the number of runs needed to stay within the remaining false negative budget after `depth` splits."""
        survival_probs = np.ones(SKETCH_SIZE)
        for _ in range(depth):
            survival_probs = 1 - (1 - self.sampling_rate * survival_probs) ** np.arange(
                1, SKETCH_SIZE + 1
            )
        pmf = _binomial_pmf(self.threshold)[1:]
        return next(
            n_runs
            for n_runs in count(1)
            if pmf @ (1 - survival_probs) ** n_runs <= 0.9 * (1 - self.recall)
        )


def cluster_similar_documents(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (minimum id in its connected component) and `n_links` (number of similar documents).

    Exact duplicates are linked to each other, and the threshold is inclusive. Null and empty texts are duplicates of
    each other. Rows with a null or duplicate id are handled by `deduplicate_by_id`, and empty input produces empty
    output.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with workspace(docs.sparkSession, "chosen-path") as store:
        sketches = store(_compute_sketches(docs, settings.shingle_words))
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "sketch", "digest")
        ]
        dedup_aggs = [F.min("doc_id").alias("node"), F.count("*").alias("copies")]
        sets = store(
            sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(*dedup_aggs, *sketch_aggs)
        )

        clusters = connected_components(_find_candidate_edges(sets, settings))
        members = clusters.union(
            clusters.select("root", "root").distinct()
        ).withColumnRenamed("root", "cluster")
        members = members.join(sets.select("node", "copies", "n_shingles"), "node")
        verified = checkpoint(verify_clusters(members, docs, settings))
        components = connected_components(
            verified.filter("root < node").select("node", "root")
        )
        link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))

        set_results = (
            sets.join(components, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                *_FINGERPRINT_COLUMNS,
                F.coalesce("root", "node").alias("class_id"),
                F.expr("copies - 1 + coalesce(n_links, 0)").alias("n_links"),
            )
        )
        doc_results = salted_join(
            sketches,
            set_results,
            sets.selectExpr(*_FINGERPRINT_COLUMNS, "copies AS size"),
            "doc_id",
        )
        return checkpoint(doc_results.select("doc_id", "class_id", "n_links"))


def _binomial_pmf(p: float) -> np.ndarray:
    n = SKETCH_SIZE
    return np.array(
        [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches):
        for chunk in iter_text_chunks(batches):
            shingles, bounds = hash_shingles(chunk["text"], shingle_words)
            tokens = compute_minhash(shingles, bounds)
            rows = np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shingle_sum": np.add.reduceat(shingles, bounds[:-1]).view(
                        np.int64
                    ),
                    "n_shingles": np.diff(bounds),
                    "sketch": binary_array(tokens, rows * SKETCH_SIZE),
                    "digest": binary_array(digest(tokens), rows * DIGEST_BYTES),
                }
            )

    sketches = docs.mapInArrow(
        sketch_batches,
        "doc_id long, shingle_sum long, n_shingles long, sketch binary, digest binary",
    )
    return sketches.withColumn("sketch_hash", F.xxhash64("sketch"))


def _find_candidate_edges(
    sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return edges from `node` to a smaller `root` that connect potentially similar sets."""
    leaf_buckets = []
    n_runs = 0
    depth = settings.expected_depth
    while n_runs < (required_runs := settings.runs(depth)):
        levels = list(
            _split_buckets(
                sets.select("node", "sketch"), range(n_runs, required_runs), settings
            )
        )
        leaf_buckets = leaf_buckets + levels
        n_runs = required_runs
        depth = max(depth, len(levels))
    buckets = reduce(DataFrame.union, leaf_buckets)
    small_buckets = (
        buckets.filter("root IS NULL")
        .select("bucket", "node")
        .join(sets.select("node", "digest"), "node")
    )
    return _compare_digests(small_buckets, settings).union(
        buckets.filter("root < node").select("node", "root")
    )


def _split_buckets(
    sets: DataFrame, runs: range, settings: SimilarityJoinSettings
) -> Iterator[DataFrame]:
    """Yield each level's leaf buckets as `bucket` and `node` rows. In large buckets, `root` is the minimum node.

    A large bucket stops splitting when it retains at least half of its parent and its sets are highly similar. The size
    check alone is not enough: unrelated documents pass it whenever two tokens from a line they all share are sampled
    consecutively.
    """
    root_paths = F.transform(
        F.lit(list(runs)), lambda run: F.struct(F.xxhash64(run), F.lit(2**62))
    )
    pending = sets.withColumn("parents", root_paths)
    is_large = F.count("*") > settings.block_sets
    is_dense = F.lit(False)
    while True:
        paths = checkpoint(_extend_paths(pending, settings.sampling_rate))
        buckets = paths.groupBy("bucket").agg(
            F.count("*").alias("size"),
            (is_large & ~is_dense).alias("splits"),
            F.when(is_large & is_dense, F.min("node")).alias("root"),
        )
        buckets = checkpoint(buckets.filter("size > 1"))
        sizes = buckets.select("bucket", "size")
        members = checkpoint(
            salted_join(paths.select("bucket", "node"), buckets, sizes, "node")
        )
        yield members.filter("NOT splits").select("bucket", "node", "root")
        if buckets.filter("splits").count() == 0:
            return
        parents = F.collect_list(F.struct("bucket", "size")).alias("parents")
        pending = (
            members.filter("splits").groupBy("node").agg(parents).join(sets, "node")
        )
        is_dense = (2 * F.count("*") >= F.max("parent_size")) & (
            _estimate_bucket_similarity() >= settings.threshold / 2
        )


def _estimate_bucket_similarity() -> Column:
    """Estimate a bucket's mean similarity from the `bits` of four sampled sets."""
    samples = [
        F.min_by("bits", F.xxhash64("bucket", "node", F.lit(seed))) for seed in range(4)
    ]
    hamming_distances = [
        F.bit_count(left.bitwiseXOR(right)) for left, right in combinations(samples, 2)
    ]
    return 1 - sum(hamming_distances) / (32 * len(hamming_distances))


def _extend_paths(sets: DataFrame, sampling_rate: float) -> DataFrame:
    """Assign each set to one child bucket per sampled token for each of its `parents`, sampling by path and token hash.

    `bits` packs one bit from each of 64 of the set's tokens.
    """
    hash_cutoff = np.uint64(sampling_rate * 2**64)
    positions = np.arange(SKETCH_SIZE, dtype=np.uint64) << 32

    def extend_batches(batches):
        for batch in batches:
            tokens = mix64(
                flatten_bytes(batch["sketch"])[0]
                .view(np.uint32)
                .reshape(-1, SKETCH_SIZE)
                | positions
            )
            rows = pc.list_parent_indices(batch["parents"]).to_numpy()
            paths, sizes = (
                field.to_numpy() for field in batch["parents"].flatten().flatten()
            )
            path_idx, buckets = [], []
            for start in range(0, len(rows), _PATH_BATCH_SIZE):
                chunk = slice(start, start + _PATH_BATCH_SIZE)
                path_hashes = (
                    (tokens[rows[chunk]] ^ paths[chunk, None].view(np.uint64))
                    * GOLDEN_RATIO_64
                ).ravel()
                sampled = np.flatnonzero(path_hashes < hash_cutoff)
                path_idx.append(start + sampled // SKETCH_SIZE)
                buckets.append(path_hashes[sampled])
            path_idx = np.concatenate(path_idx)
            buckets = mix64(np.concatenate(buckets)).view(np.int64)
            bits = np.packbits(tokens[:, :64] % 2 > 0).view(np.int64)[rows[path_idx]]
            nodes = batch["node"].take(rows[path_idx])
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "node": nodes,
                    "bits": bits,
                    "parent_size": sizes[path_idx],
                }
            )

    return sets.mapInArrow(
        extend_batches, "bucket long, node long, bits long, parent_size long"
    )


def _compare_digests(buckets: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return edges from `node` to `root` that connect all sets with a shared bucket and similar digests."""
    min_agreement = settings.min_agreement

    def compare_batches(batches):
        for batch, bounds in rebatch_by_group(batches, ["bucket"]):
            digests = flatten_bytes(batch["digest"])[0].reshape(-1, DIGEST_BYTES)
            nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
            labels = np.arange(len(nodes))
            rows = np.arange(batch.num_rows)
            rows_after = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
            for offset in range(1, rows_after.max() + 1):
                rows = rows[rows_after[rows] >= offset]
                matched = rows[
                    count_matching_tokens(
                        digests.take(rows, 0), digests.take(rows + offset, 0)
                    )
                    >= min_agreement
                ]
                union_components(labels, node_idx[matched], node_idx[matched + offset])
            is_child = nodes[labels] < nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "root": nodes[labels[is_child]]}
            )

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_batches, "node long, root long")
    )
