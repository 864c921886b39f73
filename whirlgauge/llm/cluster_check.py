"""Exact Jaccard verification within candidate clusters.

A small cluster is handled by a single task. A larger one is hash-partitioned into blocks, and each pair of blocks forms
a tile for one task. In a large cluster of near-duplicates, most comparisons are redundant: the sets close to its
consensus (the core) are all similar to each other by the triangle inequality. Only the remaining sets (the fringe) are
compared, with each other and with the core.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import columns, iter_text_chunks, rebatch_by_group
from whirlgauge.llm.components import union_components
from whirlgauge.llm.hot_keys import salted_join
from whirlgauge.llm.shingles import jaccard, hash_shingles
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import checkpoint

# Block count at which a cluster is split into core and fringe, and the approximate sample size for its consensus.
CROWD_BLOCKS, CONSENSUS_SETS = 4, 16

_TILE_KEYS = ["cluster", "low", "high"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking sets of `shingle_words`-word shingles with a Jaccard similarity of at least `threshold`.

    Each block is limited to roughly `block_sets` sets and `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_sets: int = 1024
    block_shingles: int = 500_000


def verify_clusters(
    members: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return rows of `node`, a `root` it is connected to, and a partial count `n_links` of linked documents in other sets.

    `members` holds each set's `cluster`, `node` (the id of a representative document), `copies` and `n_shingles`.
    """

    def with_text(df: DataFrame) -> DataFrame:
        return docs.withColumnRenamed("doc_id", "node").join(
            broadcast_if_small(df), "node"
        )

    def with_plan(df: DataFrame, plans: DataFrame) -> DataFrame:
        return salted_join(
            df, plans, plans.selectExpr("cluster", "n_sets AS size"), "node"
        )

    members = checkpoint(members.withColumn("in_core", F.lit(False)))
    plans = checkpoint(_plan_cluster_blocks(members, settings))
    large_clusters = plans.filter(F.col("fringe_blocks") >= CROWD_BLOCKS)
    if large_clusters.count():
        core_flags = _flag_core_nodes(
            checkpoint(with_text(with_plan(members, large_clusters))),
            large_clusters,
            settings,
        )
        members = checkpoint(
            members.drop("in_core")
            .join(core_flags, "node", "left")
            .fillna({"in_core": False})
        )
        plans = checkpoint(_plan_cluster_blocks(members, settings))

    members = checkpoint(with_plan(members, plans))
    core_links = members.filter("in_core").selectExpr(
        "node", "core_root AS root", "core_copies - copies AS n_links"
    )
    return _compare_tiles(
        _partition_into_tiles(with_text(members.filter("fringe_blocks > 0"))), settings
    ).union(core_links)


def _plan_cluster_blocks(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each cluster's fringe and core block counts, and its core's minimum node and document count."""

    def count_blocks(condition: Column) -> Column:
        n_sets = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.least(
            F.ceil(
                F.greatest(
                    n_sets / settings.block_sets, n_shingles / settings.block_shingles
                )
            ),
            n_sets,
        )

    return members.groupBy("cluster").agg(
        F.count("*").alias("n_sets"),
        count_blocks(~F.col("in_core")).alias("fringe_blocks"),
        count_blocks(F.col("in_core")).alias("core_blocks"),
        F.expr("min(node) FILTER (WHERE in_core) AS core_root"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
    )


def _flag_core_nodes(
    members: DataFrame, plans: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return an `in_core` flag for each `node`.

    Two sets are linked if their symmetric difference is at most `tolerance` times their combined size. This holds for
    any two sets that each differ from the same third set by less than `tolerance` times their own size.
    """
    tolerance = (1 - settings.threshold) / (1 + settings.threshold)

    def distinct_shingles(texts: pa.Array) -> list[np.ndarray]:
        shingles, bounds = hash_shingles(texts, settings.shingle_words)
        return [
            np.unique(doc_shingles) for doc_shingles in np.split(shingles, bounds[1:-1])
        ]

    def build_consensus(batches):
        for batch in batches:
            for cluster, texts in zip(batch["cluster"].to_pylist(), batch["texts"]):
                shingles, counts = np.unique(
                    np.concatenate(distinct_shingles(texts.values)), return_counts=True
                )
                majority_shingles = shingles[2 * counts > len(texts)]
                yield pa.record_batch(
                    {"cluster": [cluster], "consensus": [majority_shingles.tobytes()]}
                )

    def flag_batches(batches):
        for chunk in iter_text_chunks(batches):
            in_core = [
                len(
                    np.setxor1d(
                        shingles, np.frombuffer(consensus.as_buffer(), np.uint64), True
                    )
                )
                < tolerance * len(shingles)
                for shingles, consensus in zip(
                    distinct_shingles(chunk["text"]), chunk["consensus"]
                )
            ]
            yield pa.record_batch({"node": chunk["node"], "in_core": in_core})

    sampled = members.filter(
        f"node = cluster OR pmod(xxhash64(node), n_sets) < {CONSENSUS_SETS}"
    )
    texts = sampled.groupBy("cluster").agg(F.collect_list("text").alias("texts"))
    consensus = texts.mapInArrow(build_consensus, "cluster long, consensus binary")
    block_counts = plans.selectExpr("cluster", "fringe_blocks AS size")
    with_consensus = salted_join(
        members, consensus, block_counts, "node", size_per_salt=1
    )
    return with_consensus.select("node", "text", "consensus").mapInArrow(
        flag_batches, "node long, in_core boolean"
    )


def _partition_into_tiles(members: DataFrame) -> DataFrame:
    """Partition the rows into one tile per block pair (`low` <= `high`), where `low` is always a fringe block."""
    block_expr = "if(in_core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks))"
    other_expr = "explode(sequence(0, fringe_blocks + if(in_core, 0, core_blocks) - 1))"
    tiles = members.selectExpr(
        "cluster",
        "node",
        "copies",
        "text",
        f"{block_expr} AS block",
        f"{other_expr} AS other",
    )
    tiles = tiles.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")


def _compare_tiles(tiles: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def compare_tile(tile: pa.RecordBatch) -> np.ndarray:
        nodes, copies, block, low, high = columns(
            tile, "node", "copies", "block", "low", "high"
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        linked = (
            jaccard(*hash_shingles(tile["text"], settings.shingle_words), left, right)
            >= settings.threshold
        )
        linked &= left[:, None] != right
        labels = np.arange(len(nodes))
        n_links = np.zeros_like(copies)
        n_links[left], n_links[right] = linked @ copies[right], copies[left] @ linked
        left_idx, right_idx = np.nonzero(linked)
        union_components(labels, left[left_idx], right[right_idx])
        return np.array([nodes, nodes[labels], n_links])[:, n_links > 0]

    def compare_batches(batches):
        for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
            results = np.hstack(
                [
                    compare_tile(batch[start:stop])
                    for start, stop in zip(bounds, bounds[1:])
                ]
            )
            yield pa.record_batch(
                list(np.ascontiguousarray(results)), ["node", "root", "n_links"]
            )

    return tiles.mapInArrow(compare_batches, "node long, root long, n_links long")
