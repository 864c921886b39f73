"""Queries that run each operator with its default settings on a folder of text tables (see `corpus.SCHEMAS`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.llm.chosen_path import cluster_similar_documents
from whirlgauge.llm.corpus import read
from whirlgauge.llm.decontamination import find_contamination
from whirlgauge.llm.fuzzy_passages import find_passages
from whirlgauge.llm.line_frequency import apply_quality_rules
from whirlgauge.llm.main_text import extract_main_text, train_extractor
from whirlgauge.llm.packing import tokenise_into_pieces, pack_pieces
from whirlgauge.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
)
from whirlgauge.llm.suffix_dedup import remove_repeats
from whirlgauge.llm.tokens import load_vocabulary
from whirlgauge.llm.toxicity import (
    SeverityModel,
    fit_severity,
    collect_examples,
    binary_labels_to_grades,
    score_severity,
)
from whirlgauge.llm.training_order import write_training_order
from whirlgauge.session import checkpoint, scratch_folder

QUALITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, training the extractor on the pages that mark their main region."""
    pages = read(spark, folder, "pages")
    return extract_main_text(pages, train_extractor(pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 words or more that are exact or near duplicates of text in an earlier document."""
    return find_passages(read(spark, folder, "documents")).withColumn(
        "n_words", F.expr("end - start")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_similar_documents(read(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return each piece's placement."""
    return build_packing_manifest(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, using those labelled good as positives. A fifth of the labels is held out and unused."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = checkpoint(extract_quality_features(read(spark, folder, "documents")))
    positives = read(spark, folder, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    score = fit_quality_model(
        features, checkpoint(features.join(positives, "doc_id", "semi"))
    ).score(F.col("features"))
    scored = features.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected severity of every document, from 0 to 3, and whether it is toxic."""
    return score_severity(
        read(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to the shared folder as shuffled token sequences and return the shard index."""
    output_folder = scratch_folder(spark, "training-order")
    return write_training_order(
        read(spark, folder, "documents"), output_folder, load_vocabulary(spark)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words and repeats, and mark it kept if enough remains without its source's boilerplate."""
    return apply_quality_rules(read(spark, folder, "documents")).drop("text")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes in each document that are covered by duplicate 200-byte substrings, and hash the remainder."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a severity model on the folder's documents and their binary toxicity labels."""
    examples = collect_examples(
        read(spark, folder, "documents"), read(spark, folder, "labels"), F.col("toxic")
    )
    return fit_severity(binary_labels_to_grades(examples))


def build_packing_manifest(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed pieces of `docs` with a checksum of their token ids, plus the `ids` column if `with_ids`."""
    pieces = tokenise_into_pieces(docs, load_vocabulary(docs.sparkSession))
    pieces = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return pack_pieces(pieces if with_ids else pieces.drop("ids"))
