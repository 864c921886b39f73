"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous stage's output.

A stage takes a SparkSession, the documents and the directory of the other text tables. All stages but the last preserve
the input columns, regardless of their names. Null and empty texts pass the filters, but count as duplicates of each
other. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id` (see `deduplicate_by_id`). Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.llm.chosen_path import cluster_similar_documents
from whirlgauge.llm.corpus import deduplicate_by_id, read, split_by_id
from whirlgauge.llm.decontamination import find_contamination
from whirlgauge.llm.fuzzy_passages import find_passages, remove_passages
from whirlgauge.llm.queries import build_packing_manifest, train_toxicity_model
from whirlgauge.llm.toxicity import score_severity
from whirlgauge.llm.workspace import write_table
from whirlgauge.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of a severity grade above 0 exceeds 0.5."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, score_severity(docs, train_toxicity_model(spark, sf_dir)).filter("toxic")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _exclude_rejected(
        deduplicate_by_id(docs),
        cluster_similar_documents(docs).filter("doc_id != class_id"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents left empty as a result."""
    return remove_passages(docs, find_passages(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    contamination_df = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return _exclude_rejected(
        deduplicate_by_id(docs), contamination_df.filter("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk with its `ids` and its position in a 2048-token sequence.

    `packing.assemble_sequences` turns the result into one padded row per sequence.
    """
    return build_packing_manifest(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing each stage's output to the shared directory as Parquet."""
    output_dir = scratch_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return split_by_id(docs, rejected_df)[1]
