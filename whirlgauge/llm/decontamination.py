"""Benchmark contamination detection for training documents, using a positional inverted index in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.corpus import clean_text_column
from whirlgauge.llm.inverted_index import InvertedIndex, extract_terms
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import checkpoint
from whirlgauge.sources.files import own_folder

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run `find_contamination_in_index` on a temporary index built from `docs`."""
    with own_folder(docs.sparkSession, "index") as temp_dir:
        return checkpoint(
            find_contamination_in_index(
                InvertedIndex.build(docs, f"{temp_dir}/postings"),
                benchmark,
                ngram_size,
                slop,
            )
        )


def find_contamination_in_index(
    index: InvertedIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report the benchmark n-gram matches in each indexed document.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by an exact n-gram match), `item_ids` (the items with an exact
    match, as sorted strings), `contaminated` (whether `n_hit` is positive) and `n_near` (inexact matches, with words
    shifted by up to `slop` positions).

    Null or empty text has no words, and items with no words or a null id produce no n-grams. Duplicate item ids are
    listed once. With an empty benchmark every document is clean, and an empty index produces no rows.
    """
    ngrams = checkpoint(build_benchmark_ngrams(benchmark, ngram_size))
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    items = broadcast_if_small(
        ngrams.select("phrase_id", "item_id", F.size("terms").alias("width")).distinct()
    )
    is_exact = F.col("exact")
    hit_positions = F.collect_set(
        F.when(is_exact, F.sequence("start", F.expr("start + width - 1")))
    )
    match_stats = (
        matches.join(items, "phrase_id")
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(hit_positions))).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.size(
                F.collect_set(F.when(~is_exact, F.struct("phrase_id", "start")))
            ).alias("n_near"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.lengths()
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's word n-grams as search phrases. An item shorter than `ngram_size` becomes a single phrase."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_terms(clean_text_column()).alias("words"),
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (ngram_size - 1), F.lit(1))
    )
    return (
        items.filter("item_id IS NOT NULL AND size(words) > 0")
        .withColumn("first", F.explode(start_positions))
        .select("item_id", F.slice("words", F.col("first"), ngram_size).alias("terms"))
        .withColumn("phrase_id", F.xxhash64("terms"))
    )
