"""A positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

Postings are stored as a Parquet table with one row per word occurrence. They stay in document order, and every shuffle
join on them includes the document in its join key, so the posting list of a frequent term never lands in a single task.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whirlgauge.llm.corpus import MAX_BROADCAST_IDS, deduplicate_by_id, select_texts
from whirlgauge.llm.workspace import write_table
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import checkpoint

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_terms(text: Column) -> Column:
    """Tokenise a text into terms, lowercasing only the ASCII letters A to Z."""
    lowered = text
    for letter in string.ascii_uppercase:
        lowered = F.replace(lowered, F.lit(letter), F.lit(letter.lower()))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.regexp_extract_all(
        F.when(is_ascii, F.lower(text)).otherwise(lowered), F.lit(TERM_PATTERN), 0
    )


@dataclass(frozen=True)
class InvertedIndex:
    """An index of `postings` with columns `doc_id`, `position` (zero-based) and `term`.

    A document with no words has a single row with a null `position` and `term`.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "InvertedIndex":
        """Index every word of `docs` into a new folder. Null and duplicate ids are handled by `deduplicate_by_id`."""
        terms = F.posexplode_outer(extract_terms(F.col("text"))).alias(
            "position", "term"
        )
        return cls(
            write_table(
                deduplicate_by_id(select_texts(docs)).select("doc_id", terms), folder
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "InvertedIndex":
        return cls(
            spark.read.schema("doc_id long, position int, term string").parquet(folder)
        )

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of each document."""
        return self.postings.groupBy("doc_id").agg(F.count("position").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, which has a unique `phrase_id` and an array of `terms`.

        A match is an occurrence of the phrase's rarest term with every other term within `slop` words of its expected
        position. Returns `phrase_id`, `doc_id`, `start` (the start position implied by the rarest term) and `exact`
        (every term is at its expected position). A phrase with no terms matches nothing.

        The rarest term generates candidates and the second rarest prunes nearly all of them. The other posting lists,
        including those of the most frequent terms, are shuffled only for the remaining documents.
        """
        terms = checkpoint(self._by_rarity(phrases))
        rarest = terms.filter("rank = 1")
        second_rarest = terms.filter("rank = 2")
        other_terms = terms.filter("rank > 2")
        candidates = self.postings.join(broadcast_if_small(rarest), "term").select(
            "phrase_id",
            "doc_id",
            F.expr("position - offset").alias("start"),
            F.lit(True).alias("exact"),
        )
        pruned = checkpoint(
            _intersect_postings(candidates, self.postings, second_rarest, slop)
        )
        remaining_ids = broadcast_if_small(
            pruned.select("doc_id").distinct(), MAX_BROADCAST_IDS
        )
        return _intersect_postings(
            pruned,
            self.postings.join(remaining_ids, "doc_id", "semi"),
            other_terms,
            slop,
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its `offset` in the phrase and its `rank` by ascending corpus frequency.

        Phrases with a term that is missing from the corpus are dropped, since they cannot match.
        """
        terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        term_counts = _filter_postings(self.postings, terms).groupBy("term").count()
        phrase_window = Window.partitionBy("phrase_id")
        return (
            terms.join(broadcast_if_small(term_counts), "term", "left")
            .withColumn(
                "rank", F.row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .withColumn(
                "possible", F.every(F.col("count").isNotNull()).over(phrase_window)
            )
            .filter("possible")
            .select("phrase_id", "term", "offset", "rank")
        )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "semi"
    )


def _intersect_postings(
    matches: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the matches where each of the phrase's `terms` has a posting within `slop` of `start + offset`."""
    required = broadcast_if_small(
        terms.withColumn("n_wanted", F.count("*").over(Window.partitionBy("phrase_id")))
    )
    probes = (
        matches.join(required, "phrase_id", "left")
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn("position", F.expr("start + offset + shift"))
    )
    term_postings = _filter_postings(postings, terms).withColumn("found", F.lit(True))
    return (
        probes.join(term_postings.hint("merge"), ["doc_id", "position", "term"], "left")
        .filter("found OR n_wanted IS NULL")
        .groupBy(
            "phrase_id",
            "doc_id",
            "start",
            "exact",
            F.coalesce("n_wanted", F.lit(0)).alias("n_wanted"),
        )
        .agg(
            F.expr("size(collect_set(offset)) AS n_near"),
            F.expr("count_if(found AND shift = 0) AS n_exact"),
        )
        .filter("n_near = n_wanted")
        .select(
            "phrase_id",
            "doc_id",
            "start",
            F.expr("exact AND n_exact = n_wanted").alias("exact"),
        )
    )
