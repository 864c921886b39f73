"""Quality rules in pure Spark SQL: remove per-host boilerplate lines and reject documents with too little text left."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.corpus import deduplicate_by_id, clean_text_column
from whirlgauge.llm.text_statistics import let, text_statistics, extract_words
from whirlgauge.llm.workspace import workspace
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import checkpoint


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than `line_docs` of its host's documents, regardless of the host's size.
    A document fails the base rules if it has fewer than `min_words` words, or more than `repeat_percent` of them in
    repeated n-grams. It is depleted if lines were removed and fewer than `min_words_left` words, or less than
    `min_share_left` of its words, remain.
    """

    line_docs: int = 5
    min_words: int = 10
    repeat_percent: int = 20
    min_words_left: int = 5
    min_share_left: float = 0.2


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each document and remove its host's boilerplate lines.

    Returns `doc_id`, the counts from `text_statistics`, `base_failed`, `kept` (neither failed nor depleted),
    `n_lines_removed`, `n_words_left`, `depleted` and the remaining `text`. No text is shuffled unless that last column
    is used.

    Lines are compared after lowercasing, collapsing whitespace and replacing every digit with 0. Documents with
    identical text count once, so exact duplicates are not mistaken for boilerplate. Rows with a null host are grouped
    as one host. A null or empty text has no words and fails. Null and duplicate ids are handled by
    `deduplicate_by_id`. Empty input returns no rows.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", clean_text_column(), F.xxhash64(host_col).alias("host"))
    )
    with workspace(docs.sparkSession, "lines") as materialise:
        lines = materialise(hash_lines(docs))
        removed_lines = checkpoint(
            lines.join(
                broadcast_if_small(find_frequent_lines(lines, thresholds)),
                ["host", "line"],
            )
            .groupBy("doc_id")
            .agg(
                F.collect_list("line_no").alias("removed"),
                F.sum("n_words").alias("n_words_removed"),
            )
        )

    n_words = F.col("n_words")
    n_left = F.col("n_words") - F.coalesce("n_words_removed", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.repeat_percent * n_words
    )
    depleted = (n_left < n_words) & (
        (n_left < thresholds.min_words_left)
        | (n_left < thresholds.min_share_left * n_words)
    )
    doc_stats = docs.select(
        "doc_id", "text", F.inline(F.array(text_statistics(F.col("text"))))
    )
    return doc_stats.join(removed_lines.hint("merge"), "doc_id", "left").select(
        *doc_stats.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_lines_removed"),
        n_left.alias("n_words_left"),
        depleted.alias("depleted"),
        F.nvl2("removed", _remove_lines(F.col("text"), F.col("removed")), "text").alias(
            "text"
        ),
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with hashes of the normalised `line` and of the document's `content`."""
    hashed_docs = docs.select(
        "doc_id", "host", "text", F.xxhash64("text").alias("content")
    )
    lines = hashed_docs.select(
        "doc_id",
        "host",
        "content",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "words", extract_words(F.lower("line"))
    )
    normalised = F.regexp_replace(F.array_join("words", " "), "[1-9]", "0")
    return lines.withColumns(
        {"line": F.xxhash64(normalised), "n_words": F.size("words")}
    ).drop("words")


def find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the (`host`, `line`) pairs whose document frequency exceeds the threshold.

    Spark runs a distinct count in two stages and partitions the first by value, so neither a large host nor a
    frequent line causes skew.
    """
    counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("n_docs")
    )
    return counts.filter(F.col("n_docs") > thresholds.line_docs).select("host", "line")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
