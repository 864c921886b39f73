"""Remove byte ranges from documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.corpus import split_by_id
from whirlgauge.llm.text_statistics import let


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` (`doc_id`, `start`, `end`) from the UTF-8 bytes of each document's `text`.

    Adds `kept` (the remaining bytes) and `removed` (the merged spans). Input spans may overlap or be duplicated.
    `spans` is read twice, and only documents with at least one span are shuffled.
    """
    matched_docs, unmatched_docs = split_by_id(docs, spans.select("doc_id").distinct())
    endpoints = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends both sorted, a merged span ends wherever the next start is greater than the current end.
    starts, ends = F.col("starts"), F.col("ends")
    merged_spans = endpoints.select(
        "doc_id",
        F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        ).alias("start"),
        F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        ).alias("end"),
    ).select("doc_id", F.arrays_zip("start", "end").alias("removed"))

    def concat_remaining_bytes(data: Column) -> Column:
        gap_starts = F.array_prepend("removed.end", 0)
        gap_ends = F.array_append("removed.start", F.length(data))
        parts = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    text_bytes = F.col("text").cast("binary")
    return (
        matched_docs.join(merged_spans.hint("merge"), "doc_id")
        .withColumn("kept", let(text_bytes, concat_remaining_bytes))
        .unionByName(
            unmatched_docs.withColumns({"removed": F.array(), "kept": text_bytes})
        )
    )
