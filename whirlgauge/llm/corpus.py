"""Text table schemas and the row conventions shared by all operators.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Operators read only the columns they
reference, so other columns may have any name. Operators that compare documents identify them by `doc_id`; see
`deduplicate_by_id`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import BATCH_BY_BYTES, set_arrow_batch_limits
from whirlgauge.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

# A hash table holding only this many ids takes a few tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def clean_text_column(name: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`. Also applies the `BATCH_BY_BYTES` limits the session has not already set."""
    set_arrow_batch_limits(docs.sparkSession, BATCH_BY_BYTES)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text_column()
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the lexicographically greatest text for each id.

    Only the ids are shuffled to detect duplicates, and then only the rows with duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_docs, unique_docs = split_by_id(docs, duplicate_ids)
    packed = duplicate_docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = packed.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose `doc_id` is in `ids`, and the rest. No text is shuffled if `ids` can be broadcast."""
    ids = broadcast_if_small(
        ids.select(F.col("doc_id").alias("doc_id")), MAX_BROADCAST_IDS
    )
    join_condition = docs["doc_id"] == ids["doc_id"]
    return docs.join(ids, join_condition, "semi"), docs.join(
        ids, join_condition, "anti"
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key`. The sample does not depend on partitioning."""
    unit_hash = F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52
    # Pre-filter so that each task does not return `max_rows` rows of its own.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash).limit(max_rows)
