"""Salted joins for skewed keys, such as a large duplicate cluster or a common passage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 4096
MAX_SALTS = 8192

# Only the most frequent keys are collected and broadcast. Any other key holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def count_rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("size"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    salt_by: str,
    how: str = "inner",
    size_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join `df` to `lookup_df`, which has one row per key but is too large to broadcast.

    `key_counts` contains the join keys and each key's `size` in `df`; it affects the query plan but never the result.
    Rows with a hot key are salted with a hash of the `salt_by` column, and the lookup row is replicated once per salt.
    Salts are deterministic, so task retries assign the same ones.
    """
    keys = key_counts.drop("size").columns
    n_salts = (
        F.least(F.ceil(F.col("size") / size_per_salt), F.lit(MAX_SALTS))
        .cast("int")
        .alias("_salts")
    )
    top_keys = (
        key_counts.filter(F.col("size") > size_per_salt)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = top_keys.select(*keys, n_salts).toArrow()
    if not hot_keys.num_rows:
        return df.join(lookup_df.hint("merge"), keys, how)

    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), salt_count).cast("int")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
