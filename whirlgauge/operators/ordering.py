"""Row numbers and running totals per key, without sorting an entire key in one task.

A plain window would shuffle all rows of a long recording to one task. Instead, each key's rows are split into ordered
buckets. Each bucket is summed independently, and only the bucket totals are combined across the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whirlgauge.session import checkpoint


def with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Add `preceding`, the sum of `weight` over the key's earlier rows, and `total`, the sum over all its rows.

    `order_cols` must be unique within a key. `bucket` must be non-decreasing in that order, with a bounded number of
    rows per value. If it is omitted, Spark range-partitions by sampling, which suits any distribution; `df` is then
    read twice, so it should be cheap to compute or checkpointed.
    """
    df = df.withColumn("_weight", weight)
    if bucket is None:
        df = checkpoint(
            df.repartitionByRange(*keys, *order_cols).withColumn(
                "_span", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_span", bucket)

    key_window = Window.partitionBy(*keys)
    buckets_df = df.groupBy(*keys, "_span").agg(F.sum("_weight").alias("_weight"))
    buckets_df = buckets_df.withColumns(
        {
            "_base": _preceding_sum(key_window.orderBy("_span")),
            "total": F.sum("_weight").over(key_window),
        }
    )
    return (
        df.withColumn(
            "preceding",
            _preceding_sum(Window.partitionBy(*keys, "_span").orderBy(*order_cols)),
        )
        .join(buckets_df.drop("_weight").hint("shuffle_hash"), [*keys, "_span"])
        .withColumn("preceding", F.expr("_base + preceding"))
        .drop("_weight", "_span", "_base")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number per key ordered by `order_cols`, and `total`, the key's row count."""
    return with_preceding_total(df, keys, order_cols, F.lit(1)).withColumnRenamed(
        "preceding", "position"
    )


def _preceding_sum(window) -> Column:
    return F.coalesce(
        F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
