"""Merge overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregations = Mapping[str, Callable[[str], Column]]


def merge_intervals_by_key(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge each key's intervals [`start`, `end`] that overlap or are at most `max_gap` apart.

    `aggregations` maps each additional column to keep to its aggregate function. Each key is sorted in a single task,
    so use this only for keys with a bounded row count; otherwise see `merge_intervals`.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals_df.withColumn("_opens", F.col("start") - prev_max_end > max_gap)
        .withColumn("_stretch", F.count_if("_opens").over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in {
                    "start": F.min,
                    "end": F.max,
                    **aggregations,
                }.items()
            )
        )
        .drop("_stretch")
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Aggregations,
    span: int,
) -> DataFrame:
    """Merge intervals like `merge_intervals_by_key`, for keys of any size. A key's intervals must not overlap.

    Intervals are first merged within buckets of `span` units, assigned by `start`. Only the first and last interval
    of a bucket can merge across buckets, so only those are grouped together per key in the second pass.
    """
    bucket_keys = [*keys, "_span"]
    bucketed_df = intervals_df.withColumn(
        "_span", F.expr(f"start - pmod(start, {span})")
    )
    partially_merged_df = merge_intervals_by_key(
        bucketed_df, bucket_keys, max_gap, aggregations
    )
    window = Window.partitionBy(*bucket_keys).orderBy("start")
    is_interior = (
        F.lag("start").over(window).isNotNull()
        & F.lead("start").over(window).isNotNull()
    )
    regrouped_df = partially_merged_df.withColumn(
        "_span", F.when(is_interior, F.col("_span"))
    )
    return merge_intervals_by_key(
        regrouped_df, bucket_keys, max_gap, aggregations
    ).drop("_span")
