"""Split labelled frames into train, test and evaluation sets, and the evaluation set into equal-sized subsets.

Weights are fitted on `train`, the best epoch is selected on `test`, and accuracy is reported on `eval`.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.functions.names import DEVELOPMENT, EVALUATION
from whirlgauge.operators.ordering import with_position
from whirlgauge.session import checkpoint
from whirlgauge.spec import FRAME_KEY

TRAIN, TEST, EVAL = "train", "test", "eval"
SPLITS = (TRAIN, TEST, EVAL)

SEED = 42
TEST_FRACTION = Fraction(1, 10)
N_SUBSETS = 5

STACK_ORDER = ("level", *FRAME_KEY)

# Key hashes are bucketed by their leading bits, giving at most 2 ** _BUCKET_BITS histogram buckets.
_BUCKET_BITS = 14


@dataclass(frozen=True)
class Split:
    """Split assignment and sizes. `split_name` applies to any DataFrame with `recording`, `frame_id` and `purpose`."""

    split_name: Column
    n_train: int
    n_test: int


def train_test_split(
    frames: DataFrame, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> Split:
    """Sample exactly `ceil(n * test_fraction)` of the n development frames as the test set, without stratifying.

    The frames with the lowest key hashes are selected, so the split is independent of row order and partitioning. Only
    the cutoff has to be found: a histogram of the hashes locates its bucket, and only that bucket is sorted. No frame
    data is shuffled. `frames` is scanned twice, so it should be materialised.
    """
    key_hash = F.xxhash64(F.lit(seed), *FRAME_KEY)
    sort_key = F.struct(key_hash.alias("draw"), *FRAME_KEY)
    bucket = F.shiftright(key_hash, 64 - _BUCKET_BITS)
    development = frames.filter(F.col("purpose") == DEVELOPMENT)

    histogram = sorted(development.groupBy(bucket).count().collect())
    n_frames = sum(size for _, size in histogram)
    n_test = ceil(n_frames * Fraction(test_fraction).limit_denominator())

    is_test, n_remaining = F.lit(False), n_test
    for bucket_no, size in histogram:
        if 0 < n_remaining <= size:
            sorted_keys = (
                development.filter(bucket == bucket_no)
                .select(sort_key.alias("ticket"))
                .orderBy("ticket")
            )
            cutoff = sorted_keys.offset(n_remaining - 1).first().ticket
            is_test = sort_key <= F.struct(
                *(F.lit(value).alias(name) for name, value in cutoff.asDict().items())
            )
        n_remaining -= size
    split_name = (
        F.when(F.col("purpose") == EVALUATION, EVAL)
        .when(is_test, TEST)
        .otherwise(TRAIN)
    )
    return Split(split_name, n_frames - n_test, n_test)


def summarise_splits(frames: DataFrame, n_channels: int) -> DataFrame:
    """Return the frame count, signal width and unbalanced frame count of each split, including empty splits."""
    split_names = frames.sparkSession.range(1).select(
        F.explode(F.lit(list(SPLITS))).alias("split_name")
    )
    agg_exprs = [
        "count(label) AS n_frames",
        f"CAST(max(n_samples) * {n_channels} AS INT) AS signal_width",
        "count_if(label = 1) AS n_unbalanced",
    ]
    padded = frames.select("split_name", "label", "n_samples").unionByName(
        split_names, allowMissingColumns=True
    )
    return padded.groupBy("split_name").agg(*map(F.expr, agg_exprs))


def with_stack_no(frames: DataFrame) -> DataFrame:
    """Add `stack_no`, the frame's index within its `purpose`, ordered by level, recording and frame.

    Only the keys are ranked; the wide columns are joined back afterwards.
    """
    frames = checkpoint(frames)
    positions = with_position(
        frames.select("purpose", *STACK_ORDER), ["purpose"], STACK_ORDER
    )
    return frames.join(
        positions.selectExpr(*FRAME_KEY, "position AS stack_no"),
        list(FRAME_KEY),
        "left",
    )


def with_subset_no(
    frames: DataFrame, group_col: str, n_subsets: int = N_SUBSETS
) -> DataFrame:
    """Split each `group_col` group, sorted by `STACK_ORDER`, into equal-sized contiguous subsets numbered from 1.

    The remainder is dropped, whereas `ntile` would distribute it. A subset may span recordings and levels.
    """
    ranked = with_position(checkpoint(frames), [group_col], STACK_ORDER)
    size = f"(total DIV {n_subsets})"
    trimmed = ranked.filter(f"position < {size} * {n_subsets}")
    return trimmed.withColumn(
        "subset_no", F.expr(f"int(position DIV greatest({size}, 1) + 1)")
    ).drop("position", "total")
