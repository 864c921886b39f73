"""Quantiles of every position of a vector column, exact or sketched, for any number of rows."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from whirlgauge.functions.signals import from_lists, to_lists
from whirlgauge.operators.blocks import rebatch

# The most values of one bin that are ever sorted together.
MAX_SORTED_VALUES = 100_000

_TRANSPOSE_BATCH_ROWS = 2048


def sketched_quantiles(
    vectors: DataFrame, column: str, levels: Sequence[float], accuracy: int
) -> DataFrame:
    """Per `bin_no`: `n_rows`, and `quantiles` whose ranks are off by at most `n_rows / accuracy`."""
    values = vectors.select(F.posexplode(column).alias("bin_no", "value"))
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), list(levels), accuracy
    )
    return values.groupBy("bin_no").agg(
        F.count("*").alias("n_rows"), quantiles.alias("quantiles")
    )


def exact_quantiles(
    vectors: DataFrame,
    column: str,
    levels: Sequence[float],
    n_rows: int,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Per `bin_no`: `n_rows`, and `quantiles` interpolated linearly between the sorted values.

    A quantile depends only on the values near it and on how many lie below those. So each level gets a bracket that
    is sure to hold it. Tasks count the values up to the bracket and send on those inside, of which there are at most
    about `max_sorted`. Values equal to a bracket's ends are never sent, so ties cost nothing. If there are few rows,
    one unbounded bracket serves all levels; otherwise `vectors` is read twice.
    """
    if n_rows <= max_sorted:
        lows, highs, served = (
            np.array([[-np.inf]]),
            np.array([[np.inf]]),
            [list(levels)],
        )
    else:
        (lows, highs), served = _estimate_brackets(
            vectors, column, levels, n_rows, max_sorted
        ), [[level] for level in levels]

    def transpose(batches):
        for batch in rebatch(batches, _TRANSPOSE_BATCH_ROWS):
            bins = np.ascontiguousarray(
                from_lists(batch[0], len(batch[0][0])).T, np.float64
            )
            for bracket_no, (low, high) in enumerate(zip(lows, highs, strict=True)):
                yield _summarise_bracket(bins, bracket_no, low, high)

    # An array that is declared free of nulls is sorted as plain numbers, several times faster.
    schema = StructType.fromDDL(
        "bin_no int, bracket_no int, low double, high double, n_up_to_low bigint"
    )
    schema.add("inside", ArrayType(DoubleType(), containsNull=False))
    totals = [
        "max(low) AS low",
        "max(high) AS high",
        "sum(n_up_to_low) AS n_up_to_low",
        "sort_array(flatten(collect_list(inside))) AS inside",
    ]
    brackets = (
        vectors.select(column).mapInArrow(transpose, schema).repartition("bin_no")
    )
    brackets = brackets.groupBy("bin_no", "bracket_no").agg(*map(F.expr, totals))

    cases = " ".join(
        f"WHEN {bracket_no} THEN array({', '.join(_interpolation_expr(level, n_rows) for level in its_levels)})"
        for bracket_no, its_levels in enumerate(served)
    )
    found = F.expr(
        f"flatten(sort_array(collect_list(struct(bracket_no, CASE bracket_no {cases} END AS found))).found)"
    )
    return brackets.groupBy("bin_no").agg(
        F.lit(n_rows).cast("bigint").alias("n_rows"), found.alias("quantiles")
    )


def _estimate_brackets(
    vectors: DataFrame,
    column: str,
    levels: Sequence[float],
    n_rows: int,
    max_sorted: int,
) -> np.ndarray:
    """Lower and upper bounds by level and bin, from a sketch. Their margin is twice its error, and two ranks more.

    Half of that error is spent on thinning the values, and the other half on sketching what is left.
    """
    accuracy = ceil(6 * n_rows / max_sorted)
    margin = 2 / accuracy + 2 / n_rows
    ends = np.array(
        [[level - margin for level in levels], [level + margin for level in levels]]
    )
    thinned = _downsample(
        vectors.select(F.col(column).alias("vector")), n_rows, n_rows // (2 * accuracy)
    )
    sketch = sketched_quantiles(
        thinned, "vector", ends.clip(0, 1).ravel().tolist(), 2 * accuracy
    )
    bounds = np.array([row.quantiles for row in sorted(sketch.collect())]).T.reshape(
        2, len(levels), -1
    )
    bounds[ends <= 0], bounds[ends >= 1] = -np.inf, np.inf
    return np.where(np.isnan(bounds), np.inf, bounds)


def _downsample(vectors: DataFrame, n_rows: int, max_error: int) -> DataFrame:
    """Fewer vectors whose quantiles, bin by bin, are off by at most `max_error` of the `n_rows` ranks.

    Each block of rows is sorted and keeps every so many values, which moves a rank by less than that step.
    """
    n_tasks = ceil(n_rows / _TRANSPOSE_BATCH_ROWS)
    # There are at most as many full blocks as tasks, and each task may end with a shorter one.
    step = max_error // (2 * n_tasks + 1)
    if step < 2:
        return vectors

    def thin(batches):
        for batch in rebatch(batches, _TRANSPOSE_BATCH_ROWS):
            bins = np.array(
                from_lists(batch[0], len(batch[0][0])).T, np.float64, order="C"
            )
            bins.sort()
            yield pa.record_batch({"vector": to_lists(bins[:, step - 1 :: step].T)})

    return vectors.coalesce(n_tasks).mapInArrow(thin, "vector array<double>")


def _summarise_bracket(
    bins: np.ndarray, bracket_no: int, low: np.ndarray, high: np.ndarray
) -> pa.RecordBatch:
    up_to_low = bins <= low[:, None]
    inside = ~up_to_low & (bins < high[:, None])
    bounds = np.r_[0, np.cumsum(inside.sum(axis=1))].astype(np.int32)
    return pa.record_batch(
        {
            "bin_no": np.arange(len(bins), dtype=np.int32),
            "bracket_no": np.full(len(bins), bracket_no, np.int32),
            "low": np.resize(low, len(bins)),
            "high": np.resize(high, len(bins)),
            "n_up_to_low": up_to_low.sum(axis=1),
            "inside": pa.ListArray.from_arrays(bounds, bins[inside]),
        }
    )


def _interpolation_expr(level: float, n_rows: int) -> str:
    rank, fraction = divmod(level * max(n_rows - 1, 0), 1)
    below = _value_at_rank_expr(int(rank))
    above = _value_at_rank_expr(int(rank) + 1)
    return f"{below} + {fraction!r}D * ({above} - {below})" if fraction else below


def _value_at_rank_expr(rank: int) -> str:
    return f"if({rank} < n_up_to_low, low, coalesce(get(inside, try_cast({rank} - n_up_to_low AS INT)), high))"
