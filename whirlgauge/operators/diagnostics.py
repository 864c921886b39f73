"""Diagnostics that complement per-frame predictions: shaft amplitudes, mean spectra, anomalies, drift and episodes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whirlgauge.functions.signals import nondeterministic_arrow_udf, from_lists
from whirlgauge.functions.spectra import channel_magnitudes
from whirlgauge.functions.verdicts import FAILED, UNBALANCED
from whirlgauge.models.model import Scaler
from whirlgauge.operators.intervals import merge_intervals
from whirlgauge.operators.quantiles import exact_quantiles
from whirlgauge.spec import FRAME_KEY, DEFAULT_FRAME_SPEC, FrameSpec

# Mean magnitudes below this threshold are rounding noise and are never used as a denominator.
NOISE_FLOOR = 1e-9

_EPISODE_SPAN_FRAMES = 65_536


def magnitudes_by_bin(
    frames: DataFrame, keys: Sequence[str], spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Return one row per frame and `bin_no`, with `keys` and one magnitude column per channel (`magnitude_1`, ...)."""
    channels = range(len(spec.channels))
    spectra = frames.select(*keys, channel_magnitudes(spec=spec).alias("spectra"))
    zipped = F.arrays_zip(
        *(F.col("spectra")[i].alias(f"magnitude_{i + 1}") for i in channels)
    )
    return spectra.select(*keys, F.posexplode(zipped).alias("bin_no", "bin")).select(
        *keys, "bin_no", "bin.*"
    )


def shaft_amplitudes(
    frames: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Return each channel's amplitude at the rotation frequency (`mean_rpm`), where unbalance causes vibration."""
    nearest = f"floor(mean_rpm / 60 * {spec.length / spec.sample_rate}D + 0.5D)"
    shaft_bin = F.expr(
        f"CASE WHEN {nearest} BETWEEN 1 AND {spec.n_features - 1} THEN int({nearest}) END AS shaft_bin"
    )
    spectra = frames.select(
        *FRAME_KEY,
        "mean_rpm",
        shaft_bin,
        channel_magnitudes(spec=spec).alias("spectra"),
    )
    amplitudes = (
        f"spectra[{i}][shaft_bin] / {spec.length / 2}D AS amplitude_{i + 1}"
        for i in range(len(spec.channels))
    )
    return spectra.selectExpr("* EXCEPT (spectra)", *amplitudes)


def mean_spectra(frames: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC) -> DataFrame:
    """Return the mean magnitude per `level`, channel and non-DC bin, and its `ratio` to the balanced-shaft baseline."""
    bins = magnitudes_by_bin(frames, ["level"], spec).filter("bin_no > 0")
    means = F.array(*(F.avg(f"magnitude_{i + 1}") for i in range(len(spec.channels))))
    level_means = bins.groupBy("level", "bin_no").agg(
        F.count("*").alias("n_frames"), means.alias("means")
    )
    baseline = F.expr(
        f"max(if(level = 0 AND mean_magnitude >= {NOISE_FLOOR}, mean_magnitude, NULL))"
    )
    return (
        level_means.selectExpr("*", "posexplode(means) AS (place, mean_magnitude)")
        .selectExpr(
            "level", "place + 1 AS channel", "bin_no", "n_frames", "mean_magnitude"
        )
        .withColumn(
            "ratio",
            F.col("mean_magnitude")
            / baseline.over(Window.partitionBy("channel", "bin_no")),
        )
    )


def deviation_scores(baseline: Scaler, features: Column | str = "features") -> Column:
    """Return the mean (`score`) and maximum of the absolute scaled features, excluding the DC component."""

    def compute_scores(vectors):
        deviations = np.abs(
            baseline.apply(from_lists(vectors, len(baseline.centers)))[:, 1:]
        )
        return pa.StructArray.from_arrays(
            [deviations.mean(axis=1), deviations.max(axis=1)],
            ["score", "max_deviation"],
        )

    return nondeterministic_arrow_udf(
        compute_scores, "struct<score: double, max_deviation: double>"
    )(features)


def drift_by_bin(vectors: DataFrame) -> DataFrame:
    """Return the median and the fraction of values outside [-1, 1] per non-DC bin of stored, scaled `features`.

    Both are near zero for data similar to what the scaler was fitted on.
    """
    medians = exact_quantiles(vectors, "features", [0.5], vectors.count())
    values = vectors.select(F.posexplode("features").alias("bin_no", "value"))
    outlier_rates = values.groupBy("bin_no").agg(
        F.expr("avg(int(abs(value) > 1)) AS share_outside")
    )
    bins = medians.join(outlier_rates, "bin_no").filter("bin_no > 0")
    return bins.selectExpr(
        "bin_no", "n_rows", "quantiles[0] AS median_shift", "share_outside"
    )


def majority_vote(frames: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC) -> DataFrame:
    """Aggregate each recording's frames, including its trailing partial frame, into one verdict.

    A recording is unbalanced if at least half of its scored frames are.
    """
    aggs = [
        "sum(n_samples) AS n_samples",
        f"count_if(n_samples = {spec.length}) AS n_frames",
        "count(probability) AS n_scored",
        f"count_if(prediction = {UNBALANCED}) AS n_unbalanced",
        "avg(probability) AS mean_probability",
    ]
    verdict = F.expr(f"if(n_scored = 0, {FAILED}, int(2 * n_unbalanced >= n_scored))")
    return (
        frames.groupBy("recording")
        .agg(*map(F.expr, aggs))
        .withColumn("verdict", verdict)
    )


def find_unbalance_episodes(predictions: DataFrame) -> DataFrame:
    """Return the maximal runs of consecutive unbalanced frames in each recording."""
    unbalanced = predictions.filter(f"prediction = {UNBALANCED}")
    intervals = unbalanced.selectExpr(
        "recording", "frame_id AS start", "frame_id AS `end`", "probability"
    )
    return merge_intervals(
        intervals, ["recording"], 1, {"probability": F.sum}, _EPISODE_SPAN_FRAMES
    ).selectExpr(
        "recording",
        "start AS first_frame",
        "`end` AS last_frame",
        "`end` - start + 1 AS n_frames",
        "probability / (`end` - start + 1) AS mean_probability",
    )
