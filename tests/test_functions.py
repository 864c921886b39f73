"""Known-value tests for the column functions."""

from math import exp, inf, log, nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from whirlgauge.functions.condition import channel_statistics, strongest_peaks
from whirlgauge.functions.names import recording_ends_with, label_columns
from whirlgauge.functions.numbers import parse_field
from whirlgauge.functions.signals import pad_or_truncate
from whirlgauge.functions.spectra import (
    CONCAT,
    INTERLEAVED,
    channel_magnitudes,
    features,
)
from whirlgauge.functions.verdicts import format_legend_label, cross_entropy, prediction
from whirlgauge.session import create_small_df
from whirlgauge.spec import CHANNELS, FrameSpec

FOUR_SAMPLE_SPEC = FrameSpec(sample_rate=4)
SMALL_FRAME = ([1, 2, 3, 4], [1, 0, -1, 0], [2, 2, 2, 2])
SINE_WAVE = np.sin(2 * np.pi * 25 * np.arange(4096) / 4096)


@pytest.fixture
def of_frames(spark):
    def evaluate(column, *frames):
        df = create_small_df(
            spark, ", ".join(f"{name} array<double>" for name in CHANNELS), frames
        ).coalesce(1)
        return [row[0] for row in df.select(column).collect()]

    return evaluate


@pytest.fixture
def of_values(spark):
    def evaluate(function, data_type: str, values: list):
        df = create_small_df(
            spark, f"value {data_type}", [(value,) for value in values]
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


def test_interleaved_and_concat_layouts_give_different_features(of_frames):
    (spectra,) = of_frames(channel_magnitudes(CHANNELS, FOUR_SAMPLE_SPEC), SMALL_FRAME)
    np.testing.assert_allclose(spectra, [[10, sqrt(8)], [0, 2], [8, 0]])
    assert of_frames(
        features(INTERLEAVED, CHANNELS, FOUR_SAMPLE_SPEC), SMALL_FRAME
    ) == [[10, 0]]
    assert of_frames(features(CONCAT, CHANNELS, FOUR_SAMPLE_SPEC), SMALL_FRAME) == [
        [0, pytest.approx(6.766433)]
    ]


def test_sine_wave_peaks_in_expected_frequency_bins(of_frames):
    frame = (SINE_WAVE, 2 * SINE_WAVE, 3 * SINE_WAVE)
    expected = np.zeros(2048)
    expected[75:78] = [2048, 4096, 6144]
    np.testing.assert_allclose(
        of_frames(features(INTERLEAVED, CHANNELS), frame)[0], expected, atol=1e-3
    )
    assert of_frames(features(CONCAT, CHANNELS), frame)[0][74:77] == pytest.approx(
        [2953.2225, 12288, 2914.1261]
    )


def test_spectrum_matches_naive_dft(of_frames):
    frame = np.random.default_rng(1).normal(size=(3, 10))
    dft_matrix = np.exp(-2j * np.pi * np.outer(np.arange(1, 5), np.arange(30)) / 30)
    (spectrum,) = of_frames(features(CONCAT, CHANNELS, FrameSpec(10)), frame)
    np.testing.assert_allclose(spectrum[1:], abs(dft_matrix @ frame.ravel()))


def test_ragged_or_null_signal_returns_null_without_affecting_other_rows(of_frames):
    frames = [([1.0], *SMALL_FRAME[1:]), SMALL_FRAME, (None, None, None), SMALL_FRAME]
    assert of_frames(features(INTERLEAVED, CHANNELS, FOUR_SAMPLE_SPEC), *frames) == [
        None,
        [10, 0],
        None,
        [10, 0],
    ]
    assert of_frames(features(CONCAT, CHANNELS, FOUR_SAMPLE_SPEC), frames[2]) == [None]


def test_channel_statistics_for_sine_constant_and_spike_signals(of_frames):
    sine, constant, spike = of_frames(
        channel_statistics(CHANNELS),
        (SINE_WAVE + 3, [0.1] * 4096, [0] * 4095 + [1e200]),
    )[0]
    assert sine == pytest.approx((1, 3, sqrt(0.5), 1, sqrt(2), 1.5))
    assert tuple(constant) == (2, 0.1, 0, 0, None, None)
    assert spike.crest == pytest.approx(sqrt(4095))


def test_strongest_peaks_ranks_by_magnitude_and_ignores_rounding_noise(of_frames):
    harmonic = np.sin(2 * np.pi * 50 * np.arange(4096) / 4096)
    peaks = of_frames(
        strongest_peaks(5, CHANNELS),
        (SINE_WAVE + 2 * harmonic, [1e6] * 4096, SINE_WAVE + 5),
    )[0]
    np.testing.assert_allclose(
        peaks, [(1, 1, 50, 4096), (1, 2, 25, 2048), (3, 1, 25, 2048)]
    )


def test_pad_or_truncate_returns_fixed_length_arrays(of_values):
    resized = of_values(
        lambda values: pad_or_truncate(values, 2),
        "array<float>",
        [[], [1], [1, 2], [1, 2, 3], None],
    )
    assert resized == [[0, 0], [1, 0], [1, 2], [1, 2], None]


def test_parse_field_returns_null_for_unsupported_number_formats(of_values):
    valid = {
        " 600 ": 600,
        "+.5": 0.5,
        "5.": 5,
        "3e-4": 3e-4,
        "\t-INFINITY": -inf,
        "1e999": inf,
        '" 2"': 2,
    }
    invalid = [
        "",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "inf",
        "+NaN",
        '"1',
        '""1""',
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    assert of_values(parse_field, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_labels_require_exact_recording_name_suffix(spark):
    unlabelled = dict.fromkeys(["5D", "3e", "D", "", "1D ", "1D\n"], (None, None, None))
    expected = {"0D": (0, "D", 0), "rig_14E": (4, "E", 1), **unlabelled}
    df = create_small_df(
        spark, "recording string", [(name,) for name in expected]
    ).withColumns(label_columns())
    assert {row[0]: row[1:] for row in df.collect()} == expected
    assert {
        row.recording
        for row in df.filter(recording_ends_with("0D", "4E", "1D")).collect()
    } == {"0D", "rig_14E"}


def test_prediction_threshold_is_inclusive_and_nan_is_balanced(of_values):
    assert of_values(prediction, "double", [0.499, 0.5, nan, None]) == [0, 1, 0, -1]


def test_cross_entropy_is_finite_for_extreme_logits(of_values):
    losses = of_values(
        lambda logit: cross_entropy(logit, F.lit(1)), "double", [0.0, 2.0, 1e6, -1e6]
    )
    assert losses == pytest.approx([log(2), log(1 + exp(-2)), 0, 1e6])


def test_legend_label_rounds_half_to_even(of_values):
    ties = {81.25: "81.2", 81.25 + 1e-12: "81.2", 91.95 - 1e-12: "92.0"}
    expected = {92.725: "92.7", 81.2501: "81.3", 0: "0.0", 100: "100.0", **ties}
    labels = of_values(
        lambda percent: format_legend_label(F.lit(1), percent), "double", list(expected)
    )
    assert labels == [
        f"1 hidden FC layers, mean: {digits}%" for digits in expected.values()
    ]
