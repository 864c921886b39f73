"""FFT magnitude features of frames, with no window function or normalisation.

Both feature layouts produce vectors of the same length, so passing the wrong one to a model raises no error.
Each model therefore stores the name of the layout it expects.

* `concat`: a single spectrum of the concatenated channels, with the DC component set to zero.
* `interleaved`: one spectrum per channel, interleaved by bin. Samples and features are rounded to float32
  to match the message stream.
"""

import numpy as np
from pyspark.sql import Column

from whirlgauge.functions.signals import PACKED, Signal, map_signals, to_lists
from whirlgauge.spec import DEFAULT_FRAME_SPEC, FrameSpec

CONCAT = "concat"
INTERLEAVED = "interleaved"

# NumPy vectorises the FFT over up to this many signals; the remainder takes a code path that may round differently.
_FFT_LANES = 8


def fft_magnitudes(signals: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the first `n_bins` FFT magnitudes along the last axis; all NaN for a signal with non-finite values.

    Identical signals produce identical magnitudes regardless of their position in the batch.
    """
    rows = signals.reshape(-1, signals.shape[-1])
    n_pad_rows = -len(rows) % _FFT_LANES
    padded = np.pad(rows, ((0, n_pad_rows), (0, 0))) if n_pad_rows else rows
    with np.errstate(invalid="ignore", over="ignore"):
        magnitudes = np.abs(np.fft.rfft(padded)[: len(rows), :n_bins])
    magnitudes[~np.isfinite(rows).all(axis=1)] = np.nan
    return magnitudes.reshape(*signals.shape[:-1], magnitudes.shape[1])


def _concat_features(signals: np.ndarray) -> np.ndarray:
    n_frames, n_channels, length = signals.shape
    magnitudes = fft_magnitudes(
        signals.reshape(n_frames, n_channels * length), length // 2
    )
    magnitudes[:, 0] = 0
    return magnitudes


def _interleaved_features(signals: np.ndarray) -> np.ndarray:
    _, n_channels, length = signals.shape
    bins, channels = np.divmod(np.arange(length // 2), n_channels)
    with np.errstate(over="ignore"):
        rounded = signals.astype(np.float32).astype(np.float64)
        return fft_magnitudes(rounded, bins[-1] + 1)[:, channels, bins].astype(
            np.float32
        )


LAYOUTS = {CONCAT: _concat_features, INTERLEAVED: _interleaved_features}
_FEATURE_TYPES = {CONCAT: "array<double>", INTERLEAVED: "array<float>"}


def features(
    layout: str = CONCAT, signal: Signal = PACKED, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> Column:
    """Compute a frame's unscaled feature vector in the given layout."""
    extract_features = LAYOUTS[layout]
    return map_signals(
        lambda signals: to_lists(extract_features(signals)),
        _FEATURE_TYPES[layout],
        signal,
        spec,
    )


def channel_magnitudes(
    signal: Signal = PACKED, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> Column:
    """Compute each channel's magnitude spectrum, from the DC bin up to but excluding the Nyquist bin."""
    n_bins = spec.n_features
    return map_signals(
        lambda signals: to_lists(fft_magnitudes(signals, n_bins)),
        "array<array<double>>",
        signal,
        spec,
    )
