"""Standard per-frame condition indicators that do not require a trained model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from whirlgauge.functions.signals import PACKED, Signal, map_signals
from whirlgauge.functions.spectra import fft_magnitudes
from whirlgauge.spec import DEFAULT_FRAME_SPEC, FrameSpec

# A peak must exceed both neighbouring bins by more than the FFT's rounding error.
PEAK_MARGIN = 1e-9


def channel_statistics(
    signal: Signal = PACKED, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> Column:
    """Compute each channel's mean, and the RMS, peak, crest factor and kurtosis of the mean-centred signal.

    For a constant channel, `rms` and `peak` are zero, and `crest` and `kurtosis` are null.
    """
    fields = "channel: int, mean_value: double, rms: double, peak: double, crest: double, kurtosis: double"
    return map_signals(_compute_statistics, f"array<struct<{fields}>>", signal, spec)


def strongest_peaks(
    count: int, signal: Signal = PACKED, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> Column:
    """Return up to `count` local maxima of each channel's spectrum, ordered by descending magnitude, then by bin.

    The bin adjacent to the DC component is never a peak, so sensor offset does not affect the result.
    """
    fields = "channel: int, peak_rank: int, bin_no: int, magnitude: double"
    return map_signals(
        lambda signals: _find_peaks(signals, count),
        f"array<struct<{fields}>>",
        signal,
        spec,
    )


def _compute_statistics(signals: np.ndarray) -> pa.Array:
    # Subtract the first sample so that a constant channel becomes exactly zero.
    deviations = signals - signals[..., :1]
    offsets = deviations.mean(axis=2)
    deviations -= offsets[..., None]
    peaks = np.abs(deviations).max(axis=2)
    is_constant = peaks == 0

    # Normalise by the peak before raising to a power, so that a spike cannot cause overflow.
    squares = np.square(deviations / np.where(is_constant, 1, peaks)[..., None])
    mean_square = np.where(is_constant, 1, squares.mean(axis=2))
    fields = {
        "mean_value": (signals[..., 0] + offsets).ravel(),
        "rms": (peaks * np.sqrt(mean_square)).ravel(),
        "peak": peaks.ravel(),
        "crest": pa.array((1 / np.sqrt(mean_square)).ravel(), mask=is_constant.ravel()),
        "kurtosis": pa.array(
            (np.square(squares).mean(axis=2) / mean_square**2).ravel(),
            mask=is_constant.ravel(),
        ),
    }
    return _to_struct_lists(np.ones(is_constant.shape, bool), fields)


def _find_peaks(signals: np.ndarray, count: int) -> pa.Array:
    spectra = fft_magnitudes(signals - signals[..., :1], signals.shape[2] // 2)
    candidates = spectra[..., 2:-1]
    is_peak = (
        candidates - np.maximum(spectra[..., 1:-2], spectra[..., 3:]) > PEAK_MARGIN
    )
    peak_heights = np.zeros_like(spectra)
    peak_heights[..., 2:-1] = np.where(is_peak, candidates, 0)

    peak_bins = np.zeros((*spectra.shape[:2], count), np.int32)
    for rank in range(count):
        peak_bins[..., rank] = peak_heights.argmax(axis=2)
        np.put_along_axis(peak_heights, peak_bins[..., rank, None], 0, axis=2)
    has_peak = peak_bins > 0
    fields = {
        "peak_rank": has_peak.nonzero()[2].astype(np.int32) + 1,
        "bin_no": peak_bins[has_peak],
        "magnitude": np.take_along_axis(spectra, peak_bins, axis=2)[has_peak],
    }
    return _to_struct_lists(has_peak, fields)


def _to_struct_lists(mask: np.ndarray, fields: dict) -> pa.Array:
    """Build a list per frame with one struct for each true element of `mask`, indexed by frame, then channel."""
    frame_indices, channel_indices = mask.nonzero()[:2]
    structs = pa.StructArray.from_arrays(
        [channel_indices.astype(np.int32) + 1, *fields.values()], ["channel", *fields]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(frame_indices, np.arange(len(mask) + 1)).astype(np.int32),
        structs,
    )
