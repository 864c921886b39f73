"""Split recordings into frames.

Frame length is measured in rows, not in ids or time, so a frame can span a gap in the sample ids.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.functions.names import PURPOSES, recording_ends_with, label_columns
from whirlgauge.functions.signals import to_binary, unpack_channels, unpack_ids
from whirlgauge.operators.blocks import SortedBlocks, map_sorted_blocks
from whirlgauge.spec import FRAME_KEY, DEFAULT_FRAME_SPEC, FrameSpec

_FRAGMENT_SCHEMA = (
    "recording string, frame_id bigint, n_samples bigint, first_id bigint, last_id bigint, is_clean boolean, "
    "signal binary"
)


def split_into_frames(
    samples: DataFrame,
    spec: FrameSpec = DEFAULT_FRAME_SPEC,
    *,
    with_ids: bool = False,
    with_speed: bool = False,
) -> DataFrame:
    """Return one row per frame of each recording, including any trailing partial frame.

    Columns: `recording`, `frame_id`, `n_samples`, `first_id`, `last_id`, `is_clean` (no value of a listed channel is
    null, NaN or infinite) and the packed `signal`. `with_ids` adds the packed `sample_ids`. `with_speed` adds
    `mean_rpm`, the mean of the finite, positive shaft speeds.

    Each block is split at its frame boundaries, which yields mostly complete frames. Only the fragments at block
    boundaries are shuffled again, to be merged by frame key.
    """
    columns = list(spec.channels)
    schema = _FRAGMENT_SCHEMA
    agg_exprs = [
        "sum(n_samples) AS n_samples",
        "min(first_id) AS first_id",
        "max(last_id) AS last_id",
        "bool_and(is_clean) AS is_clean",
        "listagg(signal) WITHIN GROUP (ORDER BY first_id) AS signal",
    ]
    if with_ids:
        schema += ", sample_ids binary"
        agg_exprs.append(
            "listagg(sample_ids) WITHIN GROUP (ORDER BY first_id) AS sample_ids"
        )
    if with_speed:
        columns.append("measured_rpm")
        schema += ", rpm_sum double, rpm_count bigint"
        agg_exprs += ["sum(rpm_sum) AS rpm_sum", "sum(rpm_count) AS rpm_count"]

    frame_length = spec.length
    n_channels = len(spec.channels)
    fragments_df = map_sorted_blocks(
        samples,
        columns,
        lambda blocks: _build_fragments(
            blocks, frame_length, n_channels, with_ids, with_speed
        ),
        schema,
    )
    merged_df = (
        fragments_df.filter(f"n_samples < {frame_length}")
        .groupBy(*FRAME_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    frames_df = fragments_df.filter(f"n_samples = {frame_length}").unionByName(
        merged_df
    )
    if with_speed:
        return frames_df.selectExpr(
            "* EXCEPT (rpm_sum, rpm_count)",
            "try_divide(rpm_sum, rpm_count) AS mean_rpm",
        )
    return frames_df


def complete_frames(
    samples: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC, **options: bool
) -> DataFrame:
    """Return the frames from `split_into_frames`, excluding trailing partial frames."""
    return split_into_frames(samples, spec, **options).filter(
        f"n_samples = {spec.length}"
    )


def clean_frames(
    samples: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC, **options: bool
) -> DataFrame:
    """Return the complete frames whose channel values are all finite. Frame ids are not renumbered."""
    return complete_frames(samples, spec, **options).filter("is_clean")


def frame_metadata(
    samples: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Return `complete_frames` without `signal`, avoiding a shuffle of the channel values.

    Zero times a value is zero only if the value is finite, so a single probe column can replace all channels.
    """
    probe_expr = " + ".join(f"abs(`{name}`) * 0" for name in spec.channels)
    probe_df = samples.selectExpr("recording", "sample_id", f"{probe_expr} AS probe")
    return complete_frames(probe_df, replace(spec, channels=("probe",))).drop("signal")


def clean_frame_keys(
    samples: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Return `recording`, `frame_id` and `n_samples` for each clean frame."""
    return (
        frame_metadata(samples, spec).filter("is_clean").select(*FRAME_KEY, "n_samples")
    )


def labelled_frames(
    samples: DataFrame,
    *purposes: str,
    framing_fn: Callable[..., DataFrame] = clean_frames,
    **options,
) -> DataFrame:
    """Return the frames of labelled recordings with `level`, `purpose` and `label`. Defaults to all purposes.

    `options` are passed to `framing_fn`. Samples are pre-filtered on the last letter of the recording name; the full
    name is validated once per frame.
    """
    frames_df = framing_fn(
        samples.filter(recording_ends_with(*(purposes or PURPOSES))), **options
    )
    return frames_df.withColumns(label_columns()).filter("level IS NOT NULL")


def with_channel_arrays(
    frames_df: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Replace the packed `signal` with one array per channel, preserving nulls and NaNs."""
    unpacked_df = frames_df.withColumn(
        "signal", unpack_channels("signal", spec.channels)
    )
    return unpacked_df.selectExpr("* EXCEPT (signal)", "signal.*")


def with_sample_positions(
    samples: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Assign each sample `seq`, its gap-free index in the recording, and `pos`, its offset in frame `frame_id`."""
    keys_df = samples.selectExpr("recording", "sample_id", "0 AS unused")
    frames_df = split_into_frames(
        keys_df, replace(spec, channels=("unused",)), with_ids=True
    )
    frames_df = frames_df.withColumn("sample_ids", unpack_ids("sample_ids"))
    return frames_df.selectExpr(
        *FRAME_KEY, "n_samples", "posexplode(sample_ids) AS (pos, sample_id)"
    ).selectExpr(
        "recording",
        "sample_id",
        f"frame_id * {spec.length} + pos AS seq",
        "frame_id",
        "pos",
        f"n_samples = {spec.length} AS in_whole_frame",
    )


def _build_fragments(
    blocks: SortedBlocks,
    frame_length: int,
    n_channels: int,
    with_ids: bool,
    with_speed: bool,
) -> pa.RecordBatch:
    frame_ids = blocks.seq // frame_length
    bounds = blocks.runs(np.flatnonzero(frame_ids[1:] != frame_ids[:-1]) + 1)
    starts = bounds[:-1]
    signals = blocks.values[:, :n_channels]
    columns = {
        "recording": blocks.recording_at(starts),
        "frame_id": frame_ids[starts],
        "n_samples": np.diff(bounds),
        "first_id": blocks.sample_id[starts],
        "last_id": blocks.sample_id[bounds[1:] - 1],
        "is_clean": np.logical_and.reduceat(
            np.isfinite(signals).ravel(), starts * n_channels
        ),
        "signal": to_binary(signals, bounds),
    }
    if with_ids:
        columns["sample_ids"] = to_binary(blocks.sample_id, bounds)
    if with_speed:
        speeds = blocks.values[:, n_channels]
        is_valid_speed = np.isfinite(speeds) & (speeds > 0)
        columns["rpm_sum"] = np.add.reduceat(
            np.where(is_valid_speed, speeds, 0), starts
        )
        columns["rpm_count"] = np.add.reduceat(is_valid_speed, starts, dtype=np.int64)
    return pa.record_batch(columns)
