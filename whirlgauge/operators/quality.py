"""Data quality checks on raw data: sensor faults, sample id gaps, value ranges and duplicate messages."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.functions.numbers import finite_or_null
from whirlgauge.operators.blocks import IDS_PER_BLOCK, SortedBlocks, map_sorted_blocks
from whirlgauge.operators.intervals import merge_intervals
from whirlgauge.spec import CHANNELS, MEASUREMENTS, DEFAULT_FRAME_SPEC, FrameSpec

MIN_STUCK_SAMPLES = 64

# Sketch sizes. With 99% confidence, percentile rank error is within 0.04% and distinct count error within 1%.
KLL_SIZE = 8192
HLL_BITS = 16

_RUN_SCHEMA = (
    "recording string, start bigint, end bigint, first_id bigint, last_id bigint"
)


def find_sensor_faults(
    samples_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    min_stuck_samples: int = MIN_STUCK_SAMPLES,
) -> DataFrame:
    """Find the intervals in which a channel is `missing` (null, NaN or infinite) or `stuck` at one value.

    Each block emits its faults plus its first and last run, which may continue in an adjacent block. Adjacent runs
    with the same value are then merged, so a fault that lasts a whole recording does not cause task skew.
    """

    def find_runs(blocks: SortedBlocks) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                _find_value_runs(blocks, i, min_stuck_samples)
                for i in range(blocks.values.shape[1])
            ]
        )

    runs_df = map_sorted_blocks(
        samples_df,
        channels,
        find_runs,
        f"{_RUN_SCHEMA}, channel int, stuck_value double",
    )
    id_aggregations = {"first_id": F.min, "last_id": F.max}
    merged_df = merge_intervals(
        runs_df,
        ["recording", "channel", "stuck_value"],
        1,
        id_aggregations,
        span=16 * IDS_PER_BLOCK,
    )
    return merged_df.selectExpr(
        "recording",
        "channel",
        "first_id",
        "last_id",
        "if(stuck_value IS NULL, 'missing', 'stuck') AS fault",
        "`end` - start + 1 AS n_samples",
        "stuck_value",
    ).filter(f"stuck_value IS NULL OR n_samples >= {min_stuck_samples}")


def find_id_gaps(
    samples_df: DataFrame, spec: FrameSpec = DEFAULT_FRAME_SPEC
) -> DataFrame:
    """Find every gap in a recording's sample ids, and the frame that spans or follows it.

    Each run of consecutive ids emits its first id at position `start` and its last id at position `end + 1`.
    Grouping by position then pairs the ids on either side of each gap, including across blocks.
    """
    runs_df = map_sorted_blocks(samples_df, (), _find_id_runs, _RUN_SCHEMA)
    endpoints_expr = "stack(2, start, NULL, first_id, `end` + 1, last_id, NULL) AS (seq, id_before, id_after)"
    agg_exprs = (F.max(name).alias(name) for name in ("id_before", "id_after"))
    boundaries_df = (
        runs_df.selectExpr("recording", endpoints_expr)
        .groupBy("recording", "seq")
        .agg(*agg_exprs)
    )
    return boundaries_df.filter("try_add(id_before, 1) < id_after").selectExpr(
        "recording",
        "id_before",
        "id_after",
        "try_subtract(id_after - 1, id_before) AS n_missing",
        f"seq DIV {spec.length} AS frame_id",
        f"seq % {spec.length} > 0 AS inside_frame",
    )


def profile_measurements(
    samples_df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Profile finite values per recording and measurement: exact counts, min and max, and approximate percentiles."""
    finite_df = samples_df.selectExpr(
        "recording", *(f"{finite_or_null(name)} AS {name}" for name in columns)
    )
    profile_exprs = ", ".join(
        f"""struct('{name}' AS measurement, count({name}) AS n_finite, count(*) - count({name}) AS n_missing,
            min({name}) AS min_value, max({name}) AS max_value, kll_sketch_agg_double({name}, {KLL_SIZE}) AS sketch)"""
        for name in columns
    )
    percentile_exprs = (
        f"if(n_finite > 0, kll_sketch_get_quantile_double(sketch, {pct / 100}D), NULL) AS q{pct:02d}"
        for pct in (5, 50, 95)
    )
    profiles_df = finite_df.groupBy("recording").agg(
        F.expr(f"array({profile_exprs}) AS profiles")
    )
    return profiles_df.select("recording", F.inline("profiles")).selectExpr(
        "* EXCEPT (sketch)", *percentile_exprs
    )


def hourly_traffic(messages_df: DataFrame) -> DataFrame:
    """Summarise non-empty messages per UTC hour: count, bytes, approximate distinct payloads and duplicate rate."""
    agg_exprs = [
        "count(*) AS n_messages",
        "sum(length(msg_value)) AS n_bytes",
        f"least(count(*), hll_sketch_estimate(hll_sketch_agg(xxhash64(msg_value), {HLL_BITS}))) AS n_distinct",
    ]
    hourly_groups = messages_df.filter("length(msg_value) > 0").groupBy(
        F.window("kafka_timestamp", "1 hour")
    )
    return hourly_groups.agg(*map(F.expr, agg_exprs)).selectExpr(
        "window.start AS hour_start",
        "* EXCEPT (window)",
        "1 - n_distinct / n_messages AS resent_share",
    )


def _find_value_runs(
    blocks: SortedBlocks, channel_index: int, min_stuck_samples: int
) -> pa.RecordBatch:
    # Normalise missing values to infinity, which equals itself (unlike NaN), so any mix of them forms a single run.
    values = blocks.values[:, channel_index]
    values = np.where(np.isfinite(values), values, np.inf)
    bounds = blocks.runs(np.flatnonzero(values[1:] != values[:-1]) + 1)

    is_candidate = np.isinf(values[bounds[:-1]]) | (
        np.diff(bounds) >= min_stuck_samples
    )
    block_first_runs = np.searchsorted(bounds, blocks.block_starts)
    is_candidate[block_first_runs] = is_candidate[block_first_runs - 1] = True
    starts = bounds[:-1][is_candidate]
    ends = bounds[1:][is_candidate] - 1
    channel = np.full(len(starts), channel_index + 1, np.int32)
    stuck_value = pa.array(values[starts] + 0.0, mask=np.isinf(values[starts]))
    return pa.record_batch(
        {
            **_run_columns(blocks, starts, ends),
            "channel": channel,
            "stuck_value": stuck_value,
        }
    )


def _find_id_runs(blocks: SortedBlocks) -> pa.RecordBatch:
    bounds = blocks.runs(np.flatnonzero(np.diff(blocks.sample_id) != 1) + 1)
    return pa.record_batch(_run_columns(blocks, bounds[:-1], bounds[1:] - 1))


def _run_columns(blocks: SortedBlocks, starts: np.ndarray, ends: np.ndarray) -> dict:
    return {
        "recording": blocks.recording_at(starts),
        "start": blocks.seq[starts],
        "end": blocks.seq[ends],
        "first_id": blocks.sample_id[starts],
        "last_id": blocks.sample_id[ends],
    }
