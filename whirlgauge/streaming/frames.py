"""Assemble frames from a stream of samples that may be duplicated, late, out of order or missing.

State is keyed by frame rather than by recording. This spreads a high-volume rig across all tasks, limits each state
entry to one frame, and keeps incomplete frames from blocking others. Samples are packed into chunks before the shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from whirlgauge.models.model import Model
from whirlgauge.operators.blocks import offset_type, pack_chunks
from whirlgauge.operators.framing import with_channel_arrays
from whirlgauge.operators.scoring import with_prediction
from whirlgauge.sources.stored import KeyedTable
from whirlgauge.spec import FRAME_KEY, DEFAULT_FRAME_SPEC, FrameSpec
from whirlgauge.streaming.running import Sink, StreamRun, to_keyed_table

DEADLINE_SECONDS = 60

# Buffered samples in offset order: arrival time, then channel values. Both fields are null once the frame is complete.
_STATE_SCHEMA = "offsets binary, samples binary"
_UPDATE_SCHEMA = (
    "recording string, frame_id bigint, n_received int, n_on_time int, first_micros bigint, last_micros bigint, "
    "is_clean boolean, signal binary"
)


def frame_updates(
    samples: DataFrame,
    length: int,
    channels: Sequence[str],
    output_mode: str,
    deadline_seconds: float = DEADLINE_SECONDS,
    forget_after_seconds: float | None = None,
) -> DataFrame:
    """Emit one row per frame that received new samples in a batch. `signal` is null until the frame is complete.

    A complete frame's state is replaced with a small tombstone so that later duplicates are ignored. Tombstones and
    incomplete frames are retained indefinitely, unless `forget_after_seconds` sets an idle timeout for a live stream.
    """

    def update_frame(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        received = _update_frame_state(chunks, state, length, 1 + len(channels))
        if forget_after_seconds:
            state.setTimeoutDuration(int(forget_after_seconds * 1000))
        if received is not None:
            yield pd.DataFrame(
                [
                    {
                        "recording": key[0],
                        "frame_id": key[1],
                        **_summarise_frame_state(received, length, deadline_seconds),
                    }
                ]
            )

    valid_df = samples.withColumn("micros", F.unix_micros("received_at")).dropna(
        subset=["recording", "seq", "micros"]
    )
    grouped_chunks = pack_chunks(
        valid_df, "seq", length, ["micros", *channels]
    ).groupBy("recording", "block")
    timeout = (
        GroupStateTimeout.ProcessingTimeTimeout
        if forget_after_seconds
        else GroupStateTimeout.NoTimeout
    )
    return grouped_chunks.applyInPandasWithState(
        update_frame, _UPDATE_SCHEMA, _STATE_SCHEMA, output_mode, timeout
    )


def completed_frames(
    samples: DataFrame,
    spec: FrameSpec = DEFAULT_FRAME_SPEC,
    forget_after_seconds: float | None = None,
) -> DataFrame:
    """Emit each frame once, on completion, with `completed_at`, `is_clean` and the packed `signal`."""
    updates = frame_updates(
        samples,
        spec.length,
        spec.channels,
        "append",
        forget_after_seconds=forget_after_seconds,
    )
    complete_df = updates.where(f"n_received = {spec.length}")
    return complete_df.selectExpr(
        *FRAME_KEY,
        "timestamp_micros(last_micros) AS completed_at",
        "is_clean",
        "signal",
    )


def emit_frames(
    run: StreamRun,
    source: str,
    sink: Sink,
    spec: FrameSpec = DEFAULT_FRAME_SPEC,
    **options,
) -> StreamingQuery:
    """Write `completed_frames` to `sink`, with one array column per channel."""
    frames = completed_frames(run.follow_samples(source), spec, **options).drop(
        "is_clean"
    )
    return run.start(with_channel_arrays(frames, spec), sink)


def score_samples(
    run: StreamRun, source: str, model: Model | None, sink: Sink, **options
) -> StreamingQuery:
    """Score `completed_frames` using the model's preprocessing settings. Frames with non-finite values get -1."""
    frames = completed_frames(
        run.follow_samples(source),
        model.spec if model else DEFAULT_FRAME_SPEC,
        **options,
    )
    predictions = with_prediction(frames, model, [F.expr("if(is_clean, signal, NULL)")])
    return run.start(predictions.drop("is_clean", "signal"), sink)


def progress_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of on-time, late and missing sample counts per frame, timed from the frame's first arrival."""
    schema = "recording string, frame_id bigint, started_at timestamp, n_on_time int, n_late int, n_lost int"
    return KeyedTable(spark, path, schema, FRAME_KEY)


def track_progress(
    run: StreamRun,
    source: str,
    path: str,
    spec: FrameSpec = DEFAULT_FRAME_SPEC,
    deadline_seconds: float = DEADLINE_SECONDS,
) -> StreamingQuery:
    """Maintain `progress_table`. Lateness is based solely on the samples' `received_at` timestamps."""
    progress = frame_updates(
        run.follow_samples(source), spec.length, (), "update", deadline_seconds
    ).selectExpr(
        *FRAME_KEY,
        "timestamp_micros(first_micros) AS started_at",
        "n_on_time",
        "n_received - n_on_time AS n_late",
        f"{spec.length} - n_received AS n_lost",
    )
    return run.start(progress, to_keyed_table(progress_table(run.spark, path)))


def unfinished_frames(spark: SparkSession, path: str) -> DataFrame:
    """Return the frames in `progress_table` that were incomplete at their deadline."""
    return progress_table(spark, path).read().where("n_late + n_lost > 0")


def _update_frame_state(
    chunks: Iterable[pd.DataFrame], state: GroupState, length: int, n_columns: int
) -> np.ndarray | None:
    """Merge chunks into the frame's state. Return all received samples in offset order, or None if none are new."""
    stored_offsets, stored_samples = state.get if state.exists else (b"", b"")
    if stored_offsets is None:
        return None
    samples = np.empty((length, n_columns))
    is_present = np.zeros(length, bool)
    dtype = offset_type(length)

    def insert_samples(offsets: bytes, values: bytes) -> int:
        indices = np.frombuffer(offsets, dtype)
        samples[indices], is_present[indices] = (
            np.frombuffer(values).reshape(-1, n_columns),
            True,
        )
        return is_present.sum()

    n_stored = n_received = insert_samples(stored_offsets, stored_samples)
    for pdf in chunks:
        n_received = insert_samples(b"".join(pdf["offsets"]), b"".join(pdf["values"]))
    if n_received == n_stored:
        return None
    received = samples[is_present]
    state.update(
        (None, None)
        if n_received == length
        else (np.flatnonzero(is_present).astype(dtype).tobytes(), received.tobytes())
    )
    return received


def _summarise_frame_state(
    samples: np.ndarray, length: int, deadline_seconds: float
) -> dict:
    micros = samples[:, 0].astype(np.int64)
    values = samples[:, 1:]
    return {
        "n_received": len(samples),
        "n_on_time": np.sum(micros - micros.min() <= deadline_seconds * 1e6),
        "first_micros": micros.min(),
        "last_micros": micros.max(),
        "is_clean": np.isfinite(values).all(),
        "signal": values.tobytes() if len(samples) == length else None,
    }
