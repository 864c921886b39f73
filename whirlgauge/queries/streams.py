"""Queries that run a streaming job over `frame_messages` or `live_samples` until all available data is processed.

Each reads its table in place as a file stream and returns the final contents of the job's sink.
"""

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.models.registry import ANALYSIS_MODEL, SERVED_MODEL
from whirlgauge.queries.steps import (
    archived_topic,
    load_stored_model,
    run_strict_stream,
)
from whirlgauge.session import scratch_folder
from whirlgauge.sources.tables import table_path
from whirlgauge.spec import CHANNELS
from whirlgauge.streaming import frames, overviews, serving
from whirlgauge.streaming.running import create_backlog_run, to_table

_FRAME_COLUMNS = "recording string, frame_id bigint, completed_at timestamp"


def serve_predictions(
    spark: SparkSession, tables: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Score every message with the served model: balanced, unbalanced, or failed if the model cannot be loaded."""
    model = load_stored_model(spark, tables, model_name)
    path = scratch_folder(spark, "verdicts")
    serving.serve(
        create_backlog_run(spark), archived_topic(tables), model, to_table(path)
    ).awaitTermination()
    return spark.read.schema(serving.VERDICT_SCHEMA).parquet(path)


def stream_strict_predictions(
    spark: SparkSession, tables: str, model_name: str = ANALYSIS_MODEL
) -> DataFrame:
    """Score complete frames only; all other messages are quarantined rather than classified as balanced."""
    return run_strict_stream(
        spark, tables, load_stored_model(spark, tables, model_name)
    )


def stream_verdict_windows(
    spark: SparkSession, tables: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Count balanced, unbalanced and failed predictions, and malformed messages, per one-minute window."""
    model = load_stored_model(spark, tables, model_name)
    path = scratch_folder(spark, "minutes")
    overviews.count_by_minute(
        create_backlog_run(spark), archived_topic(tables), model, path
    ).awaitTermination()
    return overviews.minute_counts_table(spark, path).read()


def stream_unbalance_alarms(
    spark: SparkSession, tables: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Sessionise unbalanced predictions into alarms, with a maximum gap of ten seconds."""
    model = load_stored_model(spark, tables, model_name)
    path = scratch_folder(spark, "alarms")
    overviews.track_alarms(
        create_backlog_run(spark), archived_topic(tables), model, path
    ).awaitTermination()
    return overviews.read_alarms(spark, path)


def stream_latest_verdict(
    spark: SparkSession, tables: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Return the current-state table with the latest valid prediction for each partition."""
    model = load_stored_model(spark, tables, model_name)
    path = scratch_folder(spark, "latest")
    overviews.track_latest(
        create_backlog_run(spark), archived_topic(tables), model, path
    ).awaitTermination()
    return overviews.latest_prediction_table(spark, path).read()


def stream_resent_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate messages by value, so frames resent after a producer restart are counted once."""
    path = scratch_folder(spark, "copies")
    overviews.track_duplicates(
        create_backlog_run(spark), archived_topic(tables), path
    ).awaitTermination()
    return overviews.duplicates_table(spark, path).read().drop("digest")


def stream_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble live samples into frames, emitting each frame once when it is complete."""
    path = scratch_folder(spark, "frames")
    frames.emit_frames(
        create_backlog_run(spark), table_path(tables, "live_samples"), to_table(path)
    ).awaitTermination()
    return spark.read.schema(
        ", ".join([_FRAME_COLUMNS, *(f"{name} array<double>" for name in CHANNELS)])
    ).parquet(path)


def stream_unfinished_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frames still incomplete one minute after their first sample, due to late or missing samples."""
    path = scratch_folder(spark, "progress")
    frames.track_progress(
        create_backlog_run(spark), table_path(tables, "live_samples"), path
    ).awaitTermination()
    return frames.unfinished_frames(spark, path)


def stream_samples_to_verdicts(
    spark: SparkSession, tables: str, model_name: str = ANALYSIS_MODEL
) -> DataFrame:
    """Assemble live samples into frames and score them in a single streaming query."""
    model = load_stored_model(spark, tables, model_name)
    path = scratch_folder(spark, "verdicts")
    source = table_path(tables, "live_samples")
    frames.score_samples(
        create_backlog_run(spark), source, model, to_table(path)
    ).awaitTermination()
    return spark.read.schema(
        f"{_FRAME_COLUMNS}, probability double, prediction int"
    ).parquet(path)
