"""Trigger, checkpoint and sink configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from whirlgauge.session import apply_defaults, scratch_folder
from whirlgauge.sources.files import qualify_path
from whirlgauge.sources.stored import KeyedTable
from whirlgauge.sources.tables import SCHEMAS, stream_files
from whirlgauge.sources.topics import Topic

Sink = Callable[[DataFrame], DataStreamWriter]

CONSOLE_ROWS = 20

# For streams with many small batches. By default Spark rewrites the entire file source log every ten batches.
RATE_LIMITED_DEFAULTS = {"spark.sql.streaming.fileSource.log.compactInterval": "200"}

# On a mounted file system, Spark's default checkpoint file rename spawns several processes, three times per batch.
MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings. `per_batch` caps the messages or sample files per batch; None means no limit.

    The query triggers every `interval_seconds` until stopped. With `until_caught_up`, it processes the data available
    at startup as fast as possible and then terminates.
    """

    per_batch: int | None = 1
    interval_seconds: float = 1.0
    until_caught_up: bool = False


LIVE = Pace()
BACKLOG = Pace(per_batch=None, until_caught_up=True)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a query. Restarting with the same `checkpoint` resumes it."""

    spark: SparkSession
    checkpoint: str
    pace: Pace = LIVE

    def subscribe(self, topic: Topic, only_new: bool = False) -> DataFrame:
        return topic.subscribe(
            self.spark, self.checkpoint, self.pace.per_batch, only_new
        )

    def follow_samples(self, path: str) -> DataFrame:
        """Stream individual samples from the Parquet files that a gateway writes to `path`."""
        return stream_files(
            self.spark, str(path), SCHEMAS["live_samples"], self.pace.per_batch
        )

    def start(self, df: DataFrame, sink: Sink) -> StreamingQuery:
        if self.pace.per_batch:
            apply_defaults(self.spark, RATE_LIMITED_DEFAULTS)
            if qualify_path(self.spark, self.checkpoint).startswith("file:"):
                apply_defaults(self.spark, MOUNTED_CHECKPOINT_DEFAULTS)
        writer = sink(df).option("checkpointLocation", str(self.checkpoint))
        if self.pace.until_caught_up:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{int(self.pace.interval_seconds * 1000)} milliseconds"
        ).start()


def create_backlog_run(spark: SparkSession) -> StreamRun:
    """Create a run with a fresh checkpoint that processes all available data and then terminates."""
    return StreamRun(spark, scratch_folder(spark, "stream"), BACKLOG)


def to_table(path: str) -> Sink:
    """Return a sink that appends to a Parquet table with exactly-once semantics."""
    return to_format("parquet", path=str(path))


def to_console(n_rows: int = CONSOLE_ROWS) -> Sink:
    return to_format("console", "update", numRows=n_rows, truncate=False)


def to_format(format_name: str, output_mode: str = "append", **options) -> Sink:
    """Return a sink for any of Spark's built-in formats."""
    return (
        lambda df: df.writeStream.format(format_name)
        .outputMode(output_mode)
        .options(**options)
    )


def to_keyed_table(table: KeyedTable) -> Sink:
    """Return an idempotent sink that upserts each batch's changed rows into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The rows are already written, but the batch must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return to_foreach_batch(upsert_batch, "update")


def to_foreach_batch(
    handler: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> Sink:
    """Return a sink that passes each batch and its ID to `handler`, which must tolerate a replay of the last batch."""
    return lambda df: df.writeStream.outputMode(output_mode).foreachBatch(handler)
