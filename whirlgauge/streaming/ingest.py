"""Streaming ingestion of recording files from a watched folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from whirlgauge.plans.ingest import load_text, sample_table
from whirlgauge.sources.csv_files import scan_text, unreadable_names
from whirlgauge.streaming.running import StreamRun, to_foreach_batch

log = logging.getLogger(__name__)


def watch_folder(run: StreamRun, source: str, destination: str) -> StreamingQuery:
    """Ingest each new recording in `source` once, using the same rules as batch ingestion.

    A recording must be moved into the folder atomically. Each batch reads all new files regardless of the rate limit,
    because the parts of a recording must be numbered together. Files that Spark cannot read because of their names are
    logged as errors at startup and on every batch; they do not block other files.
    """
    table = sample_table(run.spark, destination)

    def log_unreadable_files() -> None:
        if error_msg := unreadable_names(run.spark, source):
            log.error(error_msg)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        log_unreadable_files()
        load_text(batch_df, source, table)

    log_unreadable_files()
    return run.start(
        scan_text(run.spark, source, as_stream=True), to_foreach_batch(load_batch)
    )
