"""Helpers shared by multiple queries."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.models.model import Model
from whirlgauge.models.registry import Registry
from whirlgauge.plans.ingest import copy_to_database, load_folder
from whirlgauge.session import scratch_folder
from whirlgauge.sources.csv_files import restore_files
from whirlgauge.sources.database import Database, embedded_database
from whirlgauge.sources.tables import read_table, table_path
from whirlgauge.sources.topics import FolderTopic
from whirlgauge.streaming.running import create_backlog_run
from whirlgauge.streaming.serving import serve_strictly, strict_verdict_table


def load_stored_model(spark: SparkSession, tables: str, name: str) -> Model | None:
    return Registry.from_tables(spark, tables).load(name)


def archived_topic(tables: str) -> FolderTopic:
    """Return a file-backed topic that reads the message archive in place."""
    return FolderTopic(table_path(tables, "frame_messages"))


def restore_archive(
    spark: SparkSession, tables: str, table_name: str = "csv_lines"
) -> str:
    """Restore the archived recordings as CSV files in a new scratch folder and return its path."""
    return restore_files(
        read_table(spark, tables, table_name), scratch_folder(spark, "recordings")
    )


@contextmanager
def samples_via_database(
    spark: SparkSession, tables: str, database: Database | None
) -> Iterator[DataFrame]:
    """Load the archived recordings into a database and yield all rows read back from it.

    `database` defaults to the one configured in the session, falling back to a temporary embedded database.
    """
    database = database or Database.from_session(spark)
    with nullcontext(database) if database else embedded_database(spark) as target:
        samples = load_folder(
            spark, restore_archive(spark, tables), scratch_folder(spark, "samples")
        )
        yield target.read_all(spark, copy_to_database(samples, target), as_stored=True)


def run_strict_stream(
    spark: SparkSession, tables: str, model: Model | None
) -> DataFrame:
    """Run the strict scoring stream over the message archive and return the resulting prediction table."""
    folder = scratch_folder(spark, "strict")
    serve_strictly(
        create_backlog_run(spark), archived_topic(tables), model, folder
    ).awaitTermination()
    return strict_verdict_table(spark, folder).read().drop("batch_no")
