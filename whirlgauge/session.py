"""SparkSession configuration, the shared scratch folder, and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied to sessions created by this package.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and streaming micro-batches repeat the same stages. These settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Also for sessions created by this package. Each group is applied as a whole, and only if none of its keys is set.
WORKLOAD_DEFAULTS = (
    # Sensor data compresses about 35:1, so even a small file is worth splitting.
    {"spark.sql.files.openCostInBytes": "131072"},
    # Makes identical stages in different jobs generate identical code, which is compiled only once.
    {"spark.sql.codegen.useIdInClassName": "false"},
    # No row sent to Python is larger than a frame, so a row limit bounds the batch size. Spark's byte limit is checked
    # after every row, which triples the cost of transferring narrow sample rows.
    {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    },
)

# A message is about 430 KB, so Spark's default of 4096 rows per Parquet batch would need 1.7 GB per task.
MESSAGE_DEFAULTS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}

# Spark's Arrow batches can reach 64 MB, and each Python worker holds several copies. Rows no larger than a frame are
# batched by row count, which has no per-row overhead; all others are batched by byte size.
BATCH_BY_ROWS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
BATCH_BY_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

# Records the limits set by a job, to distinguish them from user-configured limits.
_APPLIED_LIMITS_SETTING = "spark.whirlgauge.arrow.ownLimits"


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for a job. Master, memory, etc. come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate(), *WORKLOAD_DEFAULTS)


def configure_for_messages(spark: SparkSession) -> SparkSession:
    """Configure a session to read messages from Parquet. Reading samples leaves the caller's session unchanged."""
    return apply_defaults(spark, MESSAGE_DEFAULTS)


def set_arrow_batch_limits(spark: SparkSession, limits: Mapping[str, str]) -> None:
    """Set a job's Arrow batch `limits`, replacing an earlier job's. User-configured limits are never overridden."""
    current_limits = {
        key: value for key in BATCH_BY_ROWS if (value := spark.conf.get(key, None))
    }
    if current_limits and str(current_limits) != spark.conf.get(
        _APPLIED_LIMITS_SETTING, None
    ):
        apply_defaults(spark, BATCH_BY_BYTES)
    elif current_limits != limits:
        for key in current_limits:
            spark.conf.unset(key)
        spark.conf.set(_APPLIED_LIMITS_SETTING, str(limits))
        apply_defaults(spark, limits)


def apply_defaults(spark: SparkSession, *groups: Mapping[str, str]) -> SparkSession:
    """Apply each config group if none of its keys is set. These affect memory use and speed, never results."""
    for group in groups:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="whirlgauge-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run `func(item)` for each item in a thread pool, so their Spark jobs run concurrently on the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from a DDL schema and in-memory rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
