"""Schemas and readers for the standard tables, each a `<table>.parquet` file or folder under a common parent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from whirlgauge.session import configure_for_messages
from whirlgauge.spec import MEASUREMENTS, DEFAULT_FRAME_SPEC, FrameSpec

MEASUREMENT_COLUMNS = ", ".join(f"{name} double" for name in MEASUREMENTS)
SPEC_COLUMNS = "sample_rate int, seconds double, channels array<string>"

SCHEMAS = {
    "sensor_samples": f"recording string, sample_id bigint, {MEASUREMENT_COLUMNS}",
    "live_samples": f"recording string, seq bigint, received_at timestamp, {MEASUREMENT_COLUMNS}",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "campaign_lines": "file_name string, line_no bigint, line_text string",
    "frame_messages": (
        "partition_no bigint, offset_no bigint, kafka_timestamp timestamp, msg_key binary, msg_value binary"
    ),
    "training_log": (
        "run_id bigint, hidden_layers bigint, epoch_no bigint, train_loss double, val_loss double, logged_at timestamp"
    ),
    "saved_models": (
        "model_name string, layout string, hidden_layers bigint, centers array<double>, scales array<double>"
    ),
    "model_units": "model_name string, layer_no bigint, unit_no bigint, bias float, weights array<float>",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_samples")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure_for_messages(spark), folder, "frame_messages")


def with_spec(df: DataFrame, spec: FrameSpec) -> DataFrame:
    """Add `SPEC_COLUMNS` so that readers can recover the frame spec used to produce the rows."""
    values = {
        "sample_rate": spec.sample_rate,
        "seconds": float(spec.seconds),
        "channels": list(spec.channels),
    }
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def read_spec(df: DataFrame) -> FrameSpec:
    """Return the frame spec stored by `with_spec`, or the default spec if `df` is empty."""
    specs = df.select("sample_rate", "seconds", "channels").distinct().take(2)
    if len(specs) > 1:
        raise ValueError(f"rows for different frames are stored together: {specs}")
    return (
        FrameSpec(specs[0].sample_rate, specs[0].seconds, tuple(specs[0].channels))
        if specs
        else DEFAULT_FRAME_SPEC
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those a week older than the latest."""
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at or below `path` as a stream."""
    reader = file_stream_reader(spark).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
