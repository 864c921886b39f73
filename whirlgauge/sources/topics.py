"""Frame message topics, backed by either Kafka or a folder of Parquet files that emulates it.

Both accept records with `msg_key`, `msg_value` and a `headers` map, and return them with `partition_no`,
`offset_no` and `kafka_timestamp` added, so jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.session import (
    BATCH_BY_BYTES,
    configure_for_messages,
    set_arrow_batch_limits,
)
from whirlgauge.sources.files import list_visible_names, exists, touch, write_atomically
from whirlgauge.sources.tables import SCHEMAS, stream_files

TOPIC_NAME = "sensor-data"
MAX_MESSAGE_BYTES = 1_048_576

# Default Kafka producer options, which callers can override.
PRODUCER_DEFAULTS = {
    "kafka.compression.type": "snappy",
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "32768",
    "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
}

# Default Kafka source options. The limit splits a hot partition across tasks without dropping or delaying messages.
CONSUMER_DEFAULTS = {"includeHeaders": "true", "maxRecordsPerPartition": "256"}

MESSAGE_SCHEMA = f"{SCHEMAS['frame_messages']}, headers map<string, string>"

# By default, Parquet buffers 100 messages before its first page size check.
MESSAGE_FILE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "2",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options`, including security settings, are passed through."""

    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def send(self, records: DataFrame, delivery_id: str) -> None:
        """Send records at least once. The `delivery` header lets consumers detect duplicates caused by retries."""
        kafka_df = records.withColumn("delivery", F.lit(delivery_id)).selectExpr(
            "msg_key AS key",
            "msg_value AS value",
            "map_entries(CAST(map_concat(headers, map('delivery', delivery)) AS MAP<STRING, BINARY>)) AS headers",
        )
        self._connect(kafka_df.write, {**PRODUCER_DEFAULTS, "topic": self.name}).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        set_arrow_batch_limits(spark, BATCH_BY_BYTES)
        return self._messages(spark.read, {})

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        batch_size: int | None,
        only_new: bool,
    ) -> DataFrame:
        """Stream up to `batch_size` messages per batch. `only_new` skips messages that predate the first start."""
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        starting_offsets = {"startingOffsets": "latest" if only_new else "earliest"}
        return self._messages(spark.readStream, {**starting_offsets, **rate_limit})

    def _messages(self, reader, defaults: Mapping[str, str]) -> DataFrame:
        records = self._connect(
            reader, {**CONSUMER_DEFAULTS, "subscribe": self.name, **defaults}
        ).load()
        # Kafka allows duplicate header keys but a map does not, so keep the first occurrence.
        unique_headers = "filter(headers, (header, place) -> array_position(headers.key, header.key) = place + 1)"
        return records.selectExpr(
            "bigint(partition) AS partition_no",
            "offset AS offset_no",
            "timestamp AS kafka_timestamp",
            "key AS msg_key",
            "value AS msg_value",
            f"CAST(map_from_entries({unique_headers}) AS MAP<STRING, STRING>) AS headers",
        )

    def _connect(self, reader_or_writer, defaults: Mapping[str, str]):
        options = {**defaults, **self.options, "kafka.bootstrap.servers": self.servers}
        return reader_or_writer.format(self.connector).options(**options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by any Parquet file or folder with the message columns, such as a Kafka topic archive.

    Streams read whole files, so a batch size limit must be at least `messages_per_file`.
    """

    path: str
    messages_per_file: int = 4096

    def send(self, records: DataFrame, delivery_id: str) -> None:
        """Send records exactly once: each delivery is committed atomically, or skipped if it already exists.

        Each write task acts as one topic partition, and offsets increase across deliveries.
        """
        spark = records.sparkSession
        deliveries = list_visible_names(spark, self.path)
        if any(name.partition("-")[2] == delivery_id for name in deliveries):
            return
        messages = records.selectExpr(
            "bigint(spark_partition_id()) AS partition_no",
            f"shiftleft({len(deliveries)}L, 33) + monotonically_increasing_id() % {2**33} AS offset_no",
            "current_timestamp() AS kafka_timestamp",
            "msg_key",
            "msg_value",
            "headers",
        )
        writer = messages.write.options(
            maxRecordsPerFile=self.messages_per_file, **MESSAGE_FILE_OPTIONS
        )
        write_atomically(
            spark, self.path, f"{len(deliveries):08d}-{delivery_id}", writer.parquet
        )

    def read(self, spark: SparkSession) -> DataFrame:
        set_arrow_batch_limits(spark, BATCH_BY_BYTES)
        return (
            configure_for_messages(spark)
            .read.schema(MESSAGE_SCHEMA)
            .parquet(str(self.path), recursiveFileLookup=True)
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        batch_size: int | None,
        only_new: bool,
    ) -> DataFrame:
        """Stream up to `batch_size` messages per batch. `only_new` skips files that predate the first start."""
        if batch_size and batch_size < self.messages_per_file:
            raise ValueError(
                f"files of {self.messages_per_file} cannot be read {batch_size} messages at a time"
            )
        if only_new:
            self._skip_history(spark, checkpoint)
        n_files = batch_size and batch_size // self.messages_per_file
        messages = stream_files(
            configure_for_messages(spark), str(self.path), MESSAGE_SCHEMA, n_files
        )
        if not batch_size:
            return messages
        error_msg = F.format_string(
            f"%s has more than {self.messages_per_file} messages", "_metadata.file_path"
        )
        return messages.filter(
            F.assert_true(
                F.col("_metadata.row_index") < self.messages_per_file, error_msg
            ).isNull()
        )

    def _skip_history(self, spark: SparkSession, checkpoint: str) -> None:
        """Mark all existing files as processed in a new checkpoint by running a single no-op batch."""
        marker = f"{checkpoint}/history-skipped"
        if not exists(spark, marker):
            writer = stream_files(
                spark, str(self.path), MESSAGE_SCHEMA
            ).writeStream.foreachBatch(lambda *_: None)
            writer.trigger(availableNow=True).start(
                checkpointLocation=str(checkpoint)
            ).awaitTermination()
            touch(spark, marker)


Topic = KafkaTopic | FolderTopic
