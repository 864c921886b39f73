"""Streaming summary tables: per-minute counts, latest predictions, alarms and duplicate frames.

Messages can arrive arbitrarily late, so no watermark is applied. Each batch is partially aggregated before the
shuffle, and only changed rows are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whirlgauge.functions.verdicts import BALANCED, FAILED, UNBALANCED
from whirlgauge.models.model import Model
from whirlgauge.operators.intervals import merge_intervals, merge_intervals_by_key
from whirlgauge.operators.messages import INVALID_STATUSES, OK
from whirlgauge.operators.scoring import predict_lenient, predict_strict
from whirlgauge.session import cached
from whirlgauge.sources.stored import KeyedTable
from whirlgauge.sources.topics import Topic
from whirlgauge.streaming.running import StreamRun, to_foreach_batch, to_keyed_table

ALARM_GAP_SECONDS = 10

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_ALARM_KEY = ["partition_no", "hour"]
_ALARM_AGGREGATIONS = {"n_messages": F.sum, "probability": F.sum}


def minute_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    count_columns = ", ".join(
        f"n_{name} bigint"
        for name in ("messages", "balanced", "unbalanced", "failed", "broken")
    )
    return KeyedTable(
        spark, path, f"window_start timestamp, {count_columns}", ("window_start",)
    )


def count_by_minute(
    run: StreamRun, topic: Topic, model: Model | None, path: str
) -> StreamingQuery:
    """Maintain `minute_counts_table`: prediction and invalid message counts per UTC minute, across all partitions."""
    by_minute = predict_lenient(run.subscribe(topic), model).groupBy(
        F.window("kafka_timestamp", "1 minute")
    )
    counts = by_minute.agg(
        F.expr("count(*) AS n_messages"),
        F.expr(f"count_if(prediction = {BALANCED}) AS n_balanced"),
        F.expr(f"count_if(prediction = {UNBALANCED}) AS n_unbalanced"),
        F.expr(f"count_if(prediction = {FAILED}) AS n_failed"),
        F.count_if(F.col("status").isin(*INVALID_STATUSES)).alias("n_broken"),
    )
    summary_df = counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
    return run.start(summary_df, to_keyed_table(minute_counts_table(run.spark, path)))


def latest_prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    latest_columns = "offset_no bigint, kafka_timestamp timestamp, prediction int"
    schema = (
        f"partition_no bigint, {latest_columns}, n_messages bigint, n_unbalanced bigint"
    )
    return KeyedTable(spark, path, schema, ("partition_no",))


def track_latest(
    run: StreamRun, topic: Topic, model: Model | None, path: str
) -> StreamingQuery:
    """Maintain `latest_prediction_table`: the latest prediction and running counts of valid frames per partition."""
    agg_exprs = [
        "max(struct(kafka_timestamp, offset_no, prediction)) AS newest",
        "count(*) AS n_messages",
        f"count_if(prediction = {UNBALANCED}) AS n_unbalanced",
    ]
    valid_df = predict_strict(run.subscribe(topic), model).filter(f"status = '{OK}'")
    summary_df = (
        valid_df.groupBy("partition_no")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("* EXCEPT (newest)", "newest.*")
    )
    return run.start(
        summary_df, to_keyed_table(latest_prediction_table(run.spark, path))
    )


def duplicates_table(spark: SparkSession, path: str) -> KeyedTable:
    first_seen_columns = "partition_no bigint, offset_no bigint, first_at timestamp"
    return KeyedTable(
        spark,
        path,
        f"digest binary, {first_seen_columns}, last_at timestamp, n_copies bigint",
        ("digest",),
    )


def track_duplicates(run: StreamRun, topic: Topic, path: str) -> StreamingQuery:
    """Maintain `duplicates_table`: the first occurrence and occurrence count of each distinct payload.

    Payloads are grouped by SHA-256 digest, so only 32 bytes per payload are shuffled and kept in state.
    """
    agg_exprs = [
        "min(struct(kafka_timestamp AS first_at, partition_no, offset_no)) AS original",
        "max(kafka_timestamp) AS last_at",
        "count(*) AS n_copies",
    ]
    non_empty_df = run.subscribe(topic).filter("length(msg_value) > 0")
    by_digest = non_empty_df.groupBy(F.expr("unhex(sha2(msg_value, 256)) AS digest"))
    summary_df = by_digest.agg(*map(F.expr, agg_exprs)).selectExpr(
        "* EXCEPT (original)", "original.*"
    )
    return run.start(summary_df, to_keyed_table(duplicates_table(run.spark, path)))


def track_alarms(
    run: StreamRun,
    topic: Topic,
    model: Model | None,
    path: str,
    gap_seconds: int = ALARM_GAP_SECONDS,
) -> StreamingQuery:
    """Incrementally merge unbalanced predictions for valid frames into alarms; see `read_alarms`.

    Spark's session windows would either drop late messages or rewrite all alarms after each batch.
    """
    unbalanced_df = predict_strict(run.subscribe(topic), model).filter(
        f"prediction = {UNBALANCED}"
    )
    predictions = unbalanced_df.select("partition_no", "kafka_timestamp", "probability")
    return run.start(
        predictions,
        to_foreach_batch(
            lambda batch_df, batch_id: merge_alarms(
                batch_df, path, batch_id, gap_seconds
            )
        ),
    )


def merge_alarms(
    predictions: DataFrame,
    path: str,
    version: int,
    gap_seconds: int = ALARM_GAP_SECONDS,
) -> None:
    """Extend, merge or create alarm intervals from new predictions.

    Alarms are keyed by partition and hour, and only hours with new predictions are rewritten. Predictions are
    pre-aggregated into buckets of `gap_seconds`, so an hour has at most a few hundred intervals regardless of volume.
    """
    table = _alarm_table(predictions.sparkSession, path)
    gap_micros = gap_seconds * _MICROS_PER_SECOND
    events = predictions.selectExpr(
        "partition_no", "unix_micros(kafka_timestamp) AS at", "probability"
    )
    bucketed_df = events.selectExpr(
        "*",
        f"at - pmod(at, {_MICROS_PER_HOUR}) AS hour",
        f"at - pmod(at, {gap_micros}) AS slot",
    )
    agg_exprs = [
        "min(at) AS start",
        "max(at) AS `end`",
        "count(*) AS n_messages",
        "sum(probability) AS probability",
    ]
    with cached(
        bucketed_df.groupBy(*_ALARM_KEY, "slot")
        .agg(*map(F.expr, agg_exprs))
        .drop("slot")
    ) as new_df:
        # The hour range filter is pushed down to the scan, which skips files outside the range.
        in_range_df = table.read().filter(
            F.col("hour").between(*new_df.agg(F.min("hour"), F.max("hour")).first())
        )
        existing_df = in_range_df.join(new_df, _ALARM_KEY, "semi").select(
            *_ALARM_KEY, F.inline("alarms")
        )
        merged_df = merge_intervals_by_key(
            new_df.unionByName(existing_df), _ALARM_KEY, gap_micros, _ALARM_AGGREGATIONS
        )
        alarms = F.collect_list(F.struct("start", "end", *_ALARM_AGGREGATIONS))
        table.upsert(
            merged_df.groupBy(*_ALARM_KEY).agg(alarms.alias("alarms")), version
        )


def read_alarms(
    spark: SparkSession, path: str, gap_seconds: int = ALARM_GAP_SECONDS
) -> DataFrame:
    """Return open and closed alarms: per-partition sessions of unbalanced predictions at most `gap_seconds` apart."""
    intervals = (
        _alarm_table(spark, path).read().select("partition_no", F.inline("alarms"))
    )
    return merge_intervals(
        intervals,
        ["partition_no"],
        gap_seconds * _MICROS_PER_SECOND,
        _ALARM_AGGREGATIONS,
        span=24 * _MICROS_PER_HOUR,
    ).selectExpr(
        "partition_no",
        "timestamp_micros(start) AS started_at",
        "timestamp_micros(`end`) AS ended_at",
        "n_messages",
        "probability / n_messages AS mean_probability",
    )


def _alarm_table(spark: SparkSession, path: str) -> KeyedTable:
    alarm_type = (
        "struct<start: bigint, end: bigint, n_messages: bigint, probability: double>"
    )
    return KeyedTable(
        spark,
        path,
        f"partition_no bigint, hour bigint, alarms array<{alarm_type}>",
        tuple(_ALARM_KEY),
    )
