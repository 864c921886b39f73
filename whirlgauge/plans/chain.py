"""End-to-end pipeline: load recording files into a sample table, publish frame messages and stream predictions."""

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.models.model import Model
from whirlgauge.operators.scoring import predict_lenient
from whirlgauge.plans.ingest import load_folder
from whirlgauge.plans.publish import Publisher, with_origin
from whirlgauge.sources.topics import FolderTopic, Topic
from whirlgauge.spec import DEFAULT_FRAME_SPEC
from whirlgauge.streaming.running import BACKLOG, StreamRun, to_table

_PREDICTION_SCHEMA = "file_name string, frame_id bigint, first_id bigint, probability double, prediction int"


def run_pipeline(
    spark: SparkSession,
    source: str,
    model: Model | None,
    work_folder: str,
    topic: Topic | None = None,
) -> DataFrame:
    """Load, publish and score the recordings in `source`, and return all predictions so far, one per published frame.

    Every stage persists its state in `work_folder`, so subsequent runs are incremental.
    """
    topic = topic or FolderTopic(f"{work_folder}/topic")
    samples = load_folder(spark, source, f"{work_folder}/samples").withColumnRenamed(
        "file_name", "recording"
    )
    Publisher(
        spark,
        topic,
        f"{work_folder}/publisher",
        model.spec if model else DEFAULT_FRAME_SPEC,
    ).publish(samples)

    run = StreamRun(spark, f"{work_folder}/checkpoint", BACKLOG)
    predictions = with_origin(predict_lenient(run.subscribe(topic), model))
    output = predictions.selectExpr(
        "recording AS file_name", "frame_id", "first_id", "probability", "prediction"
    )
    run.start(output, to_table(f"{work_folder}/verdicts")).awaitTermination()
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{work_folder}/verdicts")
