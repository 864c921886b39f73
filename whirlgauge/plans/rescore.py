"""Keep a stored prediction table in sync with the message archive and the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.models.model import Model
from whirlgauge.operators.scoring import predict_lenient
from whirlgauge.session import checkpoint
from whirlgauge.sources.stored import KeyedTable
from whirlgauge.spec import MESSAGE_KEY

_SCHEMA = (
    "partition_no bigint, offset_no bigint, kafka_timestamp timestamp, prediction int, old_prediction int, "
    "merge_action string, model_name string"
)


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the prediction table, with one row per message and the name of the model that scored it.

    `merge_action` is `unchanged` for rows from the initial load, and `inserted` or `updated` for rows from a merge.
    """
    return KeyedTable(spark, path, _SCHEMA, MESSAGE_KEY)


def store_predictions(
    messages: DataFrame, model: Model | None, model_name: str, path: str
) -> None:
    """Initialise the table at `path` with the model's predictions."""
    audit_cols = {
        "old_prediction": F.col("prediction"),
        "merge_action": F.lit("unchanged"),
    }
    prediction_table(messages.sparkSession, path).upsert(
        _score_messages(messages, model, model_name).withColumns(audit_cols), 0
    )


def rescore(
    messages: DataFrame, model: Model | None, model_name: str, path: str
) -> DataFrame:
    """Upsert the model's predictions into the table at `path`, and return the table.

    Only new and changed predictions are written, so repeating a merge is a no-op.
    """
    table = prediction_table(messages.sparkSession, path)
    existing = table.read().selectExpr(*MESSAGE_KEY, "prediction AS old_prediction")
    joined = _score_messages(messages, model, model_name).join(
        existing, list(MESSAGE_KEY), "left"
    )
    changes = checkpoint(joined.filter("prediction IS DISTINCT FROM old_prediction"))
    if not changes.isEmpty():
        action = F.expr("if(old_prediction IS NULL, 'inserted', 'updated')")
        table.upsert(
            changes.withColumn("merge_action", action), table.last_version() + 1
        )
    return table.read()


def _score_messages(
    messages: DataFrame, model: Model | None, model_name: str
) -> DataFrame:
    predictions = predict_lenient(messages, model)
    return predictions.select(
        *MESSAGE_KEY,
        "kafka_timestamp",
        "prediction",
        F.lit(model_name).alias("model_name")
    )
