"""Queries that validate the stored models and use them to score stored frames and archived messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.models.registry import ANALYSIS_MODEL, Registry
from whirlgauge.operators.diagnostics import find_unbalance_episodes, majority_vote
from whirlgauge.operators.evaluation import pairwise_agreement
from whirlgauge.operators.framing import clean_frames, split_into_frames
from whirlgauge.operators.scoring import (
    score_with_all_models,
    predict_with_all_models,
    with_prediction,
)
from whirlgauge.queries.steps import load_stored_model
from whirlgauge.session import scratch_folder
from whirlgauge.sources.tables import read_messages, read_samples
from whirlgauge.spec import FRAME_KEY, MESSAGE_KEY


def model_save_load(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every model, save and reload the usable ones, and return a fingerprint of each reloaded model."""
    registry = Registry.from_tables(spark, tables)
    folder = scratch_folder(spark, "models")
    registry.usable().save(folder)
    reloaded = Registry.from_folder(spark, folder).usable()
    return (
        registry.statuses()
        .drop("n_parameters")
        .join(reloaded.weight_totals(), "model_name", "left")
    )


def score_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Score every clean frame with every usable model, using the feature layout each model was trained on."""
    scores = score_with_all_models(
        clean_frames(read_samples(spark, tables)), Registry.from_tables(spark, tables)
    )
    return scores.select("model_name", *FRAME_KEY, "probability", "prediction")


def predict_with_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """Score every message with every stored model, returning -1 and a reason if the model or message is invalid."""
    return predict_with_all_models(
        read_messages(spark, tables), Registry.from_tables(spark, tables)
    )


def model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairwise model agreement on live traffic, for review before replacing one model with another."""
    return pairwise_agreement(
        predict_with_sentinel(spark, tables).filter("outcome = 'scored'"), MESSAGE_KEY
    )


def recording_verdicts(
    spark: SparkSession, tables: str, model_name: str = ANALYSIS_MODEL
) -> DataFrame:
    """Classify each recording, labelled or not, by majority vote over its clean frames."""
    model = load_stored_model(spark, tables, model_name)
    frames = split_into_frames(read_samples(spark, tables))
    return majority_vote(
        with_prediction(frames, model, [F.expr("if(is_clean, signal, NULL)")])
    )


def unbalance_episodes(
    spark: SparkSession, tables: str, model_name: str = ANALYSIS_MODEL
) -> DataFrame:
    """Return the runs of consecutive frames classified as unbalanced in each recording."""
    model = load_stored_model(spark, tables, model_name)
    return find_unbalance_episodes(
        with_prediction(clean_frames(read_samples(spark, tables)), model)
    )
