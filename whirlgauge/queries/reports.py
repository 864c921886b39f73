"""Queries that report evaluation metrics for the stored models and the logged training runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from whirlgauge.functions.names import EVALUATION
from whirlgauge.functions.spectra import CONCAT
from whirlgauge.models.registry import Registry
from whirlgauge.operators import evaluation
from whirlgauge.operators.evaluation import PAIR_FACTORS, SUBSET_FACTORS
from whirlgauge.operators.framing import labelled_frames
from whirlgauge.operators.history import best_epochs, rank_depths
from whirlgauge.operators.scoring import score_with_all_models
from whirlgauge.session import checkpoint
from whirlgauge.sources.tables import read_samples, read_table


def evaluate_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Return each usable `concat` model's accuracy on the five evaluation subsets, and their average."""
    return evaluation.accuracy_matrix(
        evaluation.subset_accuracy(_evaluation_scores(spark, tables, CONCAT))
    )


def accuracy_by_unbalance(
    spark: SparkSession, tables: str, factors: Mapping[int, int] = SUBSET_FACTORS
) -> DataFrame:
    """Return each `concat` model's accuracy per evaluation subset, with the subset's unbalance factor."""
    return evaluation.subset_accuracy(
        _evaluation_scores(spark, tables, CONCAT), factors
    ).drop("hidden_layers")


def pairwise_accuracy(
    spark: SparkSession, tables: str, factors: Mapping[int, int] = PAIR_FACTORS
) -> DataFrame:
    """Return each `concat` model's accuracy on the balanced class versus each unbalance level."""
    return evaluation.pair_accuracy(
        _evaluation_scores(spark, tables, CONCAT), factors
    ).drop("hidden_layers")


def model_mean_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Return each `concat` model's mean accuracy over classes and over pairs, with its chart caption."""
    scores = checkpoint(_evaluation_scores(spark, tables, CONCAT))
    class_accuracy = evaluation.mean_accuracy(
        evaluation.subset_accuracy(scores), "classes"
    )
    return class_accuracy.union(
        evaluation.mean_accuracy(evaluation.pair_accuracy(scores), "pairs")
    )


def recording_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's accuracy per evaluation recording, since equal-sized subsets can mix recordings."""
    return evaluation.accuracy_by(
        _evaluation_scores(spark, tables), "recording", "level"
    )


def accuracy_by_speed(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's accuracy by unbalance level and shaft speed band."""
    scores = _evaluation_scores(spark, tables, with_speed=True)
    return evaluation.accuracy_by(scores, "level", evaluation.speed_band()).drop(
        "n_unbalanced"
    )


def validation_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's mean cross-entropy on the development and on the evaluation recordings."""
    scores = score_with_all_models(
        labelled_frames(read_samples(spark, tables)),
        Registry.from_tables(spark, tables),
    )
    return evaluation.mean_loss(scores, "purpose")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count false positives and false negatives per threshold, since class imbalance inflates plain accuracy."""
    return evaluation.confusion_by_threshold(_evaluation_scores(spark, tables))


def auc_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's ROC AUC for each unbalance level versus the balanced class."""
    return evaluation.area_under_curve(_evaluation_scores(spark, tables))


def layout_mismatch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the impact of feeding interleaved features to a model trained on scaled, concatenated spectra."""
    frames = labelled_frames(read_samples(spark, tables), EVALUATION)
    return evaluation.evaluate_layout_mismatch(
        frames, Registry.from_tables(spark, tables)
    )


def best_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each logged run and network depth."""
    return best_epochs(read_table(spark, tables, "training_log"))


def depth_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Compare network depths across all logged sweeps."""
    return rank_depths(read_table(spark, tables, "training_log"))


def _evaluation_scores(
    spark: SparkSession, tables: str, layout: str | None = None, **options: bool
) -> DataFrame:
    registry = Registry.from_tables(spark, tables)
    frames = labelled_frames(read_samples(spark, tables), EVALUATION, **options)
    return score_with_all_models(
        frames, registry.of_layout(layout) if layout else registry
    )
