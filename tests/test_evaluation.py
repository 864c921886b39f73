"""Test the evaluation reports on hand-written scores."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from whirlgauge.functions.verdicts import prediction_columns
from whirlgauge.operators import evaluation
from whirlgauge.session import create_small_df

SCORES_SCHEMA = "model_name string, hidden_layers long, recording string, frame_id long, level int, label int, logit double"


def make_scores_df(spark, logits_by_level: dict[int, list[float]]):
    rows = [
        ("m", 2, f"{level}E", frame_id, level, int(level > 0), logit)
        for level, logits in logits_by_level.items()
        for frame_id, logit in enumerate(logits)
    ]
    return create_small_df(spark, SCORES_SCHEMA, rows).withColumns(
        prediction_columns(F.col("logit"))
    )


def test_pair_accuracy_pools_frames_and_uses_given_factors(spark):
    logits = {0: [-1] * 8 + [1] * 2, 1: [1] * 27 + [-1] * 3, 3: [1] * 10}
    pairs_df = evaluation.pair_accuracy(make_scores_df(spark, logits), {1: 45})
    assert_same_rows(
        pairs_df,
        [("m", 2, 1, "0E+1E", 45, 40, 0.875), ("m", 2, 3, "0E+3E", None, 20, 0.9)],
    )


def test_metrics_are_empty_or_null_without_negative_class(spark):
    positives_df = make_scores_df(spark, {2: [1, -1]})
    assert evaluation.pair_accuracy(positives_df).isEmpty()
    assert evaluation.area_under_curve(positives_df).isEmpty()
    assert_same_rows(
        evaluation.confusion_by_threshold(positives_df, [50]),
        [("m", 50, 1, 1, 0, 0, None)],
    )


def test_auc_ranks_by_logit_and_counts_ties_as_half(spark):
    auc_df = evaluation.area_under_curve(
        make_scores_df(spark, {0: [0.0, 50, 50], 1: [-0.0, 50], 4: [51, 900]})
    )
    assert_same_rows(auc_df, [("m", 1, 3, 2, 2.5 / 6), ("m", 4, 3, 2, 1.0)])


def test_probability_equal_to_threshold_is_predicted_positive(spark):
    confusion_df = evaluation.confusion_by_threshold(
        make_scores_df(spark, {0: [0, -9], 1: [0]}), [55, 50]
    )
    assert_same_rows(
        confusion_df, [("m", 50, 1, 0, 1, 1, 0.75), ("m", 55, 0, 1, 0, 2, 0.5)]
    )


def test_mean_accuracy_is_unweighted(spark):
    rows = [("m", 2, accuracy) for accuracy in (0.5, 0.75, 1.0, 1.0)]
    accuracies_df = create_small_df(
        spark, "model_name string, hidden_layers long, accuracy double", rows
    )
    means_df = evaluation.mean_accuracy(accuracies_df, "pairs")
    assert_same_rows(
        means_df, [("m", "pairs", 2, 81.25, "2 hidden FC layers, mean: 81.2%")]
    )
