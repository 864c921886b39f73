"""Model evaluation metrics.

Most functions take `scores_df`: one row per model and labelled frame, as returned by `score_with_all_models` for
frames with `level`, `purpose` and `label`. Every report uses partial aggregation, so a long recording or a common
level does not cause task skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whirlgauge.functions.spectra import CONCAT, INTERLEAVED
from whirlgauge.functions.verdicts import (
    format_legend_label,
    cross_entropy,
    prediction,
    probability,
    meets_threshold,
)
from whirlgauge.models.model import Model
from whirlgauge.models.registry import Registry
from whirlgauge.operators.ordering import with_preceding_total
from whirlgauge.operators.scoring import score_in_model_groups, logits, explode_by_model
from whirlgauge.operators.splits import N_SUBSETS, STACK_ORDER, with_subset_no
from whirlgauge.session import checkpoint

# Unbalance factors, in mm g, reported for each evaluation subset and for each level paired with level 0.
SUBSET_FACTORS = {1: 0, 2: 40, 3: 80, 4: 120, 5: 140}
PAIR_FACTORS = {1: 60, 2: 80, 3: 100, 4: 140}

THRESHOLDS_PCT = tuple(range(5, 100, 5))
RPM_BAND = 200

_MODEL_KEY = ("model_name", "hidden_layers")


def accuracy_by(scores_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `n_frames`, `n_unbalanced` (predicted positives) and `accuracy`, grouped by model and `keys`."""
    agg_exprs = [
        "count(*) AS n_frames",
        "count_if(prediction = 1) AS n_unbalanced",
        "avg(int(prediction = label)) AS accuracy",
    ]
    return scores_df.groupBy("model_name", *keys).agg(*map(F.expr, agg_exprs))


def speed_band(width: int = RPM_BAND) -> Column:
    """Return a frame's `mean_rpm` rounded down to a multiple of `width`, or -1 if the shaft speed is unknown."""
    return F.expr(
        f"coalesce(try_multiply(floor(mean_rpm / {width}), {width}), -1) AS rpm_band"
    )


def subset_accuracy(
    scores_df: DataFrame, factors: Mapping[int, int] = SUBSET_FACTORS
) -> DataFrame:
    """Compute accuracy on each of the equal-sized evaluation subsets.

    Subset k is named after level k - 1, but can contain other levels because recordings differ in length. `purity`
    is the fraction of its frames that belong to level k - 1.
    """
    subsets_df = with_subset_no(
        scores_df.select(*_MODEL_KEY, *STACK_ORDER, "label", "prediction"), "model_name"
    )
    return subsets_df.groupBy(*_MODEL_KEY, "subset_no").agg(
        F.expr("concat(subset_no - 1, 'E') AS class_label"),
        _map_lookup(factors, "subset_no").alias("unbalance_factor"),
        F.expr("count(*) AS n_frames"),
        F.expr("avg(int(prediction = label)) AS accuracy"),
        F.expr("avg(int(level = subset_no - 1)) AS purity"),
    )


def accuracy_matrix(subset_accuracy_df: DataFrame) -> DataFrame:
    """Pivot `subset_accuracy` to one row per model, with `class_1` to `class_5` and their unweighted `average`."""
    class_exprs = [
        f"max(accuracy) FILTER (WHERE subset_no = {i}) AS class_{i}"
        for i in range(1, N_SUBSETS + 1)
    ]
    return subset_accuracy_df.groupBy(*_MODEL_KEY).agg(
        *map(F.expr, class_exprs), F.avg("accuracy").alias("average")
    )


def pair_accuracy(
    scores_df: DataFrame, factors: Mapping[int, int] = PAIR_FACTORS
) -> DataFrame:
    """Compute accuracy for each unbalance level, pooling its frames with the balanced (level 0) frames."""
    agg_exprs = ["count(*) AS n_frames", "count_if(prediction = label) AS n_right"]
    level_counts_df = scores_df.groupBy(*_MODEL_KEY, "level").agg(
        *map(F.expr, agg_exprs)
    )
    pooled_counts = {
        name: F.col(name)
        + F.expr(f"max(if(level = 0, {name}, NULL))").over(
            Window.partitionBy("model_name")
        )
        for name in ("n_frames", "n_right")
    }
    pairs_df = level_counts_df.withColumns(pooled_counts).filter(
        "level > 0 AND n_frames IS NOT NULL"
    )
    return pairs_df.select(
        *_MODEL_KEY,
        "level",
        F.expr("concat('0E+', level, 'E') AS pair_label"),
        _map_lookup(factors, "level").alias("unbalance_factor"),
        "n_frames",
        F.expr("n_right / n_frames AS accuracy"),
    )


def mean_accuracy(accuracy_df: DataFrame, basis: str) -> DataFrame:
    """Return each model's unweighted mean `subset_accuracy` or `pair_accuracy`, in percent, with a chart caption."""
    means_df = accuracy_df.groupBy(*_MODEL_KEY).agg(
        F.expr("100 * avg(accuracy) AS mean_pct")
    )
    legend = format_legend_label(F.col("hidden_layers"), F.col("mean_pct"))
    return means_df.select(
        "model_name",
        F.lit(basis).alias("basis"),
        "hidden_layers",
        "mean_pct",
        legend.alias("caption"),
    )


def mean_loss(scores_df: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_frames` and the mean binary cross-entropy, grouped by model and `keys`."""
    loss = F.avg(cross_entropy(F.col("logit"), F.col("label")))
    return scores_df.groupBy("model_name", *keys).agg(
        F.count("*").alias("n_frames"), loss.alias("loss")
    )


def confusion_by_threshold(
    scores_df: DataFrame, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix and balanced accuracy per model and decision threshold.

    Frames are pre-aggregated by the number of thresholds they meet, so only the counts are exploded per threshold.
    """
    thresholds = F.expr(f"array({', '.join(map(str, sorted(thresholds_pct)))})")
    n_reached = F.size(
        F.filter(
            thresholds, lambda pct: meets_threshold(F.col("probability"), pct / 100)
        )
    )
    counts_df = scores_df.groupBy(
        "model_name", "label", n_reached.alias("n_reached")
    ).count()
    agg_exprs = [
        "sum(if(label = 1 AND place < n_reached, count, 0)) AS true_pos",
        "sum(if(label = 1 AND place >= n_reached, count, 0)) AS false_neg",
        "sum(if(label = 0 AND place < n_reached, count, 0)) AS false_pos",
        "sum(if(label = 0 AND place >= n_reached, count, 0)) AS true_neg",
    ]
    balanced_accuracy = "(try_divide(true_pos, true_pos + false_neg) + try_divide(true_neg, true_neg + false_pos)) / 2"
    return (
        counts_df.select("*", F.posexplode(thresholds).alias("place", "threshold_pct"))
        .groupBy("model_name", "threshold_pct")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("balanced_accuracy", F.expr(balanced_accuracy))
    )


def area_under_curve(scores_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per model and level.

    AUC is the probability that an unbalanced frame has a higher logit than a balanced one, with ties counting half.
    To avoid a pairwise join, a running total counts the balanced frames below each distinct logit.
    """
    level_counts_df = scores_df.groupBy("model_name", "logit", "level").count()
    count_exprs = [
        "sum(if(level = 0, count, 0)) AS n_tied",
        "collect_list(struct(level, count)) AS levels",
    ]
    logit_counts_df = checkpoint(
        level_counts_df.groupBy("model_name", "logit").agg(*map(F.expr, count_exprs))
    )
    ranked_df = with_preceding_total(
        logit_counts_df, ["model_name"], ["logit"], F.col("n_tied")
    )
    auc_exprs = [
        "max(total) AS n_balanced",
        "sum(count) AS n_unbalanced",
        "least(sum(count * (preceding + n_tied / 2)) / sum(count) / max(total), 1D) AS auc",
    ]
    unbalanced_df = ranked_df.select("*", F.inline("levels")).filter(
        "level > 0 AND total > 0"
    )
    return unbalanced_df.groupBy("model_name", "level").agg(*map(F.expr, auc_exprs))


def evaluate_layout_mismatch(frames_df: DataFrame, registry: Registry) -> DataFrame:
    """Compare each `concat` model's accuracy on labelled frames using its own vs. unscaled interleaved features."""

    def score_both_layouts(frames_df: DataFrame, models: list[Model]) -> DataFrame:
        mismatched_models = [
            replace(model, layout=INTERLEAVED, scaler=None) for model in models
        ]
        scored_df = frames_df.select(
            "label",
            logits(frames_df.sparkSession, models + mismatched_models).alias("logits"),
        )
        baseline, mismatched = (
            prediction(probability(F.expr(f"logits[model_no + {offset}]")))
            for offset in (0, len(models))
        )
        return explode_by_model(scored_df, models).select(
            "model_name", "label", baseline.alias("own"), mismatched.alias("mismatched")
        )

    agg_exprs = [
        "count(*) AS n_frames",
        "avg(int(own = label)) AS own_accuracy",
        "avg(int(mismatched = label)) AS mismatched_accuracy",
        "count_if(own < mismatched) AS n_to_unbalanced",
        "count_if(own > mismatched) AS n_to_balanced",
    ]
    predictions_df = score_in_model_groups(
        frames_df, registry.of_layout(CONCAT), score_both_layouts
    )
    return predictions_df.groupBy("model_name").agg(*map(F.expr, agg_exprs))


def pairwise_agreement(scores_df: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    """Compute how often each pair of models agrees on the items identified by `item_keys`. Labels are not required.

    Items are pre-aggregated by prediction pattern. Each pair's contingency table is derived from the pattern counts,
    so its cost is independent of the number of items.
    """
    pattern = F.expr(
        "sort_array(collect_list(struct(model_name, prediction))) AS pattern"
    )
    pattern_counts_df = (
        scores_df.groupBy(*item_keys).agg(pattern).groupBy("pattern").count()
    )
    agg_exprs = [
        "sum(if(a.prediction = 1 AND b.prediction = 1, count, 0)) AS both_unbalanced",
        "sum(if(a.prediction = 0 AND b.prediction = 0, count, 0)) AS both_balanced",
        "sum(if(a.prediction > b.prediction, count, 0)) AS only_a",
        "sum(if(a.prediction < b.prediction, count, 0)) AS only_b",
        "sum(if(a.prediction = b.prediction, count, 0)) / sum(count) AS agreement",
    ]
    return (
        pattern_counts_df.selectExpr("*", "posexplode(pattern) AS (place, a)")
        .selectExpr(
            "count", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
        )
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(*map(F.expr, agg_exprs))
    )


def _map_lookup(mapping: Mapping[int, int], key_col: str) -> Column:
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, F.col(key_col))
