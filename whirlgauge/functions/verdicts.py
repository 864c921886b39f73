"""Derive probabilities, predictions, losses and report legend labels from model output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BALANCED, UNBALANCED, FAILED = 0, 1, -1
THRESHOLD = 0.5

# Mean accuracies within this tolerance of a rounding tie are treated as an exact tie.
TIE_TOLERANCE = 1e-9


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def meets_threshold(chance: Column, threshold: Column | float) -> Column:
    """Return `chance >= threshold`, but false for NaN, which Spark orders above any threshold."""
    return F.nanvl(chance, F.lit(-1.0)) >= threshold


def prediction(chance: Column, threshold: float = THRESHOLD) -> Column:
    """Return `UNBALANCED` at or above the threshold, else `BALANCED`; `FAILED` if the probability is null."""
    return F.coalesce(meets_threshold(chance, threshold).cast("int"), F.lit(FAILED))


def prediction_columns(logit: Column) -> dict[str, Column]:
    prob = probability(logit)
    return {"probability": prob, "prediction": prediction(prob)}


def cross_entropy(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy from the logit, so that it stays finite even for extreme predictions."""
    return F.greatest(logit, F.lit(0.0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))


def format_legend_label(hidden_layers: Column, percent: Column) -> Column:
    """A chart legend such as `2 hidden FC layers, mean: 92.7%`. Ties go to the even digit, in any locale."""
    midpoint = (F.floor(percent * 10) + 0.5) / 10
    snapped_percent = F.when(
        F.abs(percent - midpoint) <= TIE_TOLERANCE, midpoint
    ).otherwise(percent)
    percent_str = F.bround(snapped_percent.cast("decimal(20,12)"), 1).cast("string")
    return F.format_string(
        "%s hidden FC layers, mean: %s%%", hidden_layers.cast("string"), percent_str
    )
