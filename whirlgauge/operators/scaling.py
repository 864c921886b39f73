"""Robust scaling: subtract each feature's median and divide by its 5th to 95th percentile range.

MLlib's `RobustScaler` is not used because it does not interpolate, and it maps features with a zero quantile range
to zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from whirlgauge.functions.signals import (
    nondeterministic_arrow_udf,
    from_lists,
    to_lists,
)
from whirlgauge.models.model import Scaler
from whirlgauge.operators.quantiles import exact_quantiles, sketched_quantiles

QUANTILE_LEVELS = (0.05, 0.5, 0.95)

# A range below ten machine epsilons is treated as rounding error, and the feature is left unscaled.
MIN_SCALE = 2.22e-15

STATISTICS_SCHEMA = (
    "bin_no int, n_frames bigint, q05 double, center double, q95 double, scale double"
)


def fit_statistics(
    features_df: DataFrame, n_rows: int | None = None, column: str = "features"
) -> DataFrame:
    """Compute exact scaling statistics per bin. `features_df` is read more than once, so it should be persisted."""
    return _quantiles_to_statistics(
        exact_quantiles(
            features_df,
            column,
            QUANTILE_LEVELS,
            features_df.count() if n_rows is None else n_rows,
        )
    )


def sketch_statistics(
    features_df: DataFrame, accuracy: int = 10_000, column: str = "features"
) -> DataFrame:
    """Approximate `fit_statistics` in a single pass, with a relative rank error of at most `1 / accuracy`."""
    return _quantiles_to_statistics(
        sketched_quantiles(features_df, column, QUANTILE_LEVELS, accuracy)
    )


def save_statistics(statistics_df: DataFrame, path: str) -> DataFrame:
    """Write the statistics as Parquet to a new directory and return a DataFrame that reads from it."""
    statistics_df.write.parquet(path)
    return read_statistics(statistics_df.sparkSession, path)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATISTICS_SCHEMA).parquet(path)


def to_scaler(statistics_df: DataFrame) -> Scaler | None:
    """Collect the statistics (one row per feature) into a `Scaler`. Return None if they were fitted on no frames."""
    table = (
        statistics_df.select("bin_no", "center", "scale").toArrow().sort_by("bin_no")
    )
    return (
        Scaler(table["center"].to_numpy(), table["scale"].to_numpy())
        if len(table)
        else None
    )


def scale_features(features: Column | str, scaler: Scaler) -> Column:
    """Scale a column of feature vectors without clipping."""
    n_features = len(scaler.centers)
    return nondeterministic_arrow_udf(
        lambda vectors: to_lists(scaler.apply(from_lists(vectors, n_features))),
        "array<double>",
    )(features)


def _quantiles_to_statistics(quantiles_df: DataFrame) -> DataFrame:
    range_expr = "quantiles[2] - quantiles[0]"
    return quantiles_df.selectExpr(
        "bin_no",
        "n_rows AS n_frames",
        "quantiles[0] AS q05",
        "quantiles[1] AS center",
        "quantiles[2] AS q95",
        f"if({range_expr} < {MIN_SCALE}, 1D, {range_expr}) AS scale",
    )
