"""Model inference on frames and messages. FFT and inference run in one pass to avoid serialising the features."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.functions.signals import (
    PACKED,
    ROWS_PER_TILE,
    Signal,
    map_signals,
    to_lists,
)
from whirlgauge.functions.spectra import LAYOUTS
from whirlgauge.functions.verdicts import prediction_columns
from whirlgauge.models.exchange import store_array
from whirlgauge.models.model import Model
from whirlgauge.models.network import Network
from whirlgauge.models.registry import MAX_PARAMETERS, Registry
from whirlgauge.operators.messages import (
    INVALID_STATUSES,
    OK,
    VALID_STATUSES,
    decode,
    resized_signal,
    signal_or_zeros,
)
from whirlgauge.session import checkpoint
from whirlgauge.spec import MESSAGE_KEY, DEFAULT_FRAME_SPEC, FrameSpec


def logits(
    spark: SparkSession, models: Sequence[Model], signal: Signal = PACKED
) -> Column:
    """Return an array column with one float64 logit per model, each computed using that model's feature layout.

    Weights are broadcast if they total at most `MAX_PARAMETERS`, and read from the shared folder otherwise. Use
    `score_with_all_models` for an arbitrary number of models.
    """
    if not models:
        return F.expr("CAST(array() AS ARRAY<DOUBLE>)")
    return map_signals(
        _make_scorer(spark, models, LAYOUTS), "array<double>", signal, models[0].spec
    )


def logits_from_inputs(
    spark: SparkSession, models: Sequence[Model], features_col: str
) -> Column:
    """Like `logits`, but for precomputed features that already have the layout and scaling all `models` expect."""
    if not models:
        return logits(spark, models)
    models_without_scaler = [replace(model, scaler=None) for model in models]
    passthrough_layouts = dict.fromkeys(LAYOUTS, lambda vectors: vectors[:, 0])
    feature_spec = FrameSpec(models[0].spec.n_features, channels=(features_col,))
    return map_signals(
        _make_scorer(spark, models_without_scaler, passthrough_layouts),
        "array<double>",
        [features_col],
        feature_spec,
    )


def with_prediction(
    df: DataFrame, model: Model | None, signal: Signal = PACKED
) -> DataFrame:
    """Add `probability` and `prediction`, which are null and -1 if there is no model or the signal is null."""
    logit = (
        logits(df.sparkSession, [model], signal)[0]
        if model
        else F.lit(None).cast("double")
    )
    return (
        df.withColumn("_logit", logit)
        .withColumns(prediction_columns(F.col("_logit")))
        .drop("_logit")
    )


def score_with_all_models(
    df: DataFrame,
    registry: Registry,
    signal: Signal = PACKED,
    max_parameters: int = MAX_PARAMETERS,
) -> DataFrame:
    """Score the input with every usable model, returning one row per input row and model.

    Adds `model_name`, `hidden_layers`, `logit`, `probability` and `prediction`.
    """

    def score_group(df: DataFrame, models: list[Model]) -> DataFrame:
        scores = scores_from_logits(df, models, logits(df.sparkSession, models, signal))
        return scores.drop(*PACKED, *registry.spec.channels)

    return score_in_model_groups(df, registry, score_group, max_parameters)


def scores_from_logits(
    df: DataFrame, models: Sequence[Model], model_logits: Column
) -> DataFrame:
    """Expand an array with one logit per model into the output format of `score_with_all_models`."""
    exploded = explode_by_model(
        df.withColumn("logit", model_logits), models
    ).withColumn("logit", F.expr("logit[model_no]"))
    return exploded.withColumns(prediction_columns(F.col("logit"))).drop("model_no")


def score_in_model_groups(
    df: DataFrame,
    registry: Registry,
    score_fn: Callable[[DataFrame, list[Model]], DataFrame],
    max_parameters: int = MAX_PARAMETERS,
) -> DataFrame:
    """Apply `score_fn` to all usable models, in sequential groups if they do not fit in a single broadcast."""
    results = []
    for models, has_more in registry.load_groups(max_parameters):
        if has_more and not results:
            df = checkpoint(df)
        results.append(
            checkpoint(score_fn(df, models)) if has_more else score_fn(df, models)
        )
    return reduce(DataFrame.unionByName, results)


def explode_by_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Repeat each row per model, adding `model_no` (its index in `models`), `model_name` and `hidden_layers`."""
    names = F.lit([model.name for model in models]).cast("array<string>")
    depths = F.lit([model.network.hidden_layers for model in models]).cast(
        "array<bigint>"
    )
    exploded = df.select("*", F.posexplode(names).alias("model_no", "model_name"))
    return exploded.withColumn("hidden_layers", depths[F.col("model_no")])


def predict_lenient(messages: DataFrame, model: Model | None) -> DataFrame:
    """Add `status`, `probability` and `prediction`, scoring even malformed messages if a model is given.

    Signals of the wrong length are truncated or padded, and missing signals are scored as all zeros. Signals with NaN
    or infinite values get a NaN probability and are classified as balanced.
    """
    spec = model.spec if model else DEFAULT_FRAME_SPEC
    return with_prediction(decode(messages, spec), model, signal_or_zeros(spec)).drop(
        *spec.channels
    )


def predict_strict(messages: DataFrame, model: Model | None) -> DataFrame:
    """Like `predict_lenient`, but only score messages with exactly one frame of finite values; the others get -1."""
    spec = model.spec if model else DEFAULT_FRAME_SPEC
    return with_prediction(
        decode(messages, spec), model, resized_signal((OK,), spec)
    ).drop(*spec.channels)


def predict_with_all_models(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return one prediction per message and registry entry.

    `outcome` is `scored`, `bad_model` or `bad_message`; the last two have a prediction of -1.
    """
    spec = registry.spec
    decoded = decode(messages, spec).select(*MESSAGE_KEY, "status", *spec.channels)
    scored = score_with_all_models(
        decoded, registry, resized_signal(VALID_STATUSES, spec)
    )
    outcome = F.when(F.col("status").isin(*INVALID_STATUSES), "bad_message").otherwise(
        "scored"
    )
    scored = scored.select(
        "model_name",
        *MESSAGE_KEY,
        outcome.alias("outcome"),
        "probability",
        "prediction"
    )

    bad_model_names = F.lit(registry.broken_entries()).cast("array<string>")
    unscored = messages.select(
        F.explode(bad_model_names).alias("model_name"),
        *MESSAGE_KEY,
        F.lit("bad_model").alias("outcome")
    )
    return scored.unionByName(with_prediction(unscored, None))


def _make_scorer(
    spark: SparkSession, models: Sequence[Model], layouts: Mapping[str, Callable]
) -> Callable:
    networks = list(dict.fromkeys(model.network for model in models))
    fetch_networks = _broadcast_networks(spark, networks)
    model_configs = [
        (networks.index(model.network), replace(model, network=None))
        for model in models
    ]
    cached_networks = []

    def score_batch(signals: np.ndarray):
        if not cached_networks:
            cached_networks.extend(fetch_networks())
        features = {
            name: _pad_to_tile(layouts[name](signals))
            for name in {model.layout for _, model in model_configs}
        }
        with np.errstate(invalid="ignore", over="ignore"):
            columns = [
                cached_networks[idx].logits(model.inputs(features[model.layout]))
                for idx, model in model_configs
            ]
        return to_lists(np.column_stack(columns)[: len(signals)])

    return score_batch


def _get_float64_networks(payload: dict) -> list[Network]:
    """Cast the broadcast weights to float64 and cache the networks in `payload`.

    A Python worker reuses broadcast values across tasks, so it casts the weights only once per stream.
    """
    if "in_double" not in payload:
        payload["in_double"] = [
            Network(*args).astype(np.float64) for args in payload["sent"]
        ]
    return payload["in_double"]


def _broadcast_networks(
    spark: SparkSession, networks: Sequence[Network]
) -> Callable[[], list[Network]]:
    """Distribute the networks and return a function that tasks call to load them as float64."""
    if sum(network.parameters.size for network in networks) <= MAX_PARAMETERS:
        # Unlike task closures, broadcasts pickle classes by reference, and executors may not have this package.
        network_args = [(network.widths, network.parameters) for network in networks]
        broadcast = spark.sparkContext.broadcast({"sent": network_args})
        return lambda: _get_float64_networks(broadcast.value)
    stored = [
        (network.widths, store_array(spark, network.parameters)) for network in networks
    ]
    return lambda: [
        Network(widths, fetch()).astype(np.float64) for widths, fetch in stored
    ]


def _pad_to_tile(features: np.ndarray) -> np.ndarray:
    """Zero-pad to a fixed shape and memory order, so identical frames get bit-identical logits in any batch."""
    tile = np.zeros((ROWS_PER_TILE, features.shape[1]))
    tile[: len(features)] = features
    return tile
