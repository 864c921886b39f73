"""Tests for network computations, data-parallel training and model persistence."""

import logging
import os
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tests.comparing import assert_same_rows
from whirlgauge.models.exchange import (
    MAX_PARTIALS,
    reduce_partials,
    new_exchange,
    collect_weighted_mean,
)
from whirlgauge.models.model import Model, Scaler
from whirlgauge.models.network import Network, binary_cross_entropy_sum
from whirlgauge.models.registry import Registry, load_model, save_models
from whirlgauge.operators.evaluation import mean_loss
from whirlgauge.operators.framing import labelled_frames
from whirlgauge.operators.scoring import (
    _broadcast_networks,
    logits,
    score_with_all_models,
)
from whirlgauge.session import create_small_df
from whirlgauge.sources.files import open_folder
from whirlgauge.sources.tables import read_samples
from whirlgauge.spec import FrameSpec

SHORT_FRAME_SPEC = FrameSpec(sample_rate=32, channels=("vibration_1",))


@pytest.fixture(scope="module")
def points():
    """Return an XOR-style dataset (not linearly separable) with two informative features and two noise features."""
    inputs = np.random.default_rng(3).normal(size=(5000, 4))
    return inputs, (inputs[:, 0] * inputs[:, 1] > 0).astype(int)


@pytest.fixture(scope="module")
def frames(spark, points):
    rows = [
        ("r", i, int(label), i % 10 == 0, vector)
        for i, (vector, label) in enumerate(zip(*points, strict=True))
    ]
    schema = "recording string, frame_id long, label int, is_test boolean, features array<double>"
    return create_small_df(spark, schema, rows)


def make_sine_samples(spark, purposes: str = "DE", evaluation_gain: float = 1):
    """Build samples for 40 short frames per level and purpose, with a sine amplitude proportional to the level."""
    levels_df = spark.range(5 * 40 * 32).selectExpr(
        "id DIV 5 AS sample_id", "id % 5 AS level"
    )
    samples_df = levels_df.selectExpr("*", f"explode(split('{purposes}', '')) AS p")
    signal_expr = f"(hash(sample_id, level, p) / 4e9 + level * sin(sample_id * pi() / 4)) * if(p = 'E', {evaluation_gain}, 1)"
    return samples_df.selectExpr(
        "concat(level, p) AS recording", "sample_id", f"{signal_expr} AS vibration_1"
    )


@pytest.mark.parametrize("widths", [(4, 1), (4, 3, 1), (4, 5, 2, 1)])
def test_gradient_matches_finite_differences(points, widths):
    inputs, labels = points[0][:20], points[1][:20]
    network = Network.random(widths, seed=1).astype(np.float64)
    gradient = np.empty_like(network.parameters)
    network.backpropagate(inputs, labels, gradient)

    def compute_loss(parameters):
        return binary_cross_entropy_sum(
            Network(widths, parameters).logits(inputs), labels
        ) / len(labels)

    deltas = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (
            compute_loss(network.parameters + delta)
            - compute_loss(network.parameters - delta)
        )
        / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-8)


def test_tree_reduction_preserves_weighted_mean_and_cleans_up_files(spark):
    vectors = np.random.default_rng(0).normal(size=(70, 140_000))
    with new_exchange(spark, vectors.shape[1:], "float64") as exchange:
        partials = reduce_partials(
            spark,
            exchange,
            [(exchange.put(vector), i + 1) for i, vector in enumerate(vectors)],
        )
        folder = open_folder(exchange.uri)[1]
        assert len(os.listdir(folder)) == len(partials) <= MAX_PARTIALS
        np.testing.assert_allclose(
            exchange.mean(partials),
            np.average(vectors, 0, np.arange(1, 71)),
            atol=1e-14,
        )
    assert not os.path.exists(folder)


def test_model_round_trip_preserves_weights_and_preprocessing(spark, tmp_path):
    scaler = Scaler(np.linspace(-1, 1, 16), np.linspace(0.1, 3, 16))
    model = Model(
        "a/b=c", Network.random((16, 3, 1), seed=5), "concat", scaler, SHORT_FRAME_SPEC
    )
    save_models(
        spark,
        [model, replace(model, name="other", layout="interleaved", scaler=None)],
        f"{tmp_path}/models",
    )
    assert len(list(tmp_path.glob("models/model=*"))) == 2

    loaded = load_model(spark, f"{tmp_path}/models", "a/b=c")
    assert (loaded.layout, loaded.spec, loaded.network.widths) == (
        "concat",
        SHORT_FRAME_SPEC,
        (16, 3, 1),
    )
    np.testing.assert_array_equal(loaded.network.parameters, model.network.parameters)
    np.testing.assert_array_equal(
        [loaded.scaler.centers, loaded.scaler.scales], [scaler.centers, scaler.scales]
    )
    assert (
        load_model(spark, f"{tmp_path}/models/model=other", "other").layout
        == "interleaved"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_models(spark, [model], f"{tmp_path}/models")


def test_logits_are_identical_across_batch_sizes(spark):
    architectures = [(2048, 1), (2048, 3, 2, 1), (2048, 12, 1), (2048, 256, 1)]
    networks = [
        Network.random(widths, seed) for widths in architectures for seed in range(5)
    ]
    models = [
        Model("m", network, layout)
        for network in networks
        for layout in ("concat", "interleaved")
    ]
    signal = [
        F.expr(f"transform(sequence(1, 4096), t -> sin(t * t * {i + 1}D))")
        for i in range(3)
    ]
    logits_col = logits(spark, models, signal)
    batches = (
        spark.range(size, numPartitions=1).select(logits_col).collect()
        for size in (1, 2, 7, 64, 65)
    )
    assert len({tuple(row[0]) for batch in batches for row in batch}) == 1


def test_load_model_logs_and_returns_none_on_failure(
    spark, tmp_path, odd_tables, caplog
):
    # Deliberately write a dummy file that is not valid Parquet.
    (tmp_path / "corrupt.parquet").write_text("not a model")
    with caplog.at_level(logging.WARNING, "whirlgauge"):
        assert load_model(spark, f"{tmp_path}/nowhere", "served") is None
        assert load_model(spark, str(tmp_path), "served") is None
        assert load_model(spark, odd_tables, "nan weight") is None
    assert sum(record.name.startswith("whirlgauge") for record in caplog.records) == 3


def test_valid_scaler_loads_even_if_network_is_invalid(spark, odd_tables):
    registry = Registry.from_tables(spark, odd_tables)
    assert registry.scaler("nan weight").scales.tolist() == [2.0] * 2048
    assert [
        registry.scaler(name)
        for name in ("zero scale", "null center", "served", "absent")
    ] == [None] * 4


def test_models_exceeding_broadcast_limit_are_scored_in_groups(spark, odd_tables):
    frames_df = labelled_frames(read_samples(spark, odd_tables))
    registry = Registry.from_tables(spark, odd_tables)
    assert len(list(registry.load_groups(9000))) > 2
    expected = score_with_all_models(frames_df, registry).toArrow()
    assert_same_rows(
        score_with_all_models(frames_df, registry, max_parameters=9000),
        expected,
        rtol=0,
        atol=0,
    )


def test_model_too_large_to_broadcast_is_read_from_shared_storage(
    spark, odd_tables, monkeypatch
):
    frames_df = labelled_frames(read_samples(spark, odd_tables))
    registry = Registry.from_tables(spark, odd_tables)
    expected = score_with_all_models(frames_df, registry).toArrow()
    monkeypatch.setattr("whirlgauge.operators.scoring.MAX_PARAMETERS", 3000)
    assert_same_rows(
        score_with_all_models(frames_df, registry, max_parameters=3000),
        expected,
        rtol=0,
        atol=0,
    )


def test_broadcast_weights_are_cast_to_float64_once_per_process(spark):
    network = Network.random((4, 3, 1), 1)
    get_networks = _broadcast_networks(spark, [network])
    (first,), (second,) = get_networks(), get_networks()
    assert first is second and first.parameters.dtype == np.float64
    assert first.parameters.tolist() == network.parameters.tolist()


def test_broadcast_weights_can_be_unpickled_without_this_package(spark, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    _broadcast_networks(spark, [Network.random((4, 3, 1), 1)])
    assert len(broadcast_values) == 1 and b"whirlgauge" not in pickle.dumps(
        broadcast_values
    )


@pytest.mark.parametrize("n_erring", [0, 3])
def test_backward_pass_skips_frames_with_zero_error(monkeypatch, n_erring):
    network = Network.random((4, 8, 8, 1), 1)
    features = np.random.default_rng(2).normal(size=(32, 4)) * 1e6
    labels = (network.logits(features) > 0).astype(int)
    labels[:n_erring] ^= 1
    frame_gradients = np.ones((32, len(network.parameters)), np.float32)
    gradient = np.ones_like(network.parameters)
    for i in range(32):
        network.backpropagate(
            features[i : i + 1], labels[i : i + 1], frame_gradients[i]
        )

    original_matmul, frame_counts = np.matmul, []
    monkeypatch.setattr(
        np,
        "matmul",
        lambda a, b, out: frame_counts.append(len(b)) or original_matmul(a, b, out),
    )
    assert len(network.backpropagate(features, labels, gradient)) == 32
    assert frame_counts == [n_erring] * 3
    np.testing.assert_allclose(
        gradient, frame_gradients.mean(axis=0), rtol=1e-3, atol=1e-7
    )


def test_few_small_partials_are_averaged_without_spark_job(spark):
    with new_exchange(spark, (3, 2049), "float32") as exchange:
        partials = [
            (exchange.put(np.full(exchange.shape, value)), value)
            for value in range(1, 13)
        ]
        np.testing.assert_allclose(
            collect_weighted_mean(None, exchange, partials), 650 / 78, rtol=1e-6
        )
        assert os.listdir(open_folder(exchange.uri)[1]) == []
