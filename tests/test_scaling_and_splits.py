from collections import Counter
from math import ceil

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from whirlgauge.operators import quantiles
from whirlgauge.operators.quantiles import exact_quantiles
from whirlgauge.operators.scaling import (
    fit_statistics,
    read_statistics,
    save_statistics,
    scale_features,
    to_scaler,
)
from whirlgauge.operators.splits import train_test_split, with_subset_no
from whirlgauge.session import create_small_df

FRAMES_SCHEMA = "recording string, frame_id bigint, purpose string, level int"


def make_features_df(spark, matrix):
    return create_small_df(
        spark, "features array<double>", [(row,) for row in np.array(matrix, float)]
    )


def get_test_split_keys(frames_df, **options) -> set:
    split_df = frames_df.withColumn(
        "split_name", train_test_split(frames_df, **options).split_name
    )
    return {
        (row.recording, row.frame_id)
        for row in split_df.filter("split_name = 'test'").collect()
    }


def test_scaler_interpolates_quantiles_and_uses_unit_scale_for_zero_range(
    spark, tmp_path
):
    features_df = make_features_df(spark, [[i * i, 7 * (i == 39)] for i in range(40)])
    statistics_df = save_statistics(fit_statistics(features_df), f"{tmp_path}/scaler")
    assert_same_rows(
        statistics_df, [(0, 40, 3.85, 380.5, 1372.75, 1368.9), (1, 40, 0, 0, 0, 1)]
    )

    scaler = to_scaler(read_statistics(spark, f"{tmp_path}/scaler"))
    assert max(features_df.select(scale_features("features", scaler)).collect())[
        0
    ] == pytest.approx([(1521 - 380.5) / 1368.9, 7])


@pytest.mark.parametrize(
    ("n_rows", "max_sorted"),
    [(1, 10), (2, 1), (21, 5), (5000, 10**6), (5000, 600), (30_000, 40)],
)
def test_quantiles_are_exact_for_any_sort_limit(spark, n_rows, max_sorted):
    rng = np.random.default_rng(n_rows)
    levels = [0, 0.05, 0.5, 0.95, 1]
    mostly_tied = np.where(rng.random(n_rows) < 0.5, 2, rng.normal(2, 1, n_rows))
    columns = [
        rng.lognormal(0, 5, n_rows),
        np.zeros(n_rows),
        np.arange(n_rows) % 2,
        -np.arange(n_rows),
        mostly_tied,
    ]
    actual_df = exact_quantiles(
        make_features_df(spark, np.transpose(columns)),
        "features",
        levels,
        n_rows,
        max_sorted,
    )
    expected_rows = [
        (i, n_rows, np.quantile(values, levels)) for i, values in enumerate(columns)
    ]
    assert_same_rows(actual_df, expected_rows, rtol=1e-11)


@pytest.mark.parametrize("n_frames", [0, 1, 10, 11, 30, 70_001])
def test_split_assigns_ten_percent_rounded_up_to_test_set(spark, n_frames):
    frames_df = spark.range(n_frames).selectExpr(
        "'r' AS recording", "id AS frame_id", "'D' AS purpose"
    )
    assert len(get_test_split_keys(frames_df)) == ceil(n_frames / 10)


def test_split_depends_only_on_seed_and_development_frames(spark):
    development_rows = [
        (f"rig{rig}", frame_id, "D", 0) for rig in range(5) for frame_id in range(200)
    ]
    test_keys = get_test_split_keys(
        create_small_df(spark, FRAMES_SCHEMA, development_rows)
    )
    reordered_df = create_small_df(
        spark, FRAMES_SCHEMA, [("other", 0, "E", 0), *reversed(development_rows)]
    ).repartition(3)
    assert (
        get_test_split_keys(reordered_df)
        == test_keys
        != get_test_split_keys(reordered_df, seed=43)
    )
    assert all(
        8 <= count <= 32 for count in Counter(name for name, _ in test_keys).values()
    )


@pytest.mark.parametrize(
    ("n_frames", "subsets"),
    [(4, []), (5, [1, 2, 3, 4, 5]), (13, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5])],
)
def test_subsets_have_equal_size_and_drop_remainder(spark, n_frames, subsets):
    frames_df = create_small_df(
        spark, FRAMES_SCHEMA, [("r", frame_id, "E", 0) for frame_id in range(n_frames)]
    )
    subsets_df = with_subset_no(frames_df, "purpose").select("frame_id", "subset_no")
    assert sorted(subsets_df.collect()) == list(enumerate(subsets))


@pytest.mark.parametrize("n_partitions", [1, 300])
def test_exact_quantiles_sketches_only_a_sample_of_large_input(
    spark, monkeypatch, n_partitions
):
    n_rows = 30_011
    levels = [0.05, 0.5, 0.95]
    original_sketch = quantiles.sketched_quantiles
    sketched_counts = []

    def sketch_spy(df, *args):
        sketched_counts.append(df.count())
        return original_sketch(df, *args)

    monkeypatch.setattr(quantiles, "sketched_quantiles", sketch_spy)
    features_expr = "array(double(id), -id, id % 3, 0, hash(id), id % 2048, exp(id % 97)) AS features"
    features_df = spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        features_expr
    )
    actual = sorted(
        quantiles.exact_quantiles(
            features_df, "features", levels, n_rows, max_sorted=6000
        ).collect()
    )
    expected = np.quantile(
        features_df.toArrow()["features"].to_pylist(), levels, axis=0
    ).T
    np.testing.assert_allclose([row.quantiles for row in actual], expected, rtol=1e-12)
    assert 0 < sum(sketched_counts) < n_rows / 10
