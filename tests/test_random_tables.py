"""Compare queries with their reference SQL on random tables with many boundary cases."""

from math import inf, nan

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import after_midnight, write_rows
from whirlgauge.queries import streams, streams_sql

SEEDS = range(2)


@pytest.mark.parametrize("seed", SEEDS)
def test_stream_queries_match_sql_with_heavily_duplicated_sample(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    delays = rng.choice(
        [0, 59, 60, 61], 4 * 4096, p=[0.5, 0.3, 0.1998, 0.0002]
    ).tolist()
    rows = [
        ("r", seq, after_midnight(delay), 1, 1, seq, None, nan)
        for seq, delay in enumerate(delays, start=-4100)
    ]
    rows += rows[5000:5001] * (len(rows) // 2)
    write_rows(
        tmp_path / "live_samples.parquet",
        "live_samples",
        [rows[i] for i in rng.permutation(len(rows))],
    )

    for query, sql in {
        streams.stream_frames: streams_sql.COMPLETED_FRAMES,
        streams.stream_unfinished_frames: streams_sql.UNFINISHED_FRAMES,
    }.items():
        assert_same_rows(query(spark, tmp_path), run_sql(sql, tmp_path))
