"""Test ordering, framing and interval merging, using small frames so that boundary cases are easy to cover."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_executed_plan
from whirlgauge.operators.blocks import (
    IDS_PER_BLOCK,
    map_sorted_blocks,
    pack_chunks,
    rebatch,
)
from whirlgauge.operators.framing import (
    split_into_frames,
    with_sample_positions,
    complete_frames,
    with_channel_arrays,
)
from whirlgauge.operators.intervals import merge_intervals
from whirlgauge.operators.ordering import with_position
from whirlgauge.operators.quality import find_id_gaps, find_sensor_faults
from whirlgauge.session import (
    BATCH_BY_BYTES,
    BATCH_BY_ROWS,
    set_arrow_batch_limits,
    create_small_df,
)
from whirlgauge.spec import FrameSpec

FOUR_SAMPLE_SPEC = FrameSpec(sample_rate=4, channels=("x",))
SAMPLES_SCHEMA = "recording string, sample_id bigint, x double"

ids_near_block_boundaries = st.builds(
    lambda block, offset: block * IDS_PER_BLOCK + offset,
    st.integers(-2, 2),
    st.integers(-3, 3),
)


@pytest.mark.parametrize(
    ("n_samples", "n_frames"), [(0, 0), (3, 0), (4, 1), (5, 1), (11, 2)]
)
def test_drops_incomplete_trailing_frame(spark, n_samples, n_frames):
    samples_df = create_small_df(
        spark, SAMPLES_SCHEMA, [("r", sample_id, 0.0) for sample_id in range(n_samples)]
    )
    assert complete_frames(samples_df, FOUR_SAMPLE_SPEC).count() == n_frames


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aA"),
            ids_near_block_boundaries | st.integers(-(2**63), 2**63 - 1),
        ),
        unique=True,
    )
)
@example([("a", -(2**63)), ("a", 2**63 - 1), ("a", 0), ("a", -1), ("a", 2**32)])
def test_frames_are_ordered_by_sample_id_regardless_of_gaps_and_input_order(
    spark, keys
):
    samples_df = create_small_df(
        spark, SAMPLES_SCHEMA, [(*key, float(key[1] % 97)) for key in keys]
    )
    expected = []
    for name in "aA":
        ids = sorted(sample_id for recording, sample_id in keys if recording == name)
        for frame_id, start in enumerate(range(0, len(ids), 4)):
            ids_in_frame = ids[start : start + 4]
            expected.append(
                (
                    name,
                    frame_id,
                    len(ids_in_frame),
                    ids_in_frame[0],
                    ids_in_frame[-1],
                    True,
                    [float(sample_id % 97) for sample_id in ids_in_frame],
                )
            )
    assert_same_rows(
        with_channel_arrays(
            split_into_frames(samples_df, FOUR_SAMPLE_SPEC), FOUR_SAMPLE_SPEC
        ),
        expected,
    )


@pytest.mark.parametrize("stride", [1, 3, 10**6])
def test_long_unordered_recording_gets_consecutive_positions(spark, stride):
    n_samples = 300_007
    permuted_id_expr = f"(id * 7919 % {n_samples}) * {stride} AS sample_id"
    samples_df = spark.range(n_samples).selectExpr("'r' AS recording", permuted_id_expr)
    counts_df = with_sample_positions(samples_df).selectExpr(
        f"count_if(sample_id = seq * {stride})", "count_if(in_whole_frame)"
    )
    assert tuple(counts_df.first()) == (n_samples, n_samples // 4096 * 4096)


def test_long_recording_is_sorted_across_multiple_partitions(spark):
    samples_df = spark.range(40 * IDS_PER_BLOCK).selectExpr(
        "'r' AS recording", "id AS sample_id", "sin(id) AS x"
    )
    sizes_df = map_sorted_blocks(
        samples_df,
        ["x"],
        lambda blocks: pa.record_batch({"n": [len(blocks.seq)]}),
        "n long",
    )
    partition_sizes = [
        row[1] for row in sizes_df.groupBy(F.spark_partition_id()).sum("n").collect()
    ]
    assert (
        sum(partition_sizes) == 40 * IDS_PER_BLOCK
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize(
    "sample_id",
    ["id * 244141", "if(id < 600000, id, id * 244141)", "id - 5 + id DIV 3 * 1e9BD"],
)
def test_block_count_and_size_are_bounded_for_sparse_or_skewed_ids(spark, sample_id):
    columns = [
        "string(id DIV 600000) AS recording",
        f"{sample_id} AS sample_id",
        "0D AS x",
    ]
    samples_df = spark.range(1_200_000).selectExpr(*columns)
    sizes_df = map_sorted_blocks(
        samples_df,
        ["x"],
        lambda blocks: pa.record_batch({"n": np.diff(blocks.runs([]))}),
        "n long",
    )
    sizes = [row.n for row in sizes_df.collect()]
    assert (
        sum(sizes) == 1_200_000 and len(sizes) < 50 and max(sizes) < 3 * IDS_PER_BLOCK
    )


def test_only_partial_frames_at_block_boundaries_are_reshuffled(spark):
    frames_df = split_into_frames(
        spark.range(IDS_PER_BLOCK * 2).selectExpr(
            "'r' AS recording", "id + 1 AS sample_id", "0D x"
        ),
        FOUR_SAMPLE_SPEC,
    )
    assert len(frames_df.collect()) == IDS_PER_BLOCK // 2
    assert re.search(
        r"partial_listagg.*\n.*Filter .*n_samples#\d+L < 4",
        get_executed_plan(frames_df),
    )


def test_rejects_nondeterministic_input(spark):
    random_id_udf = F.udf(
        lambda: int(np.random.default_rng().integers(2**40)), "long"
    ).asNondeterministic()
    samples_df = spark.range(50).withColumns(
        {"recording": F.lit("r"), "sample_id": random_id_udf(), "x": F.lit(0.0)}
    )
    with pytest.raises(PythonException, match="changed while"):
        split_into_frames(samples_df, FOUR_SAMPLE_SPEC).collect()


def test_heavily_duplicated_samples_are_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "'r' AS recording", "id % 2 AS seq", "1D AS x"
    )
    assert (
        pack_chunks(duplicates_df, "seq", 4096, ["x"])
        .selectExpr("sum(length(values)) / 8")
        .first()[0]
        <= 40
    )


def test_detects_faults_spanning_many_blocks(spark):
    n_samples = 40 * IDS_PER_BLOCK
    channel_exprs = [
        "if(id < 5, id, 0.5) AS stuck",
        f"if(id < {n_samples - 2}, NULL, id) AS dead",
    ]
    samples_df = spark.range(n_samples).selectExpr(
        "'r' AS recording", "id + 1 AS sample_id", *channel_exprs
    )
    expected = [
        ("r", 1, 6, n_samples, "stuck", n_samples - 5, 0.5),
        ("r", 2, 1, n_samples - 2, "missing", n_samples - 2, None),
    ]
    assert_same_rows(find_sensor_faults(samples_df, ["stuck", "dead"]), expected)


def test_reports_gap_at_block_boundary_only_when_ids_are_missing(spark):
    ids = [
        IDS_PER_BLOCK - 1,
        IDS_PER_BLOCK,
        IDS_PER_BLOCK + 1,
        2 * IDS_PER_BLOCK - 1,
        2 * IDS_PER_BLOCK + 1,
    ]
    expected = [
        ("r", ids[2], ids[3], IDS_PER_BLOCK - 3, 0, True),
        ("r", ids[3], ids[4], 1, 1, False),
    ]
    assert_same_rows(
        find_id_gaps(
            create_small_df(
                spark, SAMPLES_SCHEMA, [("r", sample_id, 0.0) for sample_id in ids]
            ),
            FOUR_SAMPLE_SPEC,
        ),
        expected,
    )


def test_positions_are_zero_based_per_key(spark):
    df = spark.range(3000).selectExpr("int(id % 3 = 0) AS key", "-id AS place")
    ranked_rows = (
        with_position(df, ["key"], ["place"]).orderBy("key", "place").collect()
    )
    assert [(row.position, row.total) for row in ranked_rows] == [
        (i, n) for n in (2000, 1000) for i in range(n)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 25)), max_size=25),
    st.integers(1, 4),
    st.integers(2, 20),
)
@example([(1, 14), (1, 0), (3, 0), (3, 0), (1, 30), (1, 0)], 1, 10)
def test_merged_intervals_are_independent_of_span(
    spark, gaps_and_lengths, max_gap, span
):
    intervals, expected, end = [], [], -40
    for gap, length in gaps_and_lengths:
        start, end = end + gap, end + gap + length
        intervals.append((0, start, end, 1))
        if expected and gap <= max_gap:
            expected[-1] = (0, expected[-1][1], end, expected[-1][3] + 1)
        else:
            expected.append(intervals[-1])
    intervals_df = create_small_df(
        spark, "key int, start long, end long, n long", intervals
    )
    assert_same_rows(
        merge_intervals(intervals_df, ["key"], max_gap, {"n": F.sum}, span), expected
    )


@settings(database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7))
def test_rebatch_preserves_rows_and_order(sizes, n_rows):
    numbers = iter(range(sum(sizes)))
    batches = [
        pa.record_batch(
            {"n": pa.array([next(numbers) for _ in range(size)], pa.int64())}
        )
        for size in sizes
    ]
    result = list(rebatch(batches, n_rows))
    assert [n for batch in result for n in batch["n"].to_pylist()] == list(
        range(sum(sizes))
    )
    assert all(len(batch) == n_rows for batch in result[:-1]) and all(map(len, result))


def test_rows_per_sort_are_bounded_regardless_of_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    samples_df = session.range(10 * IDS_PER_BLOCK).selectExpr(
        "'r' AS recording", "id + 5 AS sample_id", "0D AS x"
    )
    sizes_df = map_sorted_blocks(
        samples_df,
        ["x"],
        lambda blocks: pa.record_batch({"n": [len(blocks.seq)]}),
        "n long",
    )
    sizes = [row.n for row in sizes_df.collect()]
    assert sum(sizes) == 10 * IDS_PER_BLOCK and max(sizes) <= 3 * IDS_PER_BLOCK
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"


def test_arrow_batch_limits_override_previous_job_but_not_user_config(spark):
    session = spark.newSession()

    def get_batch_limits():
        return {
            key: value
            for key in BATCH_BY_ROWS
            if (value := session.conf.get(key, None))
        }

    split_into_frames(create_small_df(session, SAMPLES_SCHEMA), FOUR_SAMPLE_SPEC)
    assert get_batch_limits() == BATCH_BY_ROWS
    set_arrow_batch_limits(session, BATCH_BY_BYTES)
    assert get_batch_limits() == BATCH_BY_BYTES
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9999")
    set_arrow_batch_limits(session, BATCH_BY_ROWS)
    assert get_batch_limits() == BATCH_BY_BYTES | {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9999"
    }
