"""Tests for streaming queries across micro-batches, restarts and batch replay after a crash."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import expected
from tests import brute_force as brute
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import MIDNIGHT, write_rows
from whirlgauge.plans.rescore import rescore, store_predictions, prediction_table
from whirlgauge.queries import streams_sql
from whirlgauge.queries.steps import load_stored_model
from whirlgauge.session import create_small_df
from whirlgauge.sources.tables import read_messages
from whirlgauge.sources.topics import FolderTopic
from whirlgauge.spec import FrameSpec
from whirlgauge.streaming import frames, overviews
from whirlgauge.streaming.running import (
    BACKLOG,
    Pace,
    StreamRun,
    to_foreach_batch,
    to_table,
)


@pytest.fixture(scope="module")
def served(spark, odd_tables):
    return load_stored_model(spark, odd_tables, "served")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def topic(inbox) -> FolderTopic:
    return FolderTopic(str(inbox))


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def run_roughly(spark, odd_tables, tmp_path, inbox):
    """Stream a table in three batches, restarting between them and replaying the second to simulate a crash."""

    def run_with_restarts(table: str, start_query) -> None:
        rows = pq.read_table(f"{odd_tables}/{table}.parquet")
        run = StreamRun(spark, f"{tmp_path}/checkpoint", BACKLOG)
        for batch_id in range(3):
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), 3))),
                inbox / f"{batch_id}.parquet",
            )
            start_query(run).awaitTermination()
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
                start_query(run).awaitTermination()

    return run_with_restarts


def test_minute_counts_include_late_messages(
    spark, odd_tables, run_roughly, topic, served, out
):
    run_roughly(
        "frame_messages", lambda run: overviews.count_by_minute(run, topic, served, out)
    )
    assert_same_rows(
        overviews.minute_counts_table(spark, out).read(),
        expected.stream_verdict_windows(odd_tables),
    )


def test_older_message_does_not_overwrite_latest_prediction(
    spark, odd_tables, run_roughly, topic, served, out
):
    run_roughly(
        "frame_messages", lambda run: overviews.track_latest(run, topic, served, out)
    )
    assert_same_rows(
        overviews.latest_prediction_table(spark, out).read(),
        expected.stream_latest_verdict(odd_tables),
    )


def test_duplicates_are_detected_across_batches(
    spark, odd_tables, run_roughly, topic, out
):
    run_roughly(
        "frame_messages", lambda run: overviews.track_duplicates(run, topic, out)
    )
    duplicates_df = overviews.duplicates_table(spark, out).read().drop("digest")
    assert_same_rows(duplicates_df, run_sql(streams_sql.RESENT_FRAMES, odd_tables))


def test_alarms_are_extended_across_batches(
    spark, odd_tables, run_roughly, topic, served, out
):
    run_roughly(
        "frame_messages", lambda run: overviews.track_alarms(run, topic, served, out)
    )
    assert_same_rows(
        overviews.read_alarms(spark, out), expected.stream_unbalance_alarms(odd_tables)
    )


def test_late_prediction_merges_adjacent_alarms(spark, out):
    def merge_and_get_counts(version: int, *timestamps: int) -> list[int]:
        df = create_small_df(
            spark,
            "partition_no long, at long, probability double",
            [(0, ts, 1.0) for ts in timestamps],
        )
        overviews.merge_alarms(
            df.selectExpr("*", "timestamp_seconds(at) AS kafka_timestamp"), out, version
        )
        return [
            row.n_messages
            for row in overviews.read_alarms(spark, out).orderBy("started_at").collect()
        ]

    assert merge_and_get_counts(0, 100, 101, 121, 3590, 3610) == [2, 1, 1, 1]
    assert merge_and_get_counts(1, 111, 3600) == [4, 3]
    assert merge_and_get_counts(2, 105) == [5, 3]


def test_frames_are_emitted_exactly_once_across_restarts(
    spark, odd_tables, run_roughly, inbox, out
):
    run_roughly(
        "live_samples", lambda run: frames.emit_frames(run, inbox, to_table(out))
    )
    assert_same_rows(
        spark.read.parquet(out),
        run_sql(streams_sql.COMPLETED_FRAMES, odd_tables),
        rtol=0,
        atol=0,
    )


def test_live_samples_are_scored_across_restarts(
    spark, odd_tables, run_roughly, inbox, out
):
    model = load_stored_model(spark, odd_tables, "depth_2")
    run_roughly(
        "live_samples",
        lambda run: frames.score_samples(run, inbox, model, to_table(out)),
    )
    assert_same_rows(
        spark.read.parquet(out), expected.stream_samples_to_verdicts(odd_tables)
    )


def test_lateness_is_independent_of_batch_boundaries(
    spark, odd_tables, run_roughly, inbox, out
):
    run_roughly("live_samples", lambda run: frames.track_progress(run, inbox, out))
    assert_same_rows(
        frames.unfinished_frames(spark, out),
        run_sql(streams_sql.UNFINISHED_FRAMES, odd_tables),
    )


def test_emitted_frame_drops_samples_from_state_and_ignores_later_duplicates(
    spark, tmp_path, inbox, out
):
    run = StreamRun(spark, f"{tmp_path}/checkpoint", BACKLOG)
    state_sizes = []
    for i, positions in enumerate([range(4095), [4095], range(4096)]):
        write_rows(
            inbox / f"{i}.parquet",
            "live_samples",
            [("r", seq, MIDNIGHT, 1, 2, 3, 4, 5) for seq in positions],
        )
        query = frames.emit_frames(run, inbox, to_table(out))
        query.awaitTermination()
        state_sizes.append(
            query.lastProgress.stateOperators[0].customMetrics[
                "stateOnCurrentVersionSizeBytes"
            ]
        )
    assert spark.read.parquet(out).count() == 1
    assert state_sizes[0] > 100_000 > 20 * max(state_sizes[1:])


def test_idle_frame_state_is_evicted_after_timeout(spark, tmp_path, inbox, out):
    write_rows(
        inbox / "0.parquet",
        "live_samples",
        [("r", seq, MIDNIGHT, 1, 2, 3, 4, 5) for seq in range(6)],
    )
    run = StreamRun(spark, f"{tmp_path}/checkpoint", Pace(interval_seconds=0.2))
    query = frames.emit_frames(
        run, inbox, to_table(out), FrameSpec(sample_rate=4), forget_after_seconds=0.5
    )
    state_row_counts = []
    deadline = time.monotonic() + 60
    while 0 not in state_row_counts and time.monotonic() < deadline:
        time.sleep(0.2)
        state_row_counts = [
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        ]
    query.stop()
    assert (state_row_counts[0], state_row_counts[-1]) == (2, 0) and spark.read.parquet(
        out
    ).count() == 1


@pytest.mark.parametrize("table", ["frame_messages", "live_samples"])
def test_file_with_old_modification_time_is_read_after_restart(
    spark, tmp_path, inbox, topic, out, table
):
    run = StreamRun(spark, f"{tmp_path}/checkpoint", BACKLOG)
    for i, age_days in enumerate([0, 8]):
        row = (
            (0, i, MIDNIGHT, None, b"[]")
            if table == "frame_messages"
            else ("r", i, MIDNIGHT, 1, 2, 3, 4, 5)
        )
        write_rows(inbox / f"{i}.parquet", table, [row])
        os.utime(inbox / f"{i}.parquet", (time.time() - age_days * 86_400,) * 2)
        stream_df = (
            run.subscribe(topic)
            if table == "frame_messages"
            else run.follow_samples(inbox)
        )
        run.start(stream_df, to_table(out)).awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_rescore_upserts_only_new_and_changed_predictions(
    spark, odd_tables, served, out
):
    messages_df = read_messages(spark, odd_tables)
    store_predictions(messages_df.filter("partition_no = 1"), served, "earlier", out)
    rescore(messages_df.filter("partition_no = 0"), None, "broken", out)
    expected_rows = []
    for message in brute.messages(odd_tables):
        prediction = brute.served_prediction(odd_tables, message)
        outcomes = {
            0: (-1, "updated", "served"),
            1: (prediction, "unchanged", "earlier"),
            5: (None, "inserted", "served"),
        }
        expected_rows.append(
            (
                *message.key,
                message.kafka_timestamp,
                prediction,
                *outcomes[message.partition_no],
            )
        )
    assert_same_rows(rescore(messages_df, served, "served", out), expected_rows)

    files_before = prediction_table(spark, out).read().inputFiles()
    assert_same_rows(rescore(messages_df, served, "served", out), expected_rows)
    assert prediction_table(spark, out).read().inputFiles() == files_before


def test_rate_limited_stream_resumes_without_compacting_file_source_log(
    spark, inbox, tmp_path
):
    session = spark.newSession()
    topic = FolderTopic(str(inbox), messages_per_file=1)
    offsets = []
    run = StreamRun(session, f"{tmp_path}/checkpoint", Pace(1, until_caught_up=True))
    sink = to_foreach_batch(
        lambda batch_df, _: offsets.append(
            [row.offset_no for row in batch_df.collect()]
        )
    )
    for new_offsets in (range(11), range(11, 12)):
        for offset in new_offsets:
            pq.write_table(
                pa.table({"offset_no": [offset]}), inbox / f"{offset}.parquet"
            )
        run.start(run.subscribe(topic), sink).awaitTermination()
    assert sorted(offsets) == [[offset] for offset in range(12)]
    assert sorted(
        path.name for path in tmp_path.glob("checkpoint/sources/0/[0-9]*")
    ) == sorted(map(str, range(12)))
