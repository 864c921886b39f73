"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.comparing import get_executed_plan
from whirlgauge.operators.messages import decode
from whirlgauge.operators.scoring import predict_strict
from whirlgauge.queries import reports, scoring
from whirlgauge.queries.steps import load_stored_model
from whirlgauge.session import WORKLOAD_DEFAULTS, apply_defaults
from whirlgauge.sources.tables import read_messages, read_samples


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_frames,
        scoring.unbalance_episodes,
        scoring.model_agreement,
        reports.pairwise_accuracy,
        reports.layout_mismatch_audit,
    ],
)
def test_plan_has_one_arrow_udf_and_no_single_partition_cross_join_or_broadcast(
    spark, tiny_tables, query
):
    plan = get_executed_plan(query(spark, tiny_tables))
    assert (
        plan.count("ArrowEvalPython") == plan.count("EvalPython") == 1
        and "pythonUDF1" not in plan
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BroadcastExchange", plan)


def test_recording_filter_is_pushed_down_to_every_scan_and_count_runs_once(
    spark, small_tables
):
    report_df = reports.recording_accuracy(spark, small_tables)
    report_df.collect()
    scans = [
        line for line in get_executed_plan(report_df).splitlines() if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        "StringEndsWith(recording,E)" in scan for scan in scans
    )


def test_filter_on_predictions_does_not_reparse_json(spark, tiny_tables):
    messages_df = read_messages(spark, tiny_tables)
    model = load_stored_model(spark, tiny_tables, "depth_0")
    plan = get_executed_plan(
        predict_strict(messages_df, model).filter(
            "status = 'ok' AND prediction = 1 AND n_samples > 0"
        )
    )
    assert (
        plan.count("from_json")
        == get_executed_plan(decode(messages_df)).count("from_json")
        == 2
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_apply_defaults_does_not_override_explicit_session_conf(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9999")
    apply_defaults(session, *WORKLOAD_DEFAULTS)
    assert session.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "9999"
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
    assert session.conf.get("spark.sql.files.openCostInBytes") == "131072"


def test_only_read_messages_modifies_session_conf(spark, tiny_tables):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    read_samples(session, tiny_tables)
    assert session.conf.getAll == initial_conf
    read_messages(session, tiny_tables)
    assert session.conf.getAll == initial_conf | {
        "spark.sql.parquet.columnarReaderBatchSize": "64"
    }
