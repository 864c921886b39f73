"""Compare deterministic queries with reference SQL or brute-force results on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import expected
from tests.comparing import assert_same_rows, run_sql
from whirlgauge.queries import (
    reports,
    reports_sql,
    scoring,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    reports.best_epoch: reports_sql.BEST_EPOCHS,
    reports.depth_ranking: reports_sql.DEPTH_RANKING,
    streams.stream_frames: streams_sql.COMPLETED_FRAMES,
    streams.stream_unfinished_frames: streams_sql.UNFINISHED_FRAMES,
    streams.stream_resent_frames: streams_sql.RESENT_FRAMES,
}

STORED_MODEL_QUERIES = [
    scoring.score_frames,
    scoring.predict_with_sentinel,
    scoring.model_agreement,
    scoring.recording_verdicts,
    scoring.unbalance_episodes,
    reports.evaluate_saved_models,
    reports.accuracy_by_unbalance,
    reports.pairwise_accuracy,
    reports.model_mean_accuracy,
    reports.recording_accuracy,
    reports.accuracy_by_speed,
    reports.validation_loss,
    reports.threshold_sweep,
    reports.auc_by_level,
    reports.layout_mismatch_audit,
    streams.serve_predictions,
    streams.stream_strict_predictions,
    streams.stream_verdict_windows,
    streams.stream_unbalance_alarms,
    streams.stream_latest_verdict,
    streams.stream_samples_to_verdicts,
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries in a background thread pool, since they mostly wait on small tables."""

    def run_query(query, folder: str):
        return query(spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [(case["query"], request.getfixturevalue(case["folder"])) for case in cases]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_query, *job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def parametrize_folders(*folders: str):
    return pytest.mark.parametrize("folder", folders, indirect=True)


@parametrize_folders("small_tables", "odd_tables")
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(results, query, folder):
    assert_same_rows(
        results[query, folder].result(), run_sql(REFERENCE_SQL[query], folder)
    )


@parametrize_folders("small_tables", "odd_tables")
@pytest.mark.parametrize("query", [*STORED_MODEL_QUERIES, scoring.model_save_load])
def test_matches_brute_force(results, query, folder):
    expected_rows = list(getattr(expected, query.__name__)(folder))
    assert expected_rows
    assert_same_rows(results[query, folder].result(), expected_rows, rtol=1e-7)


@parametrize_folders("tables_without_models")
@pytest.mark.parametrize("query", [*STORED_MODEL_QUERIES, scoring.model_save_load])
def test_handles_missing_models(results, query, folder):
    assert_same_rows(
        results[query, folder].result(), getattr(expected, query.__name__)(folder)
    )


@parametrize_folders("empty_tables")
@pytest.mark.parametrize("query", [*REFERENCE_SQL, *STORED_MODEL_QUERIES])
def test_empty_input_returns_no_rows(results, query, folder):
    assert results[query, folder].result().num_rows == 0
