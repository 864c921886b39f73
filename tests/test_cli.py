"""End-to-end CLI tests, from a directory of CSV files to trained models and stored predictions."""

import re

import numpy as np
import pytest

from tests.odd_tables import HEADER, FRAME_LENGTH, generate_measurements
from whirlgauge.cli import main
from whirlgauge.sources.database import embedded_database


def run(command: str) -> None:
    main(command.split())


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Return a working directory with four recordings ingested into `samples` and a model trained on them in `models`."""
    work_dir = tmp_path_factory.mktemp("cli")
    rng = np.random.default_rng(5)
    (work_dir / "csv").mkdir()
    for name, n_frames in {"0D": 6, "4D": 6, "0E": 2, "4E": 3}.items():
        lines = (
            ",".join(map(str, row))
            for row in generate_measurements(rng, n_frames * FRAME_LENGTH, int(name[0]))
        )
        (work_dir / "csv" / f"{name}.csv").write_text(
            "\n".join([HEADER, *lines, "end of run"])
        )
    run(f"ingest {work_dir}/csv {work_dir}/samples --quarantine {work_dir}/rejected")
    run(
        f"sweep {work_dir}/models --csv {work_dir}/csv --depths 1 --units 8 --epochs 10 --log {work_dir}/log"
    )
    return work_dir


def count_predictions(df) -> dict:
    return dict(df.groupBy("prediction").count().collect())


def test_ingested_recordings_are_published_served_and_rescored(
    spark, work, tmp_path, capsys
):
    common_args = (
        f"--topic-folder {tmp_path}/topic --models {work}/models --model depth_1"
    )
    catch_up_args = "--until-caught-up --per-batch 0"
    run(
        f"publish {tmp_path}/state --loaded {work}/samples --topic-folder {tmp_path}/topic"
    )
    run(
        f"serve {common_args} --checkpoint {tmp_path}/a {catch_up_args} --output {tmp_path}/out --format json"
    )
    run(
        f"serve {common_args} --checkpoint {tmp_path}/b {catch_up_args} --strict {tmp_path}/strict"
    )
    run(f"monitor {common_args} --checkpoint {tmp_path}/c {catch_up_args}")
    run(f"rescore {tmp_path}/merged {common_args}")
    assert spark.read.parquet(f"{work}/rejected").count() == 4
    assert count_predictions(spark.read.json(f"{tmp_path}/out")) == {0: 8, 1: 9}
    assert count_predictions(spark.read.parquet(f"{tmp_path}/strict/verdicts")) == {
        0: 8,
        1: 9,
    }
    assert "inserted|   17" in capsys.readouterr().out


def test_recordings_round_trip_through_jdbc(spark, work, tmp_path, capsys):
    (tmp_path / "jdbc").write_text("# settings\nfetchsize=500\n")
    run(
        f"watch {work}/csv {tmp_path}/samples --checkpoint {tmp_path}/checkpoint --until-caught-up"
    )
    with embedded_database(spark) as database:
        run(f"export {tmp_path}/samples {database.url} --jdbc-settings {tmp_path}/jdbc")
        source_args = f"--database {database.url} --tables 0E.csv 4E.csv"
        run(f"publish {tmp_path}/state {source_args} --topic-folder {tmp_path}/topic")
        capsys.readouterr()
        run(f"sweep {tmp_path}/a {source_args} 0D.csv 4D.csv --depths 0 --epochs 2")
        jdbc_sweep_output = capsys.readouterr().out
        with pytest.raises(SystemExit, match="no frames to train on"):
            run(f"sweep {tmp_path}/none {source_args}")
    run(f"sweep {tmp_path}/b --loaded {work}/samples --depths 0 --epochs 2")
    assert capsys.readouterr().out == jdbc_sweep_output
    assert spark.read.parquet(f"{tmp_path}/topic/*").count() == 5


def test_report_commands_read_sweep_output(work, capsys):
    run(f"report {work}/models --loaded {work}/samples")
    assert re.search(
        r"depth_1\| +1\| +pairs\| +0E\+4E\| +140\| +5\| +1\.0\|",
        capsys.readouterr().out,
    )
    run(f"epochs {work}/log")
    assert re.search(r"\| +1\| +1\| +\d+\|[^|]+\| +10\|", capsys.readouterr().out)


def test_chain_command_is_idempotent(spark, work, tmp_path):
    for _ in range(2):
        run(f"chain {work}/csv {tmp_path} --models {work}/models --model depth_1")
    assert count_predictions(spark.read.parquet(f"{tmp_path}/verdicts")) == {0: 8, 1: 9}


def test_live_scoring_uses_frame_length_of_trained_model(spark, tiny_tables, tmp_path):
    run(
        f"train {tmp_path}/run --samples {tiny_tables}/sensor_samples.parquet --depth 0 --epochs 3 --seconds 0.125"
    )
    stream_args = (
        f"--checkpoint {tmp_path}/checkpoint --until-caught-up --output {tmp_path}/out"
    )
    run(
        f"live {tiny_tables}/live_samples.parquet --models {tmp_path}/run/models --model depth_0 {stream_args}"
    )
    counts = count_predictions(spark.read.parquet(f"{tmp_path}/out"))
    assert counts.keys() <= {0, 1} and sum(counts.values()) >= 8


def test_query_command_writes_to_output_path(spark, tiny_tables, tmp_path):
    run(f"query depth_ranking {tiny_tables} --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
