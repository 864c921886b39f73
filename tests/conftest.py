import os

import pytest

from tests.odd_tables import write_edge_case_tables
from whirlgauge.session import CHECKPOINT_SETTING, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The UTC+05:45 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("tests", spark_conf)
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(f"{tmp_dir}/shared")
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), keep_only={"saved_models", "model_units"}
    )


@pytest.fixture(scope="session")
def tables_without_models(tmp_path_factory) -> str:
    populated_tables = {"sensor_samples", "csv_lines", "frame_messages", "live_samples"}
    return write_edge_case_tables(
        tmp_path_factory.mktemp("no-models"), keep_only=populated_tables
    )


@pytest.fixture(scope="session", params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
