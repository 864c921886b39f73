"""Tests for ingestion: broadcast lookups, idempotent table writes and JDBC storage."""

import os
from math import inf, nan

import pytest

from tests.comparing import assert_same_rows, get_executed_plan, setting
from tests.odd_tables import HEADER
from whirlgauge.operators.lookups import broadcast_if_small
from whirlgauge.session import create_small_df
from whirlgauge.sources.database import Database, embedded_database
from whirlgauge.sources.stored import AppendTable, KeyedTable
from whirlgauge.sources.tables import SCHEMAS
from whirlgauge.spec import MEASUREMENTS


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def recording(n_samples: int, line_break: str = "\n") -> str:
    """Build CSV text where sample k has k in its first field and a malformed line follows every seventh sample."""
    lines = [
        line
        for k in range(1, n_samples + 1)
        for line in [f"{k},1,2,3,4", *(["note"] if k % 7 == 0 else [])]
    ]
    return line_break.join([HEADER, *lines]) + line_break


def loaded(df) -> list[tuple]:
    return sorted(
        tuple(row)
        for row in df.select("file_name", "sample_id", "v_in", "load_run").collect()
    )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(10**9).join(broadcast_if_small(spark.range(5), max_rows=5), "id")
    )
    assert "SortMergeJoin" in get_executed_plan(
        spark.range(10**9).join(broadcast_if_small(spark.range(6), max_rows=5), "id")
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(80).filter("id < 79 OR raise_error('broken') IS NULL"), 1
        )
    assert table.read().isEmpty()
    table.append(spark.range(2), 1)
    table.append(spark.range(9), 1)
    assert (
        sorted(table.read().collect())
        == sorted(spark.read.parquet(str(tmp_path)).collect())
        == [(0, 1), (1, 1)]
    )


def test_upsert_keeps_latest_row_per_key_and_compacts_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ("key",), fan_in=3)
    for version, rows in enumerate(
        [[(1, 0), (2, 0), (9, 0)], [(1, 1)], [], [(2, None)], [(3, 4)]]
    ):
        table.upsert(create_small_df(spark, table.schema, rows), version)
    table.upsert(create_small_df(spark, table.schema, [(3, 99)]), 4)
    assert_same_rows(table.read(), [(1, 1), (2, None), (3, 4), (9, 0)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=0",
        "version=3",
        "version=4",
    }


def test_upsert_write_volume_scales_with_changes_not_table_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ("id",), fan_in=2)
    table.upsert(spark.range(1000), 0)
    for version in range(1, 17):
        table.upsert(spark.range(-version, 1 - version, numPartitions=1), version)
    assert table.read().count() == 1016
    assert spark.read.parquet(str(tmp_path)).filter("version > 0").count() == 48


def test_database_round_trip_is_exact_across_batches_and_partitions(spark):
    value_exprs = [
        f"sin(id + {i}) * exp(id % 600 - 300) AS {name}"
        for i, name in enumerate(MEASUREMENTS)
    ]
    samples_df = spark.range(20_001, numPartitions=1).selectExpr(
        "'0E \"x\"' AS recording", "id + 1 AS sample_id", *value_exprs
    )
    with embedded_database(spark) as embedded:
        database = Database(embedded.url, rows_per_task=6000)
        database.append(samples_df, '0E "x"')
        stored_df = database.read(spark, '0E "x"')
        assert stored_df.rdd.getNumPartitions() == 4
        assert_same_rows(stored_df, samples_df.toArrow(), rtol=0, atol=0)


def test_read_deduplicates_rows_written_by_retried_task(spark):
    rows = [("r", 1, nan, inf, -inf, None, 1), ("r", 2, 1, 1, 1, 1, 1)]
    samples_df = create_small_df(spark, SCHEMAS["sensor_samples"], rows)
    with embedded_database(spark) as database:
        database.append(samples_df, "r")
        database.append(samples_df.limit(1), "r")
        assert_same_rows(
            database.read(spark, "r"),
            [("r", 1, None, None, None, None, 1), ("r", 2, 1, 1, 1, 1, 1)],
        )


@pytest.mark.parametrize("last_id", [3, 10])
def test_duplicate_ids_are_handled_consistently_with_and_without_gaps(spark, last_id):
    samples_df = create_small_df(
        spark,
        SCHEMAS["sensor_samples"],
        [("r", i, 1, 1, 1, 1, 1) for i in (1, 2, 2, last_id)],
    )
    with embedded_database(spark) as database:
        database.append(samples_df, "r")
        assert sorted(row.sample_id for row in database.read(spark, "r").collect()) == [
            1,
            2,
            last_id,
        ]
        assert database.read_all(spark, ["r"], as_stored=True).count() == 4
        database.append(
            create_small_df(
                spark, SCHEMAS["sensor_samples"], [("r", 2, 9, 1, 1, 1, 1)]
            ),
            "r",
        )
        with pytest.raises(ValueError, match="different rows with the same Id"):
            database.read(spark, "r")


def test_append_missing_skips_existing_ids(spark):
    samples_df = create_small_df(
        spark, SCHEMAS["sensor_samples"], [("r", i, 1, 1, 1, 1, 1) for i in range(1, 6)]
    )
    with embedded_database(spark) as database:
        for batch_df in (
            samples_df.filter("sample_id IN (1, 4)"),
            samples_df,
            samples_df,
        ):
            database.append_missing(batch_df, "r")
        assert sorted(
            row.Id for row in spark.read.jdbc(database.url, '"r"').collect()
        ) == [1, 2, 3, 4, 5]


def test_database_is_configured_from_session_conf(spark):
    assert Database.from_session(spark) is None
    with setting(spark, "spark.whirlgauge.jdbc.url", "jdbc:x"), setting(
        spark, "spark.whirlgauge.jdbc.fetchsize", 5
    ):
        assert Database.from_session(spark) == Database("jdbc:x", {"fetchsize": "5"})


def test_read_all_handles_more_tables_than_fit_in_one_plan(spark):
    with embedded_database(spark) as database:
        database.append(
            create_small_df(
                spark, SCHEMAS["sensor_samples"], [("r", 1, 1, 1, 1, 1, 1)]
            ),
            "r",
        )
        assert database.read_all(spark, ["r"] * 65).count() == 65


def test_database_repr_omits_credentials():
    # The URL and password are dummy values.
    assert "hunter2" not in repr(
        Database("jdbc:example://host;password=hunter2", {"password": "hunter2"})
    )
