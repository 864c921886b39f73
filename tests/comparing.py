"""Order-insensitive DataFrame assertions and other shared test helpers."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | pa.Table, expected, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Compare rows in any order. `expected` is an Arrow table or tuples in column order. Null and NaN are distinct."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if isinstance(expected, pa.Table):
        assert actual_table.column_names == expected.column_names
        columns = [
            col.cast(field.type)
            for col, field in zip(expected.columns, actual_table.schema, strict=True)
        ]
    else:
        values = list(zip(*expected, strict=True)) or [()] * actual_table.num_columns
        columns = [
            pa.array(col, field.type)
            for col, field in zip(values, actual_table.schema, strict=True)
        ]
    expected_table = pa.table(columns, actual_table.column_names)
    assert len(actual_table) == len(expected_table)

    sort_cols = [
        f.name
        for f in actual_table.schema
        if not pa.types.is_floating(f.type) and f.type.num_fields == 0
    ]
    order = [(name, "ascending") for name in sort_cols]
    for name, actual_col, expected_col in zip(
        actual_table.column_names,
        actual_table.sort_by(order),
        expected_table.sort_by(order),
        strict=True,
    ):
        _assert_same_values(name, actual_col, expected_col, rtol, atol)


def run_sql(sql: str, tables: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(tables).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


@contextmanager
def setting(spark, key: str, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def console_of(spark):
    """Capture the JVM's console output. Call `toString` on the yielded stream to read it."""
    java = spark._jvm.java
    original_stdout = java.lang.System.out
    captured = java.io.ByteArrayOutputStream()
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    console.setOutDirect(java.io.PrintStream(captured, True))
    try:
        yield captured
    finally:
        console.setOutDirect(original_stdout)


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _assert_same_values(name: str, actual, expected, rtol: float, atol: float) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), rtol, atol
        )
    elif pa.types.is_floating(actual.type):
        rtol = max(rtol, 2e-7) if actual.type == pa.float32() else rtol
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol, atol, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null().to_numpy(), expected.drop_null().to_numpy(), err_msg=name
        )
