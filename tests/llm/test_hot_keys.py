import pytest
from pyspark.sql import functions as F

from whirlgauge.llm import hot_keys
from whirlgauge.llm.components import connected_components
from whirlgauge.llm.hot_keys import ROWS_PER_SALT, count_rows_per_key, salted_join


@pytest.fixture(scope="module")
def sides(spark):
    """Skewed join inputs: 1/3 of the left rows have key 0 and 1/6 key 1. AQE is off so it cannot mitigate the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id % 100 != 2 THEN id END AS key"
    return session.range(6000).selectExpr(key_expr, "id"), session.range(
        5000
    ).selectExpr("id AS key", "-id AS value")


def test_salted_join_spreads_hot_key_across_all_partitions(sides):
    skewed_df, lookup_df = sides
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        count_rows_per_key(skewed_df, "key"),
        "id",
        size_per_salt=20,
    )
    result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    rows_per_partition = result_pdf[result_pdf.key == 0].task.value_counts()
    assert (
        len(rows_per_partition) == 8
        and rows_per_partition.sum() == 2000
        and rows_per_partition.max() < 500
    )


@pytest.mark.parametrize(
    ("how", "size_per_salt"), [("inner", 20), ("left", 20), ("left", 10_000)]
)
def test_salted_join_matches_plain_join_regardless_of_salted_keys(
    sides, monkeypatch, how, size_per_salt
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    skewed_df, lookup_df = sides
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        count_rows_per_key(skewed_df, "key"),
        "id",
        how,
        size_per_salt,
    )
    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(lookup_df, "key", how).orderBy("id").collect()
    )


def test_connected_components_merges_two_large_star_graphs(spark):
    n_nodes = 3 * ROWS_PER_SALT
    edges_df = spark.range(1, n_nodes).selectExpr(
        "id AS node", "if(id = 1, 0, id % 2) AS root"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, n_nodes)
    ]
