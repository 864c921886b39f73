"""Connected components, both distributed over an edge DataFrame and in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.hot_keys import count_rows_per_key, salted_join
from whirlgauge.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, return each such `node` with the minimum id in its component.

    In each iteration a node keeps its minimum root, propagates it to its other roots, and moves to that root's own root
    (pointer jumping). Edges are grouped only by their larger endpoint, so the hub of a large component is not a hot key
    in the aggregation, and the join on it is salted.
    """

    def group_by_node(edges: DataFrame) -> DataFrame:
        agg_exprs = [
            "sort_array(collect_set(root)) AS roots",
            "bool_or(moved) AS moved",
        ]
        return checkpoint(
            edges.groupBy("node").agg(*map(F.expr, agg_exprs))
        ).withColumn("root", F.col("roots")[0])

    nodes = group_by_node(edges.withColumn("moved", F.lit(True)))
    while nodes.filter("moved").count():
        parents = nodes.selectExpr("node AS root", "root AS above")
        joined = salted_join(
            nodes, parents, count_rows_per_key(nodes, "root"), "node", "left"
        )
        node_expr = "explode(array_append(slice(roots, 2, size(roots)), node)) AS node"
        moved_expr = "above IS NOT NULL OR size(roots) > 1 AS moved"
        nodes = group_by_node(
            joined.selectExpr(node_expr, "coalesce(above, root) AS root", moved_expr)
        )
    return nodes.select("node", "root")


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of `left[i]` and `right[i]` in place. `labels` maps each node to its component's minimum."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents
