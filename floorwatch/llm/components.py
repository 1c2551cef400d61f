"""Distributed connected components for arbitrarily large graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edge_list` has two columns of node ids. Each iteration assigns every node its smallest
    neighbour as parent and rewires the edges to the parents (Liu and Tarjan 2019), which halves
    long paths. Each iteration is materialized to shared storage, and no task has to collect a
    node's full adjacency list.
    """
    edges = _materialize_edges(edge_list, *map(F.col, edge_list.columns))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        if joined.filter(~is_parent_edge | F.col("above").isNotNull()).isEmpty():
            return edges
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _materialize_edges(joined, src, F.coalesce("above", "root"))


def with_roots(
    nodes: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set `root` to the component root of the node in `node_col`, defaulting to the node itself."""
    joined = nodes.join(components.toDF(node_col, "new_root"), node_col, "left")
    return joined.withColumn("root", F.coalesce("new_root", node_col)).drop("new_root")


def with_component_min(nodes: DataFrame, column: str) -> DataFrame:
    """Replace `column` with its minimum over all rows with the same `root`."""
    minimums = materialize(
        nodes.groupBy("root").agg(F.min(column).alias(column)), "roots"
    )
    return nodes.drop(column).join(minimums, "root")


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` id to each row, materialized to keep ids stable across retries."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()), "nodes")


def _materialize_edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    edges = df.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    return materialize(edges.distinct(), "edges")
