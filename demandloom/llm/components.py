"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from demandloom.operators.joins import lookup_join
from demandloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component.

    The root is the smallest node in the component. Root nodes have no output row of their own.

    Each iteration sets a node's parent to its smallest neighbour, shortcuts to its grandparent,
    and rewires all other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge
    count never grows, path lengths halve, and ``lookup_join`` handles skew from high-degree nodes.
    """
    edges = materialize(_orient_edges(edges, *edges.columns).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = lookup_join(edges, parents, ["node"])
        edges_with_parents = lookup_join(
            edges_with_parents, parents.toDF("root", "above"), ["root"], count_on=edges
        )
        is_parent_edge = col("root") == col("parent")
        rewired_edges = edges_with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
            coalesce("above", "root").alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        grouped_edges = _orient_edges(rewired_edges, "one", "other").groupBy(
            "node", "root"
        )
        next_edges = materialize(grouped_edges.agg(F.max("moved").alias("moved")))
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").count() == 0:
            return edges


def with_roots(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add each node's component ``root``, defaulting to the node itself if not in ``components``."""
    joined = lookup_join(df, components.withColumnRenamed("node", node_col), [node_col])
    return joined.withColumn("root", coalesce("root", node_col))


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoint_cols = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    passthrough_cols = [
        name for name in edges.columns if name not in (src_col, dst_col)
    ]
    return edges.filter(col(src_col) != col(dst_col)).select(
        *endpoint_cols, *passthrough_cols
    )
