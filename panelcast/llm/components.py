"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.skew import with_group_stats
from panelcast.sources.scratch import materialize_parquet


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column numeric edge list to the `root` of its connected component.

    The root is the component's smallest node and has no output row. No step increases the edge
    count or collects a node's neighbours, and the step count is logarithmic in the longest path.
    """
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("other")
    edges = materialize_parquet(
        edge_list.select(*endpoints).where("node != other").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize_parquet(
            _small_star(materialize_parquet(_large_star(edges), "edges")), "edges"
        )
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_node = F.min(F.least("node", "other")).alias("least")
    return with_group_stats(edges, ["node"], ["other"], min_node, few_groups=False)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbor(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_expr = "IF(other = least, node, other) AS node"
    return (
        _with_min_neighbor(edges).selectExpr(source_expr, "least AS other").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    return (
        degrees.toDF("node", "least", "degree")
        .where("least < node AND degree > 1")
        .isEmpty()
    )
