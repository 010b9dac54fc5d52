"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long chains shrink
geometrically, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from airstrata.operators.joins import lookup_join
from airstrata.storage.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``root``.

    ``edge_list`` has two columns, one per endpoint. Self-loops are ignored.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(_clean_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    roots = edges.select(col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.where(col("node") != col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("root").alias("node"), col("node").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a smaller node has no other edge."""
    is_unconverged = bool_or(col("root") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    endpoints = explode(array("node", "root"))
    return _clean_edges(
        joined.select(endpoints.alias("node"), col("least").alias("root"))
    )
