"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and the number of edges never grows. Neighbours are aggregated with
``min`` and never collected, so high-degree nodes do not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.skew import join_aggregate
from barloom.storage import discard, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components of a two-column edge list as ``(node, root)`` rows.

    ``root`` is the smallest node in the component. Roots and nodes without an edge to another
    node have no row of their own.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(_distinct_edges(edges), "components")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(previous_edges)), "components")
        discard(previous_edges)
    return edges


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if it is smaller."""
    min_neighbours = _min_roots(edges).withColumnRenamed("node", "root")
    return join_aggregate(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its smallest root."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_roots(edges), ["node"])
    return _distinct_edges(
        joined.select(new_node.alias("node"), F.col("least").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("links"), F.count_if(F.col("role") == "node").alias("roots")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
