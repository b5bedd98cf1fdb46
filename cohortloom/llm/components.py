"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.frames import explode_rows
from cohortloom.operators.joins import join_lookup, broadcast_or_salted_join
from cohortloom.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two node columns. The output has no rows for the roots themselves. The edge
    count never grows, and every step is materialized to shared storage.
    """
    directed_edges = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("node", "root")
    edges = _stored(directed_edges)
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_stored(_large_star(edges))))
    return edges


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != root").distinct(), "components")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    with_min_neighbour = broadcast_or_salted_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return with_min_neighbour.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = join_lookup(edges, _min_neighbours(edges), ["node"])
    return with_min_neighbour.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another node."""
    endpoints = explode_rows(
        [{"end": F.col("node"), "roots": 1}, {"end": F.col("root"), "roots": 0}]
    )
    by_endpoint = edges.select(endpoints).groupBy("end")
    degrees = by_endpoint.agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").count() == 0
