"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import stored
from airledger.operators.joins import broadcast_materialized_if_small


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no output row. Only aggregations and joins are used, so adjacency lists are
    never collected. Even a long chain converges in a logarithmic number of iterations.
    """
    id_columns = links.columns
    edges = links.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    while True:
        edges = stored(edges.where("node != root").distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    has_extra_edges = (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("id").agg(has_extra_edges).where("tangled").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum neighbour, so joins can broadcast it or split skewed keys."""
    return broadcast_materialized_if_small(
        stored(edges.groupBy("node").agg(F.min("root").alias("least")), "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
