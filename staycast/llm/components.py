"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from staycast.llm.tables import materialize, stored_result
from staycast.operators.keys import lookup


@stored_result
def component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its connected component.

    Roots have no row of their own. The number of iterations is logarithmic in the component size, and no step collects
    a node's neighbours in one place.
    """
    id_cols = links.columns
    edges = materialize(
        links.select(
            greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
        ).filter("node != root")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = lookup(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return new_edges.distinct()
