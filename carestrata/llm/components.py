"""Connected components using the small-star/large-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.keyed import salted_join
from carestrata.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the component's minimum node.

    The minimum node itself is omitted from the output. Iterations never increase the edge count, and the
    number of iterations is logarithmic in the component size.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = checkpoint(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0


def _smallest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    joined = salted_join(edges, _smallest_neighbours(edges, "high"), "high", "low")
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    joined = salted_join(
        edges, _smallest_neighbours(edges, "low"), "low", "high", "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()
