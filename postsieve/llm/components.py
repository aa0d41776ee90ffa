"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps reconnect a node's neighbours to the smallest node in its neighbourhood, until every
component is a star around its smallest node. Each step is an aggregation plus a join salted by
degree, which handles skew from nodes with any number of neighbours. Each step's output is written
to shared storage to truncate the lineage.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, xxhash64

from postsieve.operators.joins import join_salted
from postsieve.sources.workspace import Scratch


def connected_components(raw_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` that has an edge with its ``root``, the smallest node in its component.

    ``raw_edges`` has two node columns. Edges are undirected and deduplicated; self-loops and edges
    with a null endpoint are ignored. The result is backed by files in ``scratch``.
    """
    endpoints = [
        greatest(*raw_edges.columns).alias("high"),
        least(*raw_edges.columns).alias("low"),
    ]
    edges = scratch.store(raw_edges.select(*endpoints).filter("high > low").distinct())
    steps = cycle([_large_star, _small_star])
    while True:
        nodes = scratch.store(_aggregate_neighbours(edges))
        if nodes.filter("smallest < node AND n > 1").isEmpty():
            scratch.release(edges)
            return nodes.select("node", col("smallest").alias("root"))
        prev_edges = edges
        edges = scratch.store(next(steps)(edges, nodes).distinct())
        scratch.release(prev_edges, nodes)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree ``n`` and the ``smallest`` among itself and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("n")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_salted(
        edges.withColumnRenamed("low", "node"), nodes, "node", xxhash64("high")
    )
    return joined.selectExpr("high", "smallest AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_salted(
        edges.withColumnRenamed("high", "node"), nodes, "node", xxhash64("low")
    )
    return joined.selectExpr("if(low = smallest, node, low) AS high", "smallest AS low")
