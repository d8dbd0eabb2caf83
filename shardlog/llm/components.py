"""Connected components using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A chain of n nodes takes about
log n iterations. No step collects a node's neighbours: minima are aggregated on the map side, and adaptive
query execution splits joins skewed by high-degree nodes. Each step is materialized to shared storage, so
losing an executor costs only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shardlog.session import configure
from shardlog.workspace import materialize, scratch


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node.

    ``input_edges`` has two columns of the same orderable type. Edge direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    oriented_edges = input_edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with scratch(configure(input_edges.sparkSession)) as materializer:
        edges = materializer(oriented_edges.distinct())
        while not _is_star_forest(edges):
            for step in (_large_star, _small_star):
                edges = materializer.replace(edges, step(edges))
        return materialize(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark splits a skewed join only if both sides come straight from a shuffle. Joining on an
    # aggregated copy of the key keeps it from reusing this aggregation's partitioning.
    return (
        edges.groupBy("node")
        .agg(F.max("node").alias("origin"), F.min("root").alias("lowest"))
        .drop("node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_min_neighbours(edges), col("root") == col("origin"), "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), col("node") == col("origin"))
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single edge, to a smaller node, or only edges to larger nodes."""
    endpoints = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) as (id, down, up)")
    return (
        endpoints.groupBy("id")
        .agg((F.sum("down") + F.max("up")).alias("roles"))
        .where("roles > 1")
        .count()
        == 0
    )
