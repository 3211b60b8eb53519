"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart import settings


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``edges`` (two columns ``a`` and ``b`` of one type).

    Every node points to its smallest neighbour; each round lets pointers jump to where their target
    points, and links the targets of a node's other edges, until all nodes point to the smallest one
    of their component. Edges to nothing or to the node itself are ignored. Both sides of the joins are stored
    tables, so a node with a large part of all edges is split among tasks.
    Returns ``node`` and ``component``; the smallest node of each component has no row.
    """
    settings.ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    while True:
        pointers = links.groupBy("node").agg(F.min("root").alias("up")).checkpoint()
        onward = pointers.select(F.col("node").alias("at"), F.col("up").alias("next"))
        jumped = pointers.join(onward, F.col("up") == F.col("at"), "left").select(
            "node", F.coalesce("next", "up").alias("root"), F.col("next").isNotNull().alias("moved"))
        others = links.join(pointers, "node").where("root <> up").select(
            F.col("root").alias("node"), F.col("up").alias("root"), F.lit(True).alias("moved"))
        links = jumped.union(others).groupBy("node", "root").agg(F.max("moved").alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.select("node", F.col("root").alias("component"))
