"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the id columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node, component`` with one row for
    each node that has a link to another one.  Links are only ever moved
    between tables: each round points the larger neighbours of a node at its
    smallest neighbour, then the node itself, until every component is a star.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = store(edges, "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(moved.union(lowest).distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = after
