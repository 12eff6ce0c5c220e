"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every node that has an edge, with the smallest node it can reach.

    Alternates two steps until nothing changes: each node's larger neighbours are tied to its
    smallest neighbour, then its smaller ones are.  The edge table never grows beyond its first
    size, stars form within a few rounds, and a node with very many neighbours is reduced to its
    minimum on every map task.  Loops and null ends are ignored.
    """
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    links, before = stored(links, "links"), None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select(F.col("lo"), F.col("hi")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(smallest, "u").where("v != m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        floor = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(floor, "hi")
        links = (small.select("hi", F.col("m").alias("lo"))
                 .union(small.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
                 .distinct())
        links = stored(links, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("lo").alias("node")).distinct()
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
