"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the edges ``a, b``.

    Each step replaces a node's neighbours by links to the smallest of them.  Stars shrink to
    one level in a number of steps that grows with the logarithm of the component size; every
    step is written to the checkpoint folder.
    """
    edges = stable(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        edges = stable(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
        edges.select("b", "b").distinct())
