"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Returns (node, component): each node that has an edge, and the smallest node it can reach.

    Distributed union-find by alternating stars: every node hangs its larger neighbours, then
    its smaller ones, on the smallest node it knows, until nothing changes. Rounds grow with the
    logarithm of the longest path. Neighbours are never gathered into a list: a node keeps only
    the minimum, so a hub with many edges is combined before the shuffle. Each round is
    checkpointed to the shared folder, so a lost executor costs one round at most.
    Edges with a null end and loops are ignored.
    """
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") < F.col("v"))).distinct().checkpoint()
    seen = None
    while True:
        both = now.select("v", "u").union(now.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.where("u < v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(
            F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
        now = small.select("e.*").where("u < v").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        now.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
