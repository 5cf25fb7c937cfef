"""Graph measures over an edge table (``src``, ``dst``) without a graph library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def in_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Incoming edges and distinct sources per vertex; vertices without incoming edges are left out."""
    return edges.groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("in_degree"),
                                                     F.countDistinct(src).alias("sources"))


def count_edges(edges: DataFrame, predicate) -> int:
    """Edges meeting a predicate."""
    return edges.where(predicate).count()


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.01, iterations: int = 20,
             checkpoint_every: int = 5, vid: str = "id") -> DataFrame:
    """PageRank in the GraphX convention: every rank starts at 1 and each round sets
    ``rank(v) = reset + (1 - reset) * sum(rank(u) / outdeg(u))`` over edges u -> v.
    The result is scaled so the ranks sum to the number of vertices.

    Each round is a join of the ranks with the weighted edge table and a
    ``groupBy`` on the destination. Edges are partitioned by source once and stay so,
    and only ranks are shuffled. The plan is checkpointed every few rounds so
    lineage stays short and a lost executor recomputes at most those rounds.
    """
    shared_dir(vertices.sparkSession)
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = vertices.select(F.col(vid).alias("id")).distinct().select("id", F.lit(1.0).alias("rank")).checkpoint(eager=True)
    v = ranks.select("id")
    e = edges.select("src", "dst").distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w")).repartition(parts, "src").persist()
    for i in range(1, iterations + 1):
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("_in")))
        ranks = (v.join(contrib, "id", "left")
                 .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")))
        if i % checkpoint_every == 0 or i == iterations:
            ranks = ranks.checkpoint(eager=True)
    weighted.unpersist()
    total = ranks.select(F.sum("rank")).scalar()
    n = ranks.select(F.count(F.lit(1)).cast("double")).scalar()
    return ranks.select("id", (F.col("rank") * n / total).alias("pagerank"))
