"""Connected components of a graph held as a table of edges, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    larger = both.where("low > node").join(least, "node")
    return larger.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionAll(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the smallest node it reaches.

    Alternates the large-star and small-star steps until nothing changes; every step is a few
    shuffles of the edges, which never grow in number. Edges with a null end and loops count for
    nothing.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"), F.col(a).isNull() | F.col(b).isNull())
    stars = ends.toDF("node", "low", "open").where("not open and low < node").select("node", "low").distinct()
    stars, before = stars.checkpoint(), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionAll(roots)
