"""Connected components of a large graph, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.session import checkpoint_root

EDGES_PER_TASK = 1 << 18  # 4 MB of edges; fewer would leave mostly files and task starts


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for edges (``a``, ``b``).

    Neighbours are re-attached to the smallest node known nearby (alternating large and
    small stars) until every component is one star. That takes about as many steps as the
    logarithm of the longest path. Each step is checkpointed, so a lost executor costs one
    step. Nodes without an edge to another node are not returned.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    seen, count = None, edges.count()
    while True:
        tasks = count // EDGES_PER_TASK + 1
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        small = small.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a > b").coalesce(tasks)
        edges = small.distinct().coalesce(tasks).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, count = now, now[0]
