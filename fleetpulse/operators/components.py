"""Connected components of a graph given as a table of edges.

Every node is moved towards the smallest node it can see (large-star and small-star steps).
The number of rounds grows with the logarithm of the graph's size, not with its diameter, so
long chains converge quickly. Each round is written with ``checkpoint()``: plans stay short
and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``(node, component)`` for each node of an edge; a component is its smallest node.

    Edges count in both directions; repeated edges, loops and edges with a null end are fine
    (a node that only has loops is left out).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .filter("high != low").distinct().checkpoint()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = links.select(F.col("low").alias("high"), F.col("high").alias("node")).join(nearest, "high")
        links = larger.select(F.col("node").alias("high"), F.least("least", "high").alias("low")).distinct()
        nearest = links.groupBy("high").agg(F.min("low").alias("least"))
        smaller = links.join(nearest, "high")
        links = (
            smaller.filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(nearest.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
