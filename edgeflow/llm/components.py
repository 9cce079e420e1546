"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    links has two long columns, a and b; direction, repeats and self-links do not
    matter, and rows with a null are ignored. Returns node and component for every
    node that is not itself the smallest of its component. Alternates two steps that
    hang each node's neighbours under the smallest of them, which needs about
    log(nodes) passes; each pass is checkpointed to shared storage.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and node != low")
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("least"))
        hung = both.join(smallest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        smallest = hung.groupBy("node").agg(F.min("low").alias("least"))
        below = hung.join(smallest, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = below.unionByName(smallest.withColumnRenamed("least", "low")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("low", "component")
        before = state
