"""Communities: groups of users who are far more active with each other than with everyone else.

A division is good if much activity stays inside its communities, compared with what would
by chance: its quality is the sum over communities of inside / all - (ends / all) ** 2.
Users start alone and, half of them at a time, move to the neighbouring community that raises
quality most. When moving gains little, each community becomes one node of a smaller
network, and its nodes move in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.log import distinct_rows

#: A step that raises quality by a smaller share than this ends a level, and such a level ends the search.
LEAST_GAIN = 0.02


def activity_links(log: DataFrame) -> DataFrame:
    """Total strength between two different users, both ways summed, as node, other and weight; each pair in both orders."""
    a, b = F.col("source_user"), F.col("friend")
    pairs = distinct_rows(log).where(a != b).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(F.sum(F.col("connection_strength").cast("double")).alias("weight"))
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "weight"), F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "weight"))))


def _choices(links: DataFrame, seats: DataFrame, everything: float) -> DataFrame:
    """Per node: its community, the best one for it, and the weight of its links into its own."""
    around = links.join(seats.select(F.col("node").alias("other"), "community"), "other").select("node", "degree", "community", "weight", F.lit(False).alias("own"))
    own = seats.select("node", "degree", "community", F.lit(0.0).alias("weight"), F.lit(True).alias("own"))
    near = around.unionByName(own).groupBy("node", "degree", "community").agg(F.sum("weight").alias("weight"), F.max("own").alias("own"))
    near = near.join(seats.groupBy("community").agg(F.sum("degree").alias("total")), "community")
    others = F.col("total") - F.when(F.col("own"), F.col("degree")).otherwise(0.0)
    gain = F.col("weight") - F.col("degree") * others / everything
    return near.groupBy("node", "degree").agg(
        F.max(F.when(F.col("own"), F.col("community"))).alias("community"),
        F.max(F.struct(gain, "own", -F.col("community"), "community"))["community"].alias("best"),
        F.max(F.when(F.col("own"), F.col("weight"))).alias("kept"),
    )


def _settle(links: DataFrame, seats: DataFrame, inside: float, everything: float) -> tuple[DataFrame, float, float]:
    """Move nodes until quality hardly rises; returns the best division, its quality, and that of the start."""
    best, quality, start, step = seats, None, None, 0
    while True:
        choices = _choices(links, seats, everything).checkpoint()
        ends = choices.groupBy("community").agg((F.sum("degree") / everything).alias("share"), F.sum("kept").alias("kept"))
        kept, spread = ends.agg(F.sum("kept"), F.sum(F.col("share") ** 2)).first()
        reached = (inside + kept) / everything - spread
        if quality is not None and reached - quality <= LEAST_GAIN * abs(reached):
            return (seats, reached, start) if reached > quality else (best, quality, start)
        best, quality, start, step = seats, reached, reached if start is None else start, step + 1
        moves = F.xxhash64("node", F.lit(step)) % 2 == 0
        seats = choices.select("node", "degree", F.when(moves, F.col("best")).otherwise(F.col("community")).alias("community"))


def find_communities(log: DataFrame) -> tuple[DataFrame, float | None]:
    """user_id, community_id (its smallest user) and members for every user of the log, and the division's quality.

    Exactly repeated rows count once. Users without neighbours are alone; if there are no
    links at all, quality is None.
    """
    links = activity_links(log).checkpoint()
    everything = links.agg(F.sum("weight")).first()[0]
    users = log.select(F.explode(F.array("source_user", "friend")).alias("user_id")).distinct().select("user_id", F.col("user_id").alias("node")).checkpoint()
    inside, quality, start = 0.0, None, None
    degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
    while everything and (quality is None or quality - start > LEAST_GAIN * abs(quality)):
        links = links.join(degrees, "node").checkpoint()
        seats, quality, start = _settle(links, degrees.withColumn("community", F.col("node")), inside, everything)
        moved = seats.select("node", "community")
        users = users.join(moved, "node", "left").select("user_id", F.coalesce("community", "node").alias("node")).checkpoint()
        ends = links.join(moved, "node").select("other", "weight", F.col("community").alias("a")).join(moved.withColumnRenamed("node", "other"), "other")
        merged = ends.groupBy(F.col("a").alias("node"), F.col("community").alias("other")).agg(F.sum("weight").alias("weight")).checkpoint()
        inside += merged.where("node = other").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
        links = merged.where("node != other")
        degrees = seats.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")).checkpoint()
    named = users.groupBy("node").agg(F.min("user_id").alias("community_id"), F.count("*").alias("members"))
    return users.join(named, "node").select("user_id", "community_id", "members"), quality
