"""Measures of each user's place in the whole network: how close-knit their circle is, and their influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.log import distinct_rows
from edgeflow.session import shuffle_partitions

DAMPING = 0.85
#: Largest relative change of any score in the last step. An error can outlast a step by
#: about log(users) / (1 - DAMPING) steps, so this keeps every score within 0.1 % of its limit.
LAST_CHANGE = 5e-6
#: Users that a step of core_groups looks up are sent to every task up to this many, and joined by a shuffle beyond it.
MOST_BROADCAST = 1_000_000


def circle_cohesion(log: DataFrame) -> DataFrame:
    """Per user: distinct neighbours, links among them, and their share of all possible links (null below two neighbours).

    Every link points from its less connected end to the other. A triangle is then
    found once, and no user has more than about sqrt(2 * links) outgoing links, which bounds
    the paths that are followed even around hubs.
    """
    a, b = F.col("source_user"), F.col("friend")
    pairs = log.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("user_id"), (F.col("a") != F.col("b")).cast("int").alias("linked"))
    degrees = ends.groupBy("user_id").agg(F.sum("linked").alias("neighbours"))
    known = (
        pairs.where("a != b")
        .join(degrees.select(F.col("user_id").alias("a"), F.col("neighbours").alias("na")), "a")
        .join(degrees.select(F.col("user_id").alias("b"), F.col("neighbours").alias("nb")), "b")
    )
    one, two = F.struct(F.col("na").alias("n"), F.col("a").alias("id")), F.struct(F.col("nb").alias("n"), F.col("b").alias("id"))
    links = known.select(F.least(one, two)["id"].alias("low"), F.greatest(one, two)["id"].alias("high"))
    paths = links.withColumnRenamed("high", "middle").join(links.withColumnRenamed("low", "middle"), "middle")
    triangles = paths.join(links, ["low", "high"]).select(F.explode(F.array("low", "middle", "high")).alias("user_id"))
    inside = triangles.groupBy("user_id").agg(F.count("*").alias("neighbour_links"))
    n, found = F.col("neighbours"), F.coalesce("neighbour_links", F.lit(0)).cast("long")
    return degrees.join(inside, "user_id", "left").select(
        "user_id", "neighbours", found.alias("neighbour_links"), F.when(n > 1, found / (n * (n - 1) / 2)).alias("cohesion")
    )


def user_influence(log: DataFrame) -> DataFrame:
    """Score of each user: high if influential users direct much of their activity at them. Scores sum to 1.

    A weighted PageRank over summed strengths. Users who send nothing spread their score
    evenly over all. Each step is checkpointed, and only two sums per step reach the driver.
    Links are dealt by sender once and stay where they are, so a step moves only scores.
    """
    rows = distinct_rows(log)
    weights = rows.where("source_user != friend").groupBy("source_user", "friend").agg(F.sum("connection_strength").alias("weight")).checkpoint()
    sent = weights.groupBy("source_user").agg(F.sum("weight").alias("total")).where("total > 0")
    links = weights.join(sent, "source_user").select("source_user", F.col("friend").alias("user_id"), (F.col("weight") / F.col("total")).alias("share"))
    links = links.repartition(shuffle_partitions(log.sparkSession), "source_user").persist()
    users = rows.select(F.explode(F.array("source_user", "friend")).alias("user_id")).distinct()
    users = users.join(sent.select(F.col("source_user").alias("user_id"), F.lit(True).alias("sends")), "user_id", "left").checkpoint()
    count, senders = users.agg(F.count("*"), F.count("sends")).first()
    scores = users.withColumn("score", F.lit(1 / max(count, 1)))
    active, change = senders / max(count, 1), 1.0 if count else 0.0
    while change > LAST_CHANGE:
        received = links.join(scores.select(F.col("user_id").alias("source_user"), "score"), "source_user").select(
            "user_id", F.lit(None).cast("boolean").alias("sends"), F.lit(None).cast("double").alias("before"), (F.col("share") * F.col("score")).alias("received")
        )
        kept = scores.select("user_id", "sends", F.col("score").alias("before"), F.lit(0.0).alias("received"))
        summed = kept.unionByName(received).groupBy("user_id").agg(F.max("sends").alias("sends"), F.max("before").alias("before"), F.sum("received").alias("received"))
        scores = summed.select("user_id", "sends", "before", (DAMPING * F.col("received") + (1 - DAMPING * active) / count).alias("score")).checkpoint()
        change, active = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")), F.coalesce(F.sum(F.when(F.col("sends"), F.col("score"))), F.lit(0.0))).first()
    links.unpersist()
    return scores.select("user_id", "score")


def _lookup(users: DataFrame) -> DataFrame | None:
    """Mark a table of users for broadcast if it is small, so that links stay where they are; None if it is empty."""
    count = users.count()
    return None if not count else F.broadcast(users) if count <= MOST_BROADCAST else users


def _passed_by(links: DataFrame, dropped: DataFrame, cores: DataFrame) -> DataFrame:
    """Users with a neighbour (``other``) who stood at their core or above before, and stands below it now."""
    passed = links.join(dropped, "other").select("user_id", "now", "before").distinct()
    return passed.join(cores.select("user_id", "core"), "user_id").where("now < core AND core <= before").select("user_id").distinct()


def core_groups(log: DataFrame) -> DataFrame:
    """How deep each user sits in the network: the largest k for which they belong to a group who all have k neighbours in it.

    Everybody starts at their number of neighbours and drops to the largest k for which k neighbours
    still stand at k or more, until nobody drops. After the first step, only users with a neighbour who has
    just dropped below them are looked at. A hub's neighbours are first counted by level, so
    no task holds them one by one. Users whom only self-loops name have core 0.
    """
    a, b = F.col("source_user"), F.col("friend")
    pairs = log.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    ends = F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("user_id"), F.col("a").alias("other")))
    links = pairs.select(F.inline(ends)).checkpoint()
    cores = links.groupBy("user_id").agg(F.count("*").alias("core")).checkpoint()
    near = links
    while True:
        levels = near.join(cores.select(F.col("user_id").alias("other"), F.col("core").alias("level")), "other").groupBy("user_id", "level").count()
        above = F.sum("count").over(Window.partitionBy("user_id").orderBy(F.desc("level")))
        reached = levels.select("user_id", F.least("level", above).alias("reached")).groupBy("user_id").agg(F.max("reached").alias("reached"))
        cores = cores.join(reached, "user_id", "left").select("user_id", F.least("core", "reached").alias("core"), F.col("core").alias("before")).checkpoint()
        dropped = _lookup(cores.where("core < before").select(F.col("user_id").alias("other"), F.col("core").alias("now"), "before"))
        if dropped is None:
            break
        unsettled = _lookup(_passed_by(links, dropped, cores).checkpoint())
        if unsettled is None:
            break
        near = links.join(unsettled, "user_id", "left_semi")
    everyone = log.select(F.explode(F.array(a, b)).alias("user_id")).distinct()
    return everyone.join(cores, "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
