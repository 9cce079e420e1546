"""Whom users are likely to connect to next, from strength-weighted random walks.

Each user sends out a fixed number of walks of three steps. Whoever the walks come by, and
is not connected to the user yet, is recommended in order of visits. So the work grows with
the number of users, not with the pairs of users around a hub.

A user's neighbours are kept in slots of about SLOT neighbours, and a walk picks a slot
before it picks a neighbour. A hub's walks and neighbours are thereby spread over many tasks.
Walks of one user that came the same way are one row with their number. From there they go to each
neighbour in proportion to its weight, and chance decides only how the number is rounded.
Random numbers are hashes of user, way and step, so a task that runs again takes the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.log import distinct_rows
from edgeflow.operators.ranking import rank_within
from edgeflow.session import checkpoint_root

WALKS, STEPS, LISTED, SLOT = 60, 3, 10, 64
#: Popular users looked up in a broadcast table when walks find too few; less popular ones are joined by rank.
WELL_KNOWN = 1_000
#: Users with several slots are looked up in a broadcast table up to this many, and joined by a shuffle beyond it.
MOST_BROADCAST = 1_000_000


def links_of(log: DataFrame) -> DataFrame:
    """Both ends of each connection between two different users, with its total strength: ``user_id, other, strength``."""
    a, b = F.col("source_user"), F.col("friend")
    pairs = distinct_rows(log).where(a != b).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    pairs = pairs.agg(F.sum(F.col("connection_strength").cast("double")).alias("strength"))
    ends = F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("user_id"), F.col("a").alias("other")))
    return pairs.select(F.explode(ends).alias("end"), "strength").select("end.*", "strength")


def _random(*parts: Column | str) -> Column:
    """An even number from 0 up to 1 that depends only on its parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _known_sizes(sizes: DataFrame) -> DataFrame:
    """Mark a lookup of users with more than one slot for broadcast, if it is small."""
    return F.broadcast(sizes) if sizes.count() <= MOST_BROADCAST else sizes


def _in_slots(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each neighbour's share of its slot, as a stretch from 0 to 1: ``at, slot, next, onward, low, high``.

    ``sizes`` has the number of slots of users with more than one; ``onward`` is that of the neighbour.
    """
    sized = links.join(sizes, "user_id", "left").join(sizes.select(F.col("user_id").alias("other"), F.col("slots").alias("onward")), "other", "left")
    placed = sized.select(
        F.col("user_id").alias("at"), F.pmod(F.xxhash64("other"), F.coalesce("slots", F.lit(1))).cast("int").alias("slot"),
        # Strengths differ by orders of magnitude, so walks follow their logarithm.
        F.col("other").alias("next"), F.coalesce("onward", F.lit(1)).alias("onward"), F.log1p(F.greatest("strength", F.lit(1.0))).alias("weight"),
    )
    slot, start = Window.partitionBy("at", "slot").orderBy("next"), Window.unboundedPreceding
    before, upto, total = (F.sum("weight").over(slot.rowsBetween(start, end)) for end in (-1, 0, Window.unboundedFollowing))
    return placed.select("at", "slot", "next", "onward", (F.coalesce(before, F.lit(0.0)) / total).alias("low"), (upto / total).alias("high"))


def _walks_within(low: Column, high: Column, chance: Column) -> Column:
    """How many of evenly spread ``walks`` fall between two shares; over adjoining stretches from 0 to 1 they add up to all."""
    return (F.ceil(F.col("walks") * high - chance) - F.ceil(F.col("walks") * low - chance)).cast("int")


def _step(walks: DataFrame, held: DataFrame, step: int) -> DataFrame:
    """Move walks (``user_id, before, at, slots, walks``) on to neighbours of where they are."""
    way = ["user_id", "before", "at"]
    chance, slots = _random(*way, F.lit(2 * step)), F.col("slots")
    spread = walks.withColumn("part", F.explode(F.sequence(F.lit(0), F.least("walks", "slots") - 1)))
    few = slots <= F.col("walks")
    spread = spread.select(
        *way, F.when(few, F.col("part")).otherwise(F.floor((F.col("part") + chance) * slots / F.col("walks"))).cast("int").alias("slot"),
        F.when(few, _walks_within(F.col("part") / slots, (F.col("part") + 1) / slots, chance)).otherwise(1).alias("walks"),
    )
    gone = _walks_within(F.col("low"), F.col("high"), _random(*way, "slot", F.lit(2 * step + 1)))
    moved = spread.join(held, ["at", "slot"]).select("user_id", F.col("at").alias("before"), F.col("next").alias("at"), F.col("onward").alias("slots"), gone.alias("walks"))
    return moved.where("walks > 0")


def _visits(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Users that each user's walks come by after the first step: ``user_id, other, visits``."""
    sizes = _known_sizes(degrees.where(F.col("degree") > SLOT).select("user_id", F.ceil(F.col("degree") / SLOT).cast("int").alias("slots")))
    held = _in_slots(links, sizes).checkpoint()
    me = F.col("user_id")
    walks = degrees.join(sizes, "user_id", "left").select("user_id", me.alias("before"), me.alias("at"), F.coalesce("slots", F.lit(1)).alias("slots"), F.lit(WALKS).alias("walks"))
    seen = []
    for step in range(1, STEPS + 1):
        walks = _step(walks, held, step)
        if step > 1:
            seen.append(walks.select("user_id", F.col("at").alias("other"), "walks").where("user_id != other"))
    visited = seen[0]
    for more in seen[1:]:
        visited = visited.unionByName(more)
    return visited.groupBy("user_id", "other").agg(F.sum("walks").alias("visits"))


def _best(scored: DataFrame) -> DataFrame:
    """Each user's LISTED best rows, with their position."""
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "other"))
    return scored.withColumn("position", place).where(F.col("position") <= LISTED)


def _popular(links: DataFrame, degrees: DataFrame, everyone: DataFrame, listed: DataFrame) -> DataFrame:
    """The most connected users who are new to those with fewer than LISTED rows so far.

    A user with d connections knows at most d of the first d + LISTED + 1 others, so no more
    need to be looked at. All such users together look at no more rows than there are links.
    """
    ranked = rank_within(everyone.join(degrees, "user_id", "left").select("user_id", F.coalesce("degree", F.lit(0)).alias("degree")), [], ["-degree", "user_id"], "popularity")
    ranked = ranked.select(F.col("user_id").alias("other"), "popularity").checkpoint()
    found = listed.groupBy("user_id").agg(F.count("*").alias("found"))
    short = degrees.join(found, "user_id", "left").where(F.coalesce("found", F.lit(0)) < LISTED)
    asked = short.select("user_id", F.explode(F.sequence(F.lit(1), F.col("degree").cast("int") + 2 * LISTED + 1)).alias("popularity"))
    known = asked.where(F.col("popularity") <= WELL_KNOWN).join(F.broadcast(ranked.where(F.col("popularity") <= WELL_KNOWN)), "popularity")
    others = asked.where(F.col("popularity") > WELL_KNOWN).join(ranked.where(F.col("popularity") > WELL_KNOWN), "popularity")
    new = known.unionByName(others).where("user_id != other").join(links, ["user_id", "other"], "left_anti").join(listed, ["user_id", "other"], "left_anti")
    # Any visit counts for more than popularity.
    return _best(new.select("user_id", "other", (1 / (4 * STEPS * WALKS * F.col("popularity"))).alias("score"))).drop("position")


def recommend_connections(log: DataFrame) -> DataFrame:
    """Ten users for each user with a connection, likeliest first: ``user_id, position, recommended_user, score``.

    Nobody is recommended to themselves or to someone already connected to them in either
    direction. Exactly repeated log rows count once. If walks find fewer than ten, the most connected users
    follow; a user has a shorter list only if nobody else remains.
    """
    checkpoint_root(log.sparkSession)
    links = links_of(log).checkpoint()
    degrees = links.groupBy("user_id").agg(F.count("*").alias("degree")).checkpoint()
    new = _visits(links, degrees).join(links, ["user_id", "other"], "left_anti")
    listed = _best(new.select("user_id", "other", (F.col("visits") / (STEPS * WALKS)).alias("score"))).drop("position").checkpoint()
    everyone = log.select(F.explode(F.array("source_user", "friend")).alias("user_id")).distinct()
    answer = _best(listed.unionByName(_popular(links, degrees, everyone, listed)))
    return answer.select("user_id", "position", F.col("other").alias("recommended_user"), "score")


def recovered_share(log: DataFrame) -> DataFrame:
    """How well recommendations foresee connections: withhold a tenth, learn from the rest, look for them in the lists.

    One row: ``withheld`` (connections, counted once from each end), ``recovered`` (their share in
    the lists) and ``at_random`` (the expected share for ten random unconnected users).
    """
    a, b = F.col("source_user"), F.col("friend")
    hidden = F.pmod(F.xxhash64(F.least(a, b), F.greatest(a, b)), F.lit(10)) == 0
    learned = log.where(~hidden | (a == b))
    users = log.select(F.explode(F.array("source_user", "friend")).alias("user_id")).distinct().count()
    degrees = links_of(learned).groupBy("user_id").agg(F.count("*").alias("degree"))
    withheld = links_of(log.where(hidden)).select("user_id", F.col("other").alias("recommended_user")).join(degrees, "user_id", "left")
    lists = recommend_connections(learned).select("user_id", "recommended_user", F.lit(1.0).alias("hit"))
    chance = F.least(F.lit(1.0), LISTED / (users - 1 - F.coalesce("degree", F.lit(0))))
    return withheld.join(lists, ["user_id", "recommended_user"], "left").agg(
        F.count("*").alias("withheld"), F.avg(F.coalesce("hit", F.lit(0.0))).alias("recovered"), F.avg(chance).alias("at_random")
    )
