"""How connections change over time, who listens to whom, and which follows are alive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.log import distinct_rows


def connection_strength_trend(log: DataFrame) -> DataFrame:
    """Each ordered pair's strength batch by batch within a stream, with the change since its previous batch.

    Exactly repeated rows count once. A pair's first batch has a null change.
    """
    pair = Window.partitionBy("stream_id", "source_user", "friend")
    strength = F.col("connection_strength")
    return distinct_rows(log).select(
        "stream_id", "source_user", "friend", "batch_id", "connection_strength",
        (strength - F.lag(strength).over(pair.orderBy("batch_id"))).alias("change"),
        F.min("batch_id").over(pair).alias("first_batch"),
        F.max("batch_id").over(pair).alias("last_batch"),
    )


def tidy_language(column: str) -> Column:
    """A language code without case or outer white space, with '-' for '_'; null if nothing is left."""
    tidy = F.translate(F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")), "_", "-")
    return F.when(tidy != "", tidy)


def audience_languages(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user and language: who sends events to them, how many and how strongly, and the share of the audience.

    Languages are compared without case, outer white space, and with '_' as '-'; a missing one is 'unknown'.
    """
    audience = distinct_rows(log).where("source_user <> friend").groupBy("friend", "source_user").agg(F.sum("connection_strength").alias("strength"))
    spoken = profiles.select(F.col("user_id").alias("source_user"), tidy_language("language").alias("language"))
    known = audience.join(spoken, "source_user", "left").groupBy(F.col("friend").alias("streamer_id"), F.coalesce("language", F.lit("unknown")).alias("language"))
    counted = known.agg(F.count("*").alias("viewers"), F.sum("strength").alias("total_strength"))
    return counted.withColumn("viewer_share", F.col("viewers") / F.sum("viewers").over(Window.partitionBy("streamer_id")))


def follow_activity(history: DataFrame, log: DataFrame) -> DataFrame:
    """Each ordered pair that follows or connects: 'active' if both, 'dormant' if it only follows, 'new' if it only connects."""
    follows = history.where("user_id_1 is not null and user_id_2 is not null").select(
        F.col("user_id_1").alias("user_id"), F.col("user_id_2").alias("followed_id"), F.lit(True).alias("follows"), F.lit(None).cast("bigint").alias("strength")
    )
    live = distinct_rows(log).select(F.col("source_user").alias("user_id"), F.col("friend").alias("followed_id"), F.lit(False).alias("follows"), F.col("connection_strength").alias("strength"))
    pairs = follows.unionByName(live).groupBy("user_id", "followed_id").agg(F.max("follows").alias("follows"), F.sum("strength").alias("strength"))
    state = F.when(~F.col("follows"), "new").when(F.col("strength").isNull(), "dormant").otherwise("active")
    return pairs.select("user_id", "followed_id", state.alias("state"), F.coalesce("strength", F.lit(0)).cast("bigint").alias("total_strength"))
