"""Health of a message topic hour by hour: volume, rejects, lost offsets and how late messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.functions.codec import epoch_millis
from edgeflow.operators.messages import parse_edges, valid_edge

#: Offsets whose gaps one task looks for at a time.
OFFSETS_PER_SLICE = 1_000_000
_HOUR = ["topic", "partition_id", "arrival_hour"]


def missing_offsets(messages: DataFrame, slice_size: int = OFFSETS_PER_SLICE) -> DataFrame:
    """Per topic, partition and arrival hour: offsets skipped right before its messages; hours without gaps may be absent.

    A topic often has few partitions, so each is searched in slices of offsets. What is
    skipped between two slices follows from the last offset of one and the first of the next.
    """
    partition = ["topic", "partition_id"]
    hour = F.floor(F.unix_micros("broker_ts") / 3_600_000_000).alias("arrival_hour")
    places = messages.select(*partition, hour, "msg_offset", F.floor(F.col("msg_offset") / slice_size).alias("slice"))
    skipped = F.greatest(F.col("msg_offset") - F.col("previous") - 1, F.lit(0))
    before = F.lag("msg_offset").over(Window.partitionBy(*partition, "slice").orderBy("msg_offset"))
    inside = places.withColumn("previous", before).select(*_HOUR, skipped.alias("missing"))
    edges = places.groupBy(*partition, "slice").agg(F.min(F.struct("msg_offset", "arrival_hour")).alias("first"), F.max("msg_offset").alias("last"))
    last = F.lag("last").over(Window.partitionBy(*partition).orderBy("slice"))
    between = edges.select(*partition, "first.*", last.alias("previous")).select(*_HOUR, skipped.alias("missing"))
    return inside.unionByName(between).where("missing > 0").groupBy(*_HOUR).agg(F.sum("missing").alias("missing_offsets"))


def ingest_health(messages: DataFrame) -> DataFrame:
    """Per topic, partition and arrival hour: messages, rejected ones, missing offsets, median and 99th percentile of lag.

    Lag is arrival minus event time, and negative for events stamped ahead of their arrival.
    A rejected message has one too if its timestamp can be read. Percentiles are exact: equal
    lags are counted first, so an hour's messages never meet one by one.
    """
    hour = F.floor(F.unix_micros("broker_ts") / 3_600_000_000).alias("arrival_hour")
    arrived, sent = epoch_millis("broker_ts"), F.col("timestamp")
    # A nonsensical timestamp can put the lag beyond 64 bits.
    lag = F.coalesce(F.try_subtract(arrived, sent).cast("double"), arrived.cast("double") - sent.cast("double"))
    parsed = parse_edges(messages, keep=["topic", "partition_id", "broker_ts"])
    levels = (
        parsed.select("topic", "partition_id", hour, lag.alias("lag"), (~valid_edge()).cast("long").alias("bad"))
        .groupBy(*_HOUR, "lag")
        .agg(F.count("*").alias("messages"), F.sum("bad").alias("rejected"))
    )
    timed, own = F.when(F.col("lag").isNotNull(), F.col("messages")), Window.partitionBy(*_HOUR)
    ranked = levels.withColumn("reached", F.sum(timed).over(own.orderBy("lag"))).withColumn("timed", F.sum(timed).over(own))

    def lag_reached_by(percent: int):
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("timed"), F.col("lag")))

    counted = ranked.groupBy(*_HOUR).agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"),
        lag_reached_by(50).alias("median_lag_ms"), lag_reached_by(99).alias("p99_lag_ms"),
    )
    return counted.join(missing_offsets(messages), _HOUR, "left").select(
        *_HOUR, "messages", "rejected", F.coalesce("missing_offsets", F.lit(0)).cast("bigint").alias("missing_offsets"), "median_lag_ms", "p99_lag_ms"
    )
