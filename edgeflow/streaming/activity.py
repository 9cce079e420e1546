"""Live activity by the time of events, with repeated messages counted once.

Spark's state store remembers every event seen, so a producer's retry is dropped however
late it comes. Each micro-batch writes what its new events add to an hour, in
a folder of its own that a second attempt replaces. The figures at any moment are the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeflow.operators.messages import event_hour, parse_edges
from edgeflow.operators.trends import tidy_language
from edgeflow.session import state_on_disk

EVENT = ["user_id_1", "user_id_2", "timestamp"]
HOUR = ["event_hour", "streamer_id", "viewer_id"]
LEVELS = ["event_hour", "language", "account_state"]
ADDED = "event_hour bigint, streamer_id bigint, viewer_id bigint, events bigint, epoch bigint"
ADDED_BY_LEVEL = "event_hour bigint, language string, account_state string, viewer_id bigint, events bigint, epoch bigint"


def _events(messages: DataFrame) -> DataFrame:
    """Events with both ids and a timestamp, each once: ``event_hour, streamer_id, viewer_id``."""
    events = parse_edges(messages, keep=[]).dropna(subset=EVENT).dropDuplicates(EVENT)
    return events.select(event_hour().alias("event_hour"), F.col("user_id_2").alias("streamer_id"), F.col("user_id_1").alias("viewer_id"))


def _add_up(events: DataFrame, keys: list[str], output: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a stream that adds each micro-batch's events per key to the figures under ``output``."""

    def write(new: DataFrame, epoch_id: int) -> None:
        added = new.groupBy(*keys).agg(F.count("*").alias("events")).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(output)

    writer = events.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    with state_on_disk(events.sparkSession):
        return writer.start()


def run_activity_stream(messages: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start the stream; it adds to the figures under ``output``. Messages without both ids and a timestamp don't count."""
    return _add_up(_events(messages), HOUR, output, checkpoint, trigger)


def hourly_activity(spark: SparkSession, output: str) -> DataFrame:
    """Events and distinct viewers per streamer and hour, as they stand now."""
    viewers = spark.read.schema(ADDED).parquet(output).groupBy(*HOUR).agg(F.sum("events").alias("events"))
    return viewers.groupBy("event_hour", "streamer_id").agg(F.sum("events").alias("events"), F.count("*").alias("viewers"))


def run_levels_stream(messages: DataFrame, profiles: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """As ``run_activity_stream``, by the streamer's language and account state instead of the streamer.

    ``profiles`` is the snapshot of user features that arriving events are joined with. An event keeps
    the features its streamer had when it arrived. A missing feature or profile is 'unknown'.
    """
    features = profiles.select(F.col("user_id").alias("streamer_id"), tidy_language("language").alias("language"), "account_state")
    known = _events(messages).join(features, "streamer_id", "left").fillna("unknown", ["language", "account_state"])
    return _add_up(known, [*LEVELS, "viewer_id"], output, checkpoint, trigger)


def activity_levels(spark: SparkSession, output: str) -> DataFrame:
    """Events and distinct viewers per hour, language and account state, and per any subset of them (null: all)."""
    viewers = spark.read.schema(ADDED_BY_LEVEL).parquet(output).groupBy(*LEVELS, "viewer_id").agg(F.sum("events").alias("events"))
    return viewers.cube(*LEVELS).agg(F.sum("events").alias("events"), F.count_distinct("viewer_id").alias("viewers"))
