"""How many different viewers a streamer reached, from stored sketches that add up over any span.

Distinct counts of hours can't be summed, since viewers return. A HyperLogLog sketch of an
hour's viewers can be merged with those of other hours, and has a bounded size however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.messages import event_hour, parse_edges

#: 2**14 registers: a standard error of 0.8 %.
PRECISION = 14


def hourly_viewers(messages: DataFrame) -> DataFrame:
    """One sketch of distinct viewers per streamer and hour of the event: ``streamer_id, event_hour, viewers``."""
    events = parse_edges(messages, keep=[]).dropna(subset=["user_id_1", "user_id_2", "timestamp"])
    return events.groupBy(F.col("user_id_2").alias("streamer_id"), event_hour().alias("event_hour")).agg(F.hll_sketch_agg("user_id_1", PRECISION).alias("viewers"))


def viewers_between(hourly: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Distinct viewers per streamer over a span of hours, both included: ``streamer_id, viewers``."""
    span = hourly.where(F.col("event_hour").between(first_hour, last_hour))
    return span.groupBy("streamer_id").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers"))


def audience_reach(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Distinct viewers per streamer and day, and over the ``days`` days that end with it."""
    daily = hourly.groupBy("streamer_id", F.floor(F.col("event_hour") / 24).alias("event_day")).agg(F.hll_union_agg("viewers").alias("viewers"))
    own = daily.select("streamer_id", "event_day", F.hll_sketch_estimate("viewers").cast("double").alias("viewers_day"))
    counted_on = F.explode(F.sequence(F.col("event_day"), F.col("event_day") + (days - 1))).alias("event_day")
    spans = daily.select("streamer_id", counted_on, "viewers").groupBy("streamer_id", "event_day")
    week = spans.agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers_week"))
    return own.join(week, ["streamer_id", "event_day"])
