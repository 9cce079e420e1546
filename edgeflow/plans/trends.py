"""Trend and audience jobs over the connection log, the historical follows and the user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.operators import reach as RC
from edgeflow.operators import trends as T
from edgeflow.plans.common import connection_log, history, messages, profiles
from edgeflow.plans.messages import _PARSED_SQL
from edgeflow.session import new_work_dir

CONNECTION_STRENGTH_TREND_SQL = """
SELECT *, connection_strength - lag(connection_strength) OVER (PARTITION BY stream_id, source_user, friend ORDER BY batch_id) AS change,
       min(batch_id) OVER (PARTITION BY stream_id, source_user, friend) AS first_batch,
       max(batch_id) OVER (PARTITION BY stream_id, source_user, friend) AS last_batch
FROM (SELECT DISTINCT stream_id, source_user, friend, batch_id, connection_strength FROM connection_log)
"""
FOLLOW_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT user_id_1 AS user_id, user_id_2 AS followed_id FROM history_edges WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL),
l AS (SELECT source_user AS user_id, friend AS followed_id, sum(connection_strength) AS strength FROM (SELECT DISTINCT * FROM connection_log) GROUP BY 1, 2)
SELECT user_id, followed_id, CASE WHEN l.strength IS NULL THEN 'dormant' WHEN f.follows IS NULL THEN 'new' ELSE 'active' END AS state,
       CAST(coalesce(l.strength, 0) AS BIGINT) AS total_strength
FROM (SELECT *, 1 AS follows FROM f) f FULL JOIN l USING (user_id, followed_id)
"""
# The exact numbers that the estimates stay close to.
EXACT_AUDIENCE_REACH_SQL = f"""
WITH e AS (SELECT DISTINCT user_id_2 AS streamer_id, CAST(floor(timestamp / 86400000) AS BIGINT) AS event_day, user_id_1 FROM ({_PARSED_SQL})
           WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT streamer_id, event_day, count(*) AS viewers_day FROM e GROUP BY ALL)
SELECT streamer_id, d.event_day, viewers_day, count(DISTINCT user_id_1) AS viewers_week
FROM d JOIN e USING (streamer_id) WHERE e.event_day BETWEEN d.event_day - 6 AND d.event_day GROUP BY ALL
"""


def connection_strength_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which connections grow and which fade, batch by batch."""
    return T.connection_strength_trend(connection_log(spark, data_dir))


def audience_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages that each user's audience speaks."""
    return T.audience_languages(connection_log(spark, data_dir), profiles(spark, data_dir))


def follow_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which follows are active, which are dormant, and which connections are new."""
    return T.follow_activity(history(spark, data_dir), connection_log(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roughly how many different viewers each streamer reached per day, and in the week up to it.

    One sketch per streamer and hour is stored, and all spans are answered from those.
    """
    folder = f"{new_work_dir(spark, 'reach')}/hourly"
    RC.hourly_viewers(messages(spark, data_dir)).write.parquet(folder)
    return RC.audience_reach(spark.read.parquet(folder))
