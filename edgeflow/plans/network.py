"""Network-wide measures of users, from the connection log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from edgeflow.operators import network as N
from edgeflow.operators import recommend as R
from edgeflow.operators.communities import find_communities
from edgeflow.plans.common import connection_log
from edgeflow.session import checkpoint_root

log = logging.getLogger(__name__)

CIRCLE_COHESION_SQL = """
WITH ids AS (SELECT source_user AS user_id FROM connection_log UNION SELECT friend FROM connection_log),
e AS (SELECT source_user AS a, friend AS b FROM connection_log WHERE source_user <> friend
      UNION SELECT friend, source_user FROM connection_log WHERE source_user <> friend),
d AS (SELECT a AS user_id, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a AS user_id, count(*) AS links FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b WHERE x.b < y.b GROUP BY x.a)
SELECT user_id, CAST(coalesce(n, 0) AS BIGINT) AS neighbours, CAST(coalesce(links, 0) AS BIGINT) AS neighbour_links,
       CASE WHEN n > 1 THEN coalesce(links, 0) / (n * (n - 1) / 2) END AS cohesion
FROM ids LEFT JOIN d USING (user_id) LEFT JOIN t USING (user_id)
"""


def circle_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's neighbours are connected to each other."""
    return N.circle_cohesion(connection_log(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential each user is in the whole network."""
    checkpoint_root(spark)
    return N.user_influence(connection_log(spark, data_dir))


def core_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits inside the tightly linked core of the network."""
    checkpoint_root(spark)
    return N.core_groups(connection_log(spark, data_dir))


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of users who are mostly active with each other; logs how good the division is."""
    checkpoint_root(spark)
    found, quality = find_communities(connection_log(spark, data_dir))
    log.info("communities reach a quality of %s", quality)
    return found


def recommend_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users that each user is most likely to connect to next.

    Logs how many withheld connections such lists recover, beside lists of random users.
    The lists returned are learned from all connections.
    """
    known = connection_log(spark, data_dir)
    report = R.recovered_share(known).first()
    log.info("recommendations recover %s of %d withheld connections, random lists %s", report.recovered, report.withheld, report.at_random)
    return R.recommend_connections(known)
