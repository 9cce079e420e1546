"""Jobs over the stored log and the external tables.

The SQL constants restate the results in DuckDB's dialect over the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import log as L
from edgeflow.plans.common import connection_log
from edgeflow.schemas import LOG_COLUMNS, LOG_PARTITION_COLUMNS
from edgeflow.session import new_work_dir
from edgeflow.sinks.log_table import write_log_batches
from edgeflow.sources.tables import load_snapshots, read_external_table as open_external, read_snapshot, table_path

LOG_PARTITION_STATS_SQL = """
SELECT stream_id, batch_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (source_user, friend)) AS BIGINT) AS pair_count,
       CAST(sum(connection_strength) AS BIGINT) AS strength_sum,
       count(*) > count(DISTINCT (source_user, friend)) AS replayed,
       CAST(count(*) FILTER (WHERE source_user = 0 OR friend = 0) AS BIGINT) AS zero_id_rows,
       CAST(count(*) FILTER (WHERE source_user = friend) AS BIGINT) AS self_loop_rows
FROM connection_log GROUP BY stream_id, batch_id
"""
CONNECTION_TOTALS_SQL = """
SELECT least(source_user, friend) AS user_a, greatest(source_user, friend) AS user_b,
       CAST(sum(connection_strength) AS BIGINT) AS total_strength
FROM (SELECT DISTINCT * FROM connection_log) GROUP BY 1, 2
"""
MUTUAL_CONNECTIONS_SQL = """
SELECT least(source_user, friend) AS user_a, greatest(source_user, friend) AS user_b,
       CAST(sum(connection_strength) FILTER (WHERE source_user < friend) AS BIGINT) AS strength_a_to_b,
       CAST(sum(connection_strength) FILTER (WHERE source_user > friend) AS BIGINT) AS strength_b_to_a
FROM (SELECT DISTINCT * FROM connection_log) WHERE source_user <> friend
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE source_user < friend) > 0 AND count(*) FILTER (WHERE source_user > friend) > 0
"""
WRITE_CONNECTION_BATCHES_SQL = """
SELECT DISTINCT source_user, friend, connection_strength, stream_id, batch_id FROM connection_log
"""
READ_EXTERNAL_TABLE_SQL = "SELECT user_id_1, user_id_2, source_file, imported_at FROM history_edges"
LOAD_EXTERNAL_SNAPSHOTS_SQL = """
SELECT 'history_edges' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 4 AS column_count,
       'user_id_1 bigint, user_id_2 bigint, source_file string, imported_at timestamp' AS schema
FROM history_edges
UNION ALL
SELECT 'user_profiles', CAST(count(*) AS BIGINT), 11,
       'user_id bigint, login string, display_name string, language string, view_count bigint, '
       || 'is_mature boolean, is_affiliate boolean, account_state string, created_at timestamp, '
       || 'updated_at timestamp, bio string'
FROM user_profiles
"""


def log_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch: rows, distinct pairs, strength, replay and anomaly counts."""
    return L.log_partition_stats(connection_log(spark, data_dir))


def connection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total strength per unordered pair over the whole log (repeats once)."""
    return L.connection_totals(connection_log(spark, data_dir))


def mutual_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs connected in both directions, with the strength each way."""
    return L.mutual_connections(connection_log(spark, data_dir))


def write_connection_batches(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the log's batches into a partitioned log table, then replay repeated ones.

    Every batch's distinct rows are written, each batch replacing its own
    partition; the batches stored twice in the input are then written again,
    as a replay would, which leaves their partitions unchanged. Returns the
    table's final content.
    """
    log = connection_log(spark, data_dir).select(*LOG_COLUMNS)
    name = table or f"edgeflow_log_{uuid.uuid4().hex[:12]}"
    location = None if table else f"{new_work_dir(spark, 'log')}/log"
    batches = L.distinct_rows(log)
    write_log_batches(batches, name, location)
    stats = L.log_partition_stats(log).where("replayed").select(*LOG_PARTITION_COLUMNS)
    replays = batches.join(stats, LOG_PARTITION_COLUMNS, "left_semi")
    write_log_batches(replays, name, location)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*LOG_COLUMNS)


def read_external_table(
    spark: SparkSession,
    data_dir: str,
    split_column: str | None = None,
    num_partitions: int = 4,
    source: str | None = None,
) -> DataFrame:
    """The historical edge table read whole from its external store.

    ``source`` is a JDBC URL or a file location (the folder's table file by
    default). With ``split_column``, the read is split into ``num_partitions``
    ranges between the column's bounds; rows with a null value are read too.
    """
    where = source or table_path(data_dir, "history_edges")
    name = "history_edges" if source and source.startswith("jdbc:") else f"history_edges_{uuid.uuid4().hex[:8]}"
    if split_column is None:
        return open_external(spark, where, name)
    whole = open_external(spark, where, name)
    bounds = whole.agg(F.min(split_column).alias("lo"), F.max(split_column).alias("hi")).first()
    if bounds.lo is None:
        return whole
    return open_external(spark, where, name, partition_column=split_column, lower_bound=int(bounds.lo),
                         upper_bound=int(bounds.hi) + 1, num_partitions=num_partitions)


def load_external_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the historical edges and user features once; describe both tables.

    Later jobs get the cached copies from ``external_snapshot``.
    """
    tables = {name: external_snapshot(spark, data_dir, name) for name in ("history_edges", "user_profiles")}
    _, summary = load_snapshots(tables, print_schema_of="history_edges")
    return summary


def external_snapshot(spark: SparkSession, data_dir: str, table: str, refresh: bool = False) -> DataFrame:
    """The session's cached copy of ``history_edges`` or ``user_profiles``."""
    return read_snapshot(spark, table_path(data_dir, table), table, refresh)
