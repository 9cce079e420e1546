"""Lookup jobs: who a user is connected to, for one user or for all users.

Each job reads the table folder ``data_dir`` and returns a DataFrame. The SQL
constants state the same results over the tables as plain SQL views (DuckDB
dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import connections as C
from edgeflow.operators import requests as R
from edgeflow.operators.log import merge_history
from edgeflow.plans.common import DEFAULT_USER, connection_log, history, lookup_requests, profiles
from edgeflow.schemas import LOG_COLUMNS
from edgeflow.session import new_work_dir
from edgeflow.sources.tables import list_tables, read_connections, register_external_table, table_path

# Distinct answer pairs of every user, both directions of each log row.
_ANSWERS_SQL = """
    SELECT DISTINCT user_id, connected_to, connection_strength FROM (
        SELECT source_user AS user_id, friend AS connected_to, connection_strength FROM connection_log
        UNION ALL
        SELECT friend, source_user, connection_strength FROM connection_log
    ) WHERE user_id IS NOT NULL
"""
_USERS_SQL = """
    SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL
    UNION SELECT source_user FROM connection_log WHERE source_user IS NOT NULL
    UNION SELECT friend FROM connection_log WHERE friend IS NOT NULL
"""


def _user_sql(user_id: int) -> str:
    return f"""
    SELECT DISTINCT CASE WHEN source_user = {user_id} THEN friend ELSE source_user END AS connected_to,
           connection_strength
    FROM connection_log WHERE source_user = {user_id} OR friend = {user_id}
    """


INCIDENT_EDGES_SQL = f"SELECT * FROM connection_log WHERE source_user = {DEFAULT_USER} OR friend = {DEFAULT_USER}"
OTHER_ENDPOINT_SQL = f"""
SELECT CASE WHEN source_user = {DEFAULT_USER} THEN friend ELSE source_user END AS connected_to, connection_strength
FROM connection_log WHERE source_user = {DEFAULT_USER} OR friend = {DEFAULT_USER}
"""
GET_CONNECTIONS_SQL = f"""
SELECT connected_to, connection_strength,
       CAST(row_number() OVER (ORDER BY connection_strength DESC, connected_to) AS INTEGER) AS position
FROM ({_user_sql(DEFAULT_USER)})
"""
CONNECTIONS_FOR_ALL_SQL = _ANSWERS_SQL
ORDER_CONNECTIONS_SQL = f"""
SELECT user_id, connected_to, connection_strength,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY connection_strength DESC, connected_to) AS INTEGER) AS position
FROM ({_ANSWERS_SQL})
"""
PAGINATE_CONNECTIONS_SQL = f"""
SELECT user_id, connected_to, connection_strength, CAST((position - 1) // 5 AS INTEGER) AS page,
       CAST((position - 1) % 5 AS INTEGER) AS slot
FROM ({ORDER_CONNECTIONS_SQL})
"""
TOTAL_CONNECTIONS_SQL = f"""
SELECT u.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS total_connections
FROM ({_USERS_SQL}) u LEFT JOIN (SELECT user_id, count(*) AS n FROM ({_ANSWERS_SQL}) GROUP BY user_id) c USING (user_id)
"""
SIZE_GATE_SQL = f"SELECT user_id, total_connections, total_connections <= 30 AS drawable FROM ({TOTAL_CONNECTIONS_SQL})"
CONNECTIONS_DOCUMENT_SQL = f"""
SELECT u.user_id, 'success' AS status,
       coalesce(d.connections, []::STRUCT(connected_to BIGINT, connection_strength BIGINT)[]) AS connections,
       CAST(coalesce(len(d.connections), 0) AS BIGINT) AS total_connections
FROM ({_USERS_SQL}) u LEFT JOIN (
    SELECT user_id,
           list({{'connected_to': connected_to, 'connection_strength': connection_strength}}
                ORDER BY connection_strength DESC, connected_to) AS connections
    FROM ({_ANSWERS_SQL}) GROUP BY user_id
) d USING (user_id)
"""
EXPLORE_USERS_SQL = f"""
SELECT t.user_id, t.total_connections, t.total_connections <= 30 AS drawable,
       CASE WHEN t.total_connections <= 30 THEN
            list_sort(list_distinct(list_concat([t.user_id], coalesce(n.nodes, []::BIGINT[])))) END AS graph_nodes,
       CAST(ceil(t.total_connections / 5) AS BIGINT) AS grid_rows
FROM ({TOTAL_CONNECTIONS_SQL}) t
LEFT JOIN (SELECT user_id, list(DISTINCT connected_to) AS nodes FROM ({_ANSWERS_SQL}) GROUP BY user_id) n USING (user_id)
"""
_VALID_PARAM_SQL = """
    CASE WHEN regexp_full_match(user_param, '[0-9]+')
         THEN TRY_CAST(CASE WHEN ltrim(user_param, '0') = '' THEN '0' ELSE ltrim(user_param, '0') END AS BIGINT) END
"""
PARSE_LOOKUP_REQUESTS_SQL = f"""
SELECT request_id, requested_at, {_VALID_PARAM_SQL} AS user_id, ({_VALID_PARAM_SQL}) IS NOT NULL AS valid
FROM lookup_requests
"""
CONNECTIONS_FOR_REQUESTED_SQL = f"""
SELECT a.* FROM ({_ANSWERS_SQL}) a
WHERE a.user_id IN (SELECT user_id FROM ({PARSE_LOOKUP_REQUESTS_SQL}) WHERE valid)
"""
ANSWER_LOOKUP_REQUESTS_SQL = f"""
SELECT r.request_id, r.user_id,
       CASE WHEN r.valid THEN 'success' ELSE 'invalid' END AS status,
       CASE WHEN r.valid THEN coalesce(d.connections, []::STRUCT(connected_to BIGINT, connection_strength BIGINT)[]) END
           AS connections,
       CASE WHEN r.valid THEN CAST(coalesce(len(d.connections), 0) AS BIGINT) END AS total_connections
FROM ({PARSE_LOOKUP_REQUESTS_SQL}) r LEFT JOIN (
    SELECT user_id,
           list({{'connected_to': connected_to, 'connection_strength': connection_strength}}
                ORDER BY connection_strength DESC, connected_to) AS connections
    FROM ({_ANSWERS_SQL}) GROUP BY user_id
) d USING (user_id)
"""
SERVE_CONNECTION_LOOKUP_SQL = f"""
SELECT CAST({DEFAULT_USER} AS BIGINT) AS user_id, 'success' AS status,
       coalesce(list({{'connected_to': connected_to, 'connection_strength': connection_strength}}
                     ORDER BY connection_strength DESC, connected_to),
                []::STRUCT(connected_to BIGINT, connection_strength BIGINT)[]) AS connections,
       CAST(count(*) AS BIGINT) AS total_connections
FROM ({_user_sql(DEFAULT_USER)})
"""
TOP_CONNECTED_USERS_SQL = f"""
SELECT user_id, neighbours, CAST(row_number() OVER (ORDER BY neighbours DESC, user_id) AS INTEGER) AS rank
FROM (SELECT user_id, count(DISTINCT connected_to) AS neighbours FROM ({_ANSWERS_SQL}) GROUP BY user_id)
ORDER BY neighbours DESC, user_id LIMIT 10
"""
READ_CONNECTION_LOG_SQL = "SELECT source_user, friend, connection_strength, stream_id, batch_id FROM connection_log"
MERGED_VIEW_CONNECTIONS_SQL = """
WITH merged AS (
    SELECT source_user, friend, connection_strength FROM connection_log
    UNION ALL
    SELECT user_id_1, user_id_2, CAST(count(DISTINCT source_file) AS BIGINT)
    FROM history_edges WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL GROUP BY user_id_1, user_id_2
)
SELECT DISTINCT user_id, connected_to, connection_strength FROM (
    SELECT source_user AS user_id, friend AS connected_to, connection_strength FROM merged
    UNION ALL SELECT friend, source_user, connection_strength FROM merged
) WHERE user_id IS NOT NULL
"""


def incident_edges(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """All log rows touching one user, at either end, repeats kept."""
    return C.incident_edges(connection_log(spark, data_dir), user_id).select(*LOG_COLUMNS)


def other_endpoint(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """For each log row touching the user: the other end and the row's strength."""
    log = connection_log(spark, data_dir)
    return C.other_endpoint(C.incident_edges(log, user_id), user_id)


def get_connections(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One user's distinct (connected_to, strength) pairs, strongest first, numbered."""
    return C.order_connections(C.get_connections(connection_log(spark, data_dir), user_id), keys=[])


def connections_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's lookup answer at once."""
    return C.connections_for(connection_log(spark, data_dir))


def order_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's answer ranked: strength descending, then connected_to."""
    return C.order_connections(C.connections_for(connection_log(spark, data_dir))).select(
        "user_id", "connected_to", "connection_strength", "position"
    )


def paginate_connections(spark: SparkSession, data_dir: str, page_size: int = 5) -> DataFrame:
    """Every user's ranked answer laid out in grid rows of ``page_size``."""
    return C.paginate_connections(C.connections_for(connection_log(spark, data_dir)), page_size)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.known_users(connection_log(spark, data_dir), profiles(spark, data_dir))


def total_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user, the number of lookup rows (0 when none)."""
    answers = C.connections_for(connection_log(spark, data_dir))
    return C.total_connections(answers, _users(spark, data_dir))


def size_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: lookup rows and whether the ego graph may be drawn."""
    return C.size_gate(total_connections(spark, data_dir))


def connections_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: the lookup service's response document."""
    answers = C.connections_for(connection_log(spark, data_dir))
    return C.connections_document(answers, _users(spark, data_dir))


def explore_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: count, drawable flag, ego-graph nodes and grid rows."""
    answers = C.connections_for(connection_log(spark, data_dir))
    return C.explore_users(answers, _users(spark, data_dir))


def parse_lookup_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validated request ids; invalid requests are appended, as recorded, to a quarantine table.

    ``quarantine`` defaults to a fresh folder below the checkpoint root.
    """
    requests = lookup_requests(spark, data_dir)
    parsed = R.parse_lookup_requests(requests)
    target = quarantine or f"{new_work_dir(spark, 'quarantine')}/lookup_requests"
    bad = requests.join(parsed.where(~F.col("valid")).select("request_id"), "request_id", "left_semi")
    bad.write.mode("append").parquet(target)
    return parsed


def connections_for_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers for every user named by a valid recorded request."""
    return R.connections_for_requested(connection_log(spark, data_dir), lookup_requests(spark, data_dir))


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A response document per recorded request; malformed ids are rejected."""
    return R.answer_lookup_requests(connection_log(spark, data_dir), lookup_requests(spark, data_dir))


LOG_TABLE = "connection_log"


def open_connection_log(spark: SparkSession, data_dir: str, table: str = LOG_TABLE) -> str:
    """Register the folder's log file under ``table`` and list the catalog's tables."""
    register_external_table(spark, table, table_path(data_dir, "connection_log"))
    list_tables(spark)
    return table


def read_connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log by catalog name, refreshed so rows appended elsewhere are seen."""
    table = open_connection_log(spark, data_dir)
    return read_connections(spark, table).select(*LOG_COLUMNS)


def serve_connection_lookup(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One user's response document from the live log (refreshed per lookup)."""
    table = open_connection_log(spark, data_dir)
    log = read_connections(spark, table)
    return C.single_document(C.get_connections(log, user_id), user_id)


def merged_view_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's answer over the log and the historical edges together."""
    merged = merge_history(connection_log(spark, data_dir), history(spark, data_dir))
    return C.connections_for(merged)


def top_connected_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The hubs: the ``k`` users with the most distinct neighbours, ranked."""
    return C.top_connected_users(C.connections_for(connection_log(spark, data_dir)), k)
