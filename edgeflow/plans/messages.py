"""Jobs over the raw edge messages: decoding, parsing, validation, counting.

The SQL constants restate the results in DuckDB's dialect over the same tables.
They cover the jobs whose output does not contain decoded text, since DuckDB
has no decoding that turns invalid UTF-8 into U+FFFD (it suffices for parsing
ids, because an id is never next to an invalid byte inside a valid number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import deltas as D
from edgeflow.operators import health as H
from edgeflow.operators import messages as M
from edgeflow.plans.common import history, messages
from edgeflow.session import new_work_dir
from edgeflow.sinks.publish import history_messages, publish_edges, write_quarantine

# One JSON object in, each id out only when it is a 64-bit integer literal.
_TEXT_SQL = "decode(value, 'replace')"
_OBJECT_SQL = f"(value IS NOT NULL AND json_valid({_TEXT_SQL}) AND json_type({_TEXT_SQL}) = 'OBJECT')"


def _field_sql(name: str) -> str:
    return (
        f"CASE WHEN {_OBJECT_SQL} AND json_type({_TEXT_SQL}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({_TEXT_SQL}, '$.{name}') AS BIGINT) END"
    )


_PARSED_SQL = f"""
    SELECT topic, partition_id, msg_offset, broker_ts,
           CAST(epoch_us(broker_ts) // 10000000 AS BIGINT) AS batch_id,
           {_field_sql('user_id_1')} AS user_id_1, {_field_sql('user_id_2')} AS user_id_2,
           {_field_sql('timestamp')} AS timestamp
    FROM edge_messages
"""
PARSE_EDGES_SQL = f"SELECT partition_id, msg_offset, user_id_1, user_id_2, timestamp FROM ({_PARSED_SQL})"
EDGE_ENDPOINTS_SQL = f"""
SELECT partition_id, msg_offset, user_id_1, user_id_2 FROM ({_PARSED_SQL})
WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
"""
EDGE_ENDPOINTS_ZERO_IDS_SQL = f"""
SELECT partition_id, msg_offset, coalesce(user_id_1, 0) AS user_id_1, coalesce(user_id_2, 0) AS user_id_2
FROM ({_PARSED_SQL})
"""
ENCODE_EDGES_SQL = f"""
SELECT partition_id, msg_offset,
       '{{"user_id_1":' || user_id_1 || ',"user_id_2":' || user_id_2 || ',"timestamp":'
       || coalesce(timestamp, epoch_us(broker_ts) // 1000) || '}}' AS value
FROM ({_PARSED_SQL}) WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
"""
CONNECTION_DELTAS_SQL = f"""
SELECT batch_id, user_id_1 AS source_user, user_id_2 AS friend, CAST(count(*) AS BIGINT) AS connection_strength
FROM ({_PARSED_SQL}) WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
GROUP BY batch_id, user_id_1, user_id_2
"""
BATCH_SUMMARY_SQL = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS received_records,
       CAST(count(DISTINCT CASE WHEN user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
                           THEN (user_id_1, user_id_2) END) AS BIGINT) AS connections_processed
FROM ({_PARSED_SQL}) GROUP BY batch_id
"""
INGEST_HEALTH_SQL = f"""
WITH m AS (SELECT *, CAST(floor(epoch_us(broker_ts) / 3600000000) AS BIGINT) AS arrival_hour,
                  lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS previous,
                  CAST(epoch_us(broker_ts) // 1000 AS HUGEINT) - timestamp AS lag_ms
           FROM ({_PARSED_SQL})),
r AS (SELECT *, cume_dist() OVER (PARTITION BY topic, partition_id, arrival_hour, lag_ms IS NULL ORDER BY lag_ms) AS share FROM m)
SELECT topic, partition_id, arrival_hour, count(*) AS messages,
       CAST(count(*) FILTER (user_id_1 IS NULL OR user_id_2 IS NULL) AS BIGINT) AS rejected,
       CAST(coalesce(sum(greatest(msg_offset - previous - 1, 0)), 0) AS BIGINT) AS missing_offsets,
       CAST(min(lag_ms) FILTER (share >= 0.5) AS DOUBLE) AS median_lag_ms, CAST(min(lag_ms) FILTER (share >= 0.99) AS DOUBLE) AS p99_lag_ms
FROM r GROUP BY ALL
"""
PUBLISH_HISTORY_EDGES_SQL = """
SELECT '{"user_id_1":' || user_id_1 || ',"user_id_2":' || user_id_2 || ',"timestamp":'
       || (epoch_us(imported_at) // 1000) || '}' AS value
FROM history_edges WHERE user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL
"""


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text (invalid bytes become U+FFFD)."""
    return M.decode_payload(messages(spark, data_dir))


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message parsed into the fixed edge schema; bad payloads give nulls."""
    return M.parse_edges(messages(spark, data_dir))


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two ids of every message carrying both."""
    return M.edge_endpoints(M.parse_edges(messages(spark, data_dir)), "drop")


def edge_endpoints_zero_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two ids of every message, a missing or unreadable id becoming 0."""
    return M.edge_endpoints(M.parse_edges(messages(spark, data_dir)), "zero")


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical JSON of every valid message (arrival time when it has none)."""
    parsed = M.parse_edges(messages(spark, data_dir), keep=["partition_id", "msg_offset", "broker_ts"])
    return M.encode_edges(parsed, ts_col="broker_ts")


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, quarantine: str | None = None, passed: str | None = None
) -> DataFrame:
    """Messages the ingest job cannot count, with a reason, kept in a quarantine table.

    The rejected rows are appended to ``quarantine`` (a fresh folder under the
    checkpoint root when not given) and returned as read back from it. Valid
    messages pass on unchanged to the folder ``passed``, by default next to a fresh quarantine table.
    """
    root = new_work_dir(spark, "quarantine") if not (quarantine and passed) else ""
    valid_messages(spark, data_dir).write.mode("append").parquet(passed or f"{root}/valid")
    target = quarantine or f"{root}/messages"
    write_quarantine(M.quarantined(messages(spark, data_dir)), target)
    return spark.read.parquet(target)


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that pass validation, unchanged."""
    msgs = messages(spark, data_dir)
    checked = M.classify_messages(msgs).where(F.col("reason").isNull())
    return checked.select(*msgs.columns)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, with count and first and last arrival."""
    return M.duplicate_deliveries(messages(spark, data_dir))


def connection_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per ordered pair in each 10-second arrival window."""
    return D.message_deltas(messages(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and pair rows produced per non-empty window."""
    return D.batch_summary(messages(spark, data_dir))


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the topic fares each hour: volume, rejects, lost offsets and lag."""
    return H.ingest_health(messages(spark, data_dir))


def publish_history_edges(
    spark: SparkSession, data_dir: str, format: str = "text", target: str | None = None, **options: str
) -> DataFrame:
    """Publish one keyless message per historical edge; returns what was published.

    ``format="kafka"`` sends to the topic ``target`` with leader-only
    acknowledgement; ``"text"`` writes a folder (a fresh one under the
    checkpoint root when not given), which is then read back.
    """
    out = history_messages(history(spark, data_dir))
    if format == "kafka":
        publish_edges(out, "kafka", target, **options)
        return out
    folder = target or f"{new_work_dir(spark, 'published')}/history_edges"
    publish_edges(out, "text", folder)
    return spark.read.text(folder)
