"""Transforms of raw edge messages: decoding, parsing, validation, encoding.

All of them are narrow (no shuffle) except ``duplicate_deliveries``, so they run
inside one whole-stage-codegen span right after the scan or the stream source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.codec import (
    arrival_window,
    decode_text,
    encode_edge,
    epoch_millis,
    is_json_object,
    parse_edge,
)

ID_COLUMNS = ["user_id_1", "user_id_2"]


def decode_payload(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message value as text (invalid UTF-8 becomes U+FFFD), with ``keep`` columns."""
    keep = ["partition_id", "msg_offset"] if keep is None else keep
    return messages.select(*keep, decode_text("value").alias("value"))


def parse_edges(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message with the parsed ``user_id_1, user_id_2, timestamp``.

    Bad payloads are kept as rows of nulls, never dropped.
    """
    keep = ["partition_id", "msg_offset"] if keep is None else keep
    decoded = messages.select(*keep, decode_text("value").alias("_text"))
    return _once(decoded, keep, parse_edge("_text").alias("_e")).select(*keep, "_e.*")


def _once(df: DataFrame, keep: list[str], *fields: Column) -> DataFrame:
    # Emit the fields through a one-row generator. Filters on them cannot be
    # pushed below a generator, so each payload is parsed once, not once per
    # later predicate on a parsed field.
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def event_hour(timestamp: str = "timestamp") -> Column:
    """Hours since 1970 of an event time in epoch milliseconds, rounded down before 1970 too."""
    return F.expr(f"{timestamp} div 3600000 - if({timestamp} % 3600000 < 0, 1, 0)")


def valid_edge() -> Column:
    """True for a parsed edge carrying both user ids."""
    return F.col("user_id_1").isNotNull() & F.col("user_id_2").isNotNull()


def edge_endpoints(edges: DataFrame, on_invalid: str = "drop", keep: list[str] | None = None) -> DataFrame:
    """The two user ids of each parsed edge; the timestamp is discarded.

    ``on_invalid="drop"`` removes edges missing either id. ``"zero"`` keeps every
    edge and turns each missing id into user 0, as a null unboxed to a primitive
    long would; 0 is then indistinguishable from a real user 0.
    """
    keep = ["partition_id", "msg_offset"] if keep is None else keep
    if on_invalid == "drop":
        return edges.where(valid_edge()).select(*keep, *ID_COLUMNS)
    if on_invalid == "zero":
        return edges.select(*keep, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ID_COLUMNS])
    raise ValueError(f"on_invalid must be 'drop' or 'zero', not {on_invalid!r}")


def encode_edges(edges: DataFrame, ts_col: str | None = "broker_ts", keep: list[str] | None = None) -> DataFrame:
    """Canonical JSON text of each edge that has both ids.

    The parsed ``timestamp`` is used when present; otherwise the epoch
    milliseconds of ``ts_col`` (rounded down), or the current time when
    ``ts_col`` is None.
    """
    keep = ["partition_id", "msg_offset"] if keep is None else keep
    fallback = epoch_millis(ts_col) if ts_col else F.unix_millis(F.current_timestamp())
    stamp = F.coalesce(F.col("timestamp"), fallback)
    return edges.where(valid_edge()).select(*keep, encode_edge("user_id_1", "user_id_2", stamp).alias("value"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded text, parsed fields and a rejection reason.

    ``reason`` is null for a valid message, else ``unparseable``,
    ``bad_user_id_1`` or ``bad_user_id_2``, in that order of precedence.
    """
    keep = list(messages.columns)
    decoded = messages.select(*keep, decode_text("value").alias("raw_value"))
    out = _once(
        decoded, [*keep, "raw_value"], parse_edge("raw_value").alias("_e"), is_json_object("raw_value").alias("_object")
    )
    reason = (
        F.when(~F.col("_object"), F.lit("unparseable"))
        .when(F.col("_e.user_id_1").isNull(), F.lit("bad_user_id_1"))
        .when(F.col("_e.user_id_2").isNull(), F.lit("bad_user_id_2"))
    )
    return out.select("*", "_e.*", reason.alias("reason")).drop("_e", "_object")


def quarantined(messages: DataFrame) -> DataFrame:
    """The messages an ingest job cannot count, with their rejection reason."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("partition_id", "msg_offset", "broker_ts", "raw_value", "reason")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more messages, compared byte for byte.

    Grouping is on the raw bytes, so a payload repeated by many messages is
    collapsed by the partial aggregate before the shuffle.
    """
    grouped = (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("deliveries") >= 2)
    )
    return grouped.select(decode_text("value").alias("value"), "deliveries", "first_broker_ts", "last_broker_ts")


def with_arrival_window(messages: DataFrame, ts_col: str = "broker_ts", name: str = "batch_id") -> DataFrame:
    """Add the 10-second arrival window of each message as ``batch_id``."""
    return messages.withColumn(name, arrival_window(ts_col))
