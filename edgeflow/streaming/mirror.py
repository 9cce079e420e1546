"""Streams that copy messages elsewhere: the clean mirror and the raw capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeflow.operators.messages import encode_edges, parse_edges


def clean_messages(messages: DataFrame) -> DataFrame:
    """Valid messages in canonical JSON, with their origin partition and offset."""
    parsed = parse_edges(messages, keep=["partition_id", "msg_offset", "broker_ts"])
    encoded = encode_edges(parsed, ts_col="broker_ts")
    return encoded.select(
        F.col("partition_id").alias("source_partition"), F.col("msg_offset").alias("source_offset"), "value"
    )


def _start(df: DataFrame, format: str, target: str, checkpoint: str, trigger: str | None, **options: str) -> StreamingQuery:
    writer = df.writeStream.format(format).option("checkpointLocation", checkpoint).outputMode("append")
    if format == "kafka":
        writer = writer.option("topic", target)
    else:
        writer = writer.option("path", target)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_clean_mirror(
    messages: DataFrame, format: str, target: str, checkpoint: str, trigger: str | None = None, **options: str
) -> StreamingQuery:
    """Publish the valid messages, canonicalised, to a topic or a folder.

    The file sink and the checkpoint commit each micro-batch once, so a
    restart neither loses nor repeats output. For a topic, the origin goes in
    the message key as ``partition:offset``.
    """
    clean = clean_messages(messages)
    if format == "kafka":
        clean = clean.select(
            F.concat_ws(":", F.col("source_partition").cast("string"), F.col("source_offset").cast("string")).alias("key"),
            "value",
        )
    return _start(clean, format, target, checkpoint, trigger, **options)


def run_capture(
    messages: DataFrame, format: str, target: str, checkpoint: str, trigger: str | None = None, **options: str
) -> StreamingQuery:
    """Store every message as read (metadata and raw value), nothing filtered."""
    raw = messages.select("topic", "partition_id", "msg_offset", "broker_ts", "value")
    return _start(raw, format, target, checkpoint, trigger, **options)
