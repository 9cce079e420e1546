"""Publishing edges as messages, and quarantine tables for rejected input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.codec import encode_edge, epoch_millis


def history_messages(history: DataFrame) -> DataFrame:
    """One canonical message per historical edge with both ends, repeats included.

    The message time is ``imported_at`` in epoch milliseconds, rounded down.
    """
    rows = history.where(F.col("user_id_1").isNotNull() & F.col("user_id_2").isNotNull())
    return rows.select(encode_edge("user_id_1", "user_id_2", epoch_millis("imported_at")).alias("value"))


def publish_edges(messages: DataFrame, format: str, target: str, acks: str = "1", **options: str) -> None:
    """Write ``value`` messages without keys to a topic or a text folder.

    For a topic only the partition leader's acknowledgement is awaited
    (``acks=1``), as a producer that favours throughput does.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if format == "kafka":
        writer = values.write.format("kafka").option("topic", target).option("kafka.acks", acks)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if format != "text":
        raise ValueError("publish to format 'kafka' or 'text'")
    values.write.mode("append").text(target)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows to a quarantine table folder."""
    rejected.write.mode("append").parquet(path)
