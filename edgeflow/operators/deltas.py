"""Per-batch pair counts (the connection deltas) and the ingest monitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.messages import edge_endpoints, parse_edges, valid_edge, with_arrival_window


def connection_deltas(edges: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """Count events per ordered pair within each batch.

    ``edges`` holds ``user_id_1, user_id_2`` (and ``batch_col`` unless it is
    None). (a, b) and (b, a) stay separate and self-loops stay. The count is a
    partial-then-final hash aggregate, so a hot pair is combined map-side.
    """
    keys = [batch_col] if batch_col else []
    return (
        edges.groupBy(*keys, "user_id_1", "user_id_2")
        .agg(F.count(F.lit(1)).alias("connection_strength"))
        .select(
            *keys,
            F.col("user_id_1").alias("source_user"),
            F.col("user_id_2").alias("friend"),
            "connection_strength",
        )
    )


def message_deltas(messages: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Messages to deltas keyed by their 10-second arrival window."""
    parsed = parse_edges(with_arrival_window(messages), keep=["batch_id"])
    return connection_deltas(edge_endpoints(parsed, on_invalid, keep=["batch_id"]))


def batch_summary(messages: DataFrame) -> DataFrame:
    """Per non-empty arrival window: messages received and pair rows produced.

    One aggregate per (window, pair) first, so each window's distinct valid
    pairs and its message total come from a single shuffle of pre-combined rows.
    """
    parsed = parse_edges(with_arrival_window(messages), keep=["batch_id"])
    per_pair = parsed.groupBy("batch_id", "user_id_1", "user_id_2").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("batch_id").agg(
        F.sum("_n").alias("received_records"),
        F.count(F.when(valid_edge(), F.lit(1))).alias("connections_processed"),
    )
