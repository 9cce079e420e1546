"""Aggregates and repairs over the stored connection log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.schemas import LOG_COLUMNS

HISTORY_STREAM = "history"


def distinct_rows(log: DataFrame) -> DataFrame:
    """Each distinct log row once: an exact repeat is a replayed batch.

    Within one (stream, batch) an ordered pair is written once per run, so
    repeats carry no information; rows differing in any column are all kept.
    """
    return log.select(*LOG_COLUMNS).distinct()


def log_partition_stats(log: DataFrame) -> DataFrame:
    """Health of each (stream_id, batch_id): rows, pairs, strength, replay flags.

    Pairs are grouped first (one partial aggregate per pair), then each batch
    sums its pairs, so both steps combine rows before shuffling.
    """
    zero = (F.col("source_user") == 0) | (F.col("friend") == 0)
    loop = F.col("source_user") == F.col("friend")
    per_pair = log.groupBy("stream_id", "batch_id", "source_user", "friend").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("connection_strength").alias("_strength"),
        F.sum(F.when(zero, 1).otherwise(0)).alias("_zero"),
        F.sum(F.when(loop, 1).otherwise(0)).alias("_loop"),
    )
    stats = per_pair.groupBy("stream_id", "batch_id").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("pair_count"),
        F.sum("_strength").alias("strength_sum"),
        F.sum("_zero").alias("zero_id_rows"),
        F.sum("_loop").alias("self_loop_rows"),
    )
    return stats.select(
        "stream_id",
        "batch_id",
        F.col("row_count").cast("bigint"),
        F.col("pair_count").cast("bigint"),
        F.col("strength_sum").cast("bigint"),
        (F.col("row_count") > F.col("pair_count")).alias("replayed"),
        F.col("zero_id_rows").cast("bigint"),
        F.col("self_loop_rows").cast("bigint"),
    )


def connection_totals(log: DataFrame) -> DataFrame:
    """Total strength per unordered pair over all streams and batches.

    Exact repeats count once. Both steps are hash aggregates with map-side
    combining, so a hub's many pairs never meet in one task.
    """
    rows = distinct_rows(log)
    a, b = F.col("source_user"), F.col("friend")
    return (
        rows.select(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b"), "connection_strength")
        .groupBy("user_a", "user_b")
        .agg(F.sum("connection_strength").cast("bigint").alias("total_strength"))
    )


def history_batch(history: DataFrame, stream_id: str = HISTORY_STREAM, batch_id: int = 0) -> DataFrame:
    """Historical edges as one log batch.

    Rows need both ends. A pair listed again by the same file (a second load)
    counts once: the strength is the number of distinct files holding the pair.
    """
    files = (
        history.where(F.col("user_id_1").isNotNull() & F.col("user_id_2").isNotNull())
        .select("user_id_1", "user_id_2", "source_file")
        .distinct()
    )
    counted = files.groupBy("user_id_1", "user_id_2").agg(F.count(F.lit(1)).alias("connection_strength"))
    return counted.select(
        F.col("user_id_1").alias("source_user"),
        F.col("user_id_2").alias("friend"),
        F.col("connection_strength").cast("bigint"),
        F.lit(stream_id).alias("stream_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def merge_history(log: DataFrame, history: DataFrame) -> DataFrame:
    """The log plus the history batch, as rows of the log's five columns."""
    return log.select(*LOG_COLUMNS).unionByName(history_batch(history))


def mutual_connections(log: DataFrame) -> DataFrame:
    """Unordered pairs present in both directions, with the total strength each way.

    Exact repeats count once; self-loops are not mutual connections. One hash
    aggregate keyed on the unordered pair does it, so no self-join of the log
    is needed and a hub's pairs spread over many tasks.
    """
    rows = distinct_rows(log).where(F.col("source_user") != F.col("friend"))
    a, b, s = F.col("source_user"), F.col("friend"), F.col("connection_strength")
    forward = a < b
    per_pair = rows.groupBy(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b")).agg(
        F.sum(F.when(forward, s)).cast("bigint").alias("strength_a_to_b"),
        F.sum(F.when(~forward, s)).cast("bigint").alias("strength_b_to_a"),
    )
    return per_pair.where(F.col("strength_a_to_b").isNotNull() & F.col("strength_b_to_a").isNotNull())
