"""Stored answers: lookups that read little, micro-batches that run again, restarts and folding."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows
from edgeflow.operators.connections import connections_for, get_connections
from edgeflow.operators.deltas import message_deltas
from edgeflow.schemas import MESSAGE
from edgeflow.streaming.answers import AnswerTable


@pytest.fixture
def topic(spark, data_root, tmp_path):
    """The sample messages in three files by arrival, so that a stream takes them in three micro-batches."""
    folder = str(tmp_path / "topic")
    messages = spark.read.parquet(f"{data_root}/sf0.001/edge_messages.parquet")
    messages.repartitionByRange(3, "broker_ts").write.parquet(folder)
    for k, name in enumerate(sorted(glob.glob(f"{folder}/*.parquet"))):
        os.utime(name, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def _afresh(spark, folder, log):
    added = message_deltas(spark.read.schema(MESSAGE).parquet(folder)).select("source_user", "friend", "connection_strength")
    return rows(connections_for(log.select("source_user", "friend", "connection_strength").unionByName(added)))


def test_one_lookup_reads_a_small_share_of_the_table(spark, tmp_path):
    log = spark.range(120_000).select(
        (F.col("id") % 30_000).alias("source_user"), (F.xxhash64("id") % 40_000).alias("friend"), F.lit(1).cast("bigint").alias("connection_strength"),
        F.lit("s").alias("stream_id"), F.lit(0).cast("bigint").alias("batch_id"),
    )
    table = AnswerTable(str(tmp_path / "table"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.start_from(log)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    user = 17_000
    assert rows(table.read(spark, user), "connected_to", "connection_strength") == rows(get_connections(log, user))
    held = touched = 0
    for name in glob.glob(f"{table.root}/settled/*/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for k in range(meta.num_row_groups):
            group = meta.row_group(k)
            stats = group.column(0).statistics
            held += group.num_rows
            touched += group.num_rows if stats.min <= user <= stats.max else 0
    assert 0 < touched <= held / 3
