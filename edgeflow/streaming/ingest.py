"""The ingest stream: edge messages to a replay-safe log of pair counts.

Each message belongs to the 10-second window of its arrival time
(``batch_id = floor(epoch seconds of broker_ts / 10)``). The log holds, per
window, the number of counted messages of each ordered user pair.

A micro-batch need not line up with windows: a window can arrive over several
micro-batches, and a micro-batch can hold thousands of windows. So every
micro-batch (epoch) writes its counts once, to one folder of its own below
``stream_id=/epoch=``, with the window as a column. An epoch that Spark runs again after
a failure replaces its own folder, so a restart neither loses nor doubles
anything, whatever the stop point. Readers sum a window over the epochs it
arrived in. The folders need no catalog: any session that reaches the storage
sees the whole log.

Reprocessed windows go to a folder of their own, next to an entry that voids what
earlier epochs and replays hold for those windows. Epochs that run later still add to them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeflow.operators.deltas import connection_deltas
from edgeflow.operators.messages import edge_endpoints, parse_edges, with_arrival_window

log = logging.getLogger(__name__)

# One row per window and pair; the row without users holds the messages received.
COUNTS_SCHEMA = "batch_id bigint, source_user bigint, friend bigint, n bigint, stream_id string, epoch bigint"
REPLAYS_SCHEMA = "from_batch bigint, last_epoch bigint, stream_id string, replay bigint"


@dataclass
class LogStore:
    """The folder where ingest jobs keep their log; several streams can share it."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def replays(self) -> str:
        return f"{self.root}/replays"


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows below a folder, none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def window_counts(parsed: DataFrame, on_invalid: str) -> DataFrame:
    """Per window of parsed messages: pair counts, and one row without users for all messages received."""
    pairs = connection_deltas(edge_endpoints(parsed, on_invalid, keep=["batch_id"]))
    received = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    nobody = F.lit(None).cast("bigint")
    return pairs.select("batch_id", "source_user", "friend", F.col("connection_strength").alias("n")).unionByName(
        received.select("batch_id", nobody.alias("source_user"), nobody.alias("friend"), "n")
    )


class ConnectionIngest:
    """The per-micro-batch work of the ingest stream (``foreachBatch`` target).

    ``report`` holds the last written epoch's counts: messages ``received`` and log rows ``written``.
    """

    def __init__(self, store: LogStore, stream_id: str, on_invalid: str = "drop"):
        self.store = store
        self.stream_id = stream_id
        self.on_invalid = on_invalid
        self.report: dict[str, int] = {}

    def __call__(self, messages: DataFrame, epoch_id: int) -> None:
        parsed = parse_edges(with_arrival_window(messages), keep=["batch_id"]).persist()
        try:
            if parsed.isEmpty():
                return
            seen = Observation()
            counts = window_counts(parsed, self.on_invalid).observe(
                seen,
                F.sum(F.when(F.col("source_user").isNull(), F.col("n"))).alias("received"),
                F.count("source_user").alias("written"),
            )
            rows = counts.withColumns({"stream_id": F.lit(self.stream_id), "epoch": F.lit(epoch_id).cast("bigint")})
            _replace_partitions(rows, self.store.counts, "stream_id", "epoch")
            self.report = dict(seen.get)
            log.info("stream %s epoch %s: received %s messages, wrote %s rows", self.stream_id, epoch_id, *(self.report[k] for k in ("received", "written")))
        finally:
            parsed.unpersist()


def run_connection_stream(
    messages: DataFrame,
    store: LogStore,
    stream_id: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    on_invalid: str = "drop",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``trigger=None`` processes what is available, then stops.

    Each micro-batch logs how many messages it received and how many log rows it wrote.
    """
    writer = messages.writeStream.foreachBatch(ConnectionIngest(store, stream_id, on_invalid)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _current_counts(spark: SparkSession, store: LogStore, stream_id: str | None) -> DataFrame:
    """Counts of epochs and finished replays that no later replay has voided. Replays have negative epochs, in falling order.

    There is one entry per replay, so entries are broadcast. A join by stream would send all of a stream's rows to one task.
    """
    counts = _read(spark, store.counts, COUNTS_SCHEMA)
    replays = _read(spark, store.replays, REPLAYS_SCHEMA).withColumnRenamed("stream_id", "replayed")
    if stream_id is not None:
        counts, replays = counts.where(F.col("stream_id") == stream_id), replays.where(F.col("replayed") == stream_id)
    if replays.isEmpty():
        return counts.where("epoch >= 0")
    replays = F.broadcast(replays)
    finished = replays.select(F.col("replayed").alias("stream_id"), (-F.col("replay")).alias("epoch"))
    counts = counts.where("epoch >= 0").unionByName(counts.where("epoch < 0").join(F.broadcast(finished), ["stream_id", "epoch"], "left_semi"))
    earlier = F.when(F.col("epoch") < 0, -F.col("epoch") < F.col("replay")).otherwise(F.col("epoch") <= F.col("last_epoch"))
    return counts.join(
        replays, (F.col("stream_id") == F.col("replayed")) & (F.col("batch_id") >= F.col("from_batch")) & earlier, "left_anti"
    )


def read_log(spark: SparkSession, store: LogStore, stream_id: str | None = None) -> DataFrame:
    """The log as it stands, optionally of one stream: one row per window and ordered pair."""
    keys = ["stream_id", "batch_id", "source_user", "friend"]
    pairs = _current_counts(spark, store, stream_id).where(F.col("source_user").isNotNull())
    return pairs.groupBy(*keys).agg(F.sum("n").alias("connection_strength"))


def stream_batch_summary(spark: SparkSession, store: LogStore, stream_id: str) -> DataFrame:
    """Per window with messages: messages received and log rows written."""
    per_pair = _current_counts(spark, store, stream_id).groupBy("batch_id", "source_user", "friend").agg(F.sum("n").alias("n"))
    return per_pair.groupBy("batch_id").agg(
        F.sum(F.when(F.col("source_user").isNull(), F.col("n"))).alias("received_records"),
        F.count("source_user").alias("connections_processed"),
    )


def replay_windows(messages: DataFrame, store: LogStore, stream_id: str, from_batch: int, on_invalid: str = "drop") -> None:
    """Reprocess every window from ``from_batch`` on from a batch read of the messages consumed so far.

    The replayed windows replace what the log held for them; a window that is now empty leaves no
    rows. Other windows and other streams are untouched. The entry that voids the
    old rows is written last, so an interrupted replay changes nothing.
    """
    spark = messages.sparkSession
    last_epoch = _read(spark, store.counts, COUNTS_SCHEMA).where(F.col("stream_id") == stream_id).agg(F.max("epoch")).first()[0]
    last_replay = _read(spark, store.replays, REPLAYS_SCHEMA).where(F.col("stream_id") == stream_id).agg(F.max("replay")).first()[0]
    replay = (last_replay or 0) + 1
    recent = parse_edges(with_arrival_window(messages), keep=["batch_id"]).where(F.col("batch_id") >= F.lit(from_batch))
    rows = window_counts(recent, on_invalid).withColumns({"stream_id": F.lit(stream_id), "epoch": F.lit(-replay).cast("bigint")})
    _replace_partitions(rows, store.counts, "stream_id", "epoch")
    entry = spark.range(1).select(
        F.lit(from_batch).cast("bigint").alias("from_batch"), F.lit(-1 if last_epoch is None else last_epoch).cast("bigint").alias("last_epoch"),
        F.lit(stream_id).alias("stream_id"), F.lit(replay).cast("bigint").alias("replay"),
    )
    _replace_partitions(entry, store.replays, "stream_id", "replay")
