"""Every user's lookup answer, stored by user and kept current by the message stream.

The table holds each connection once per end, so one user's answer is an equality on
``user_id``. Files are range-partitioned and sorted by user, and row groups are small, so file
statistics let a lookup skip nearly all of them, however large the log has grown.

- ``settled/generation=g`` holds finished answers: distinct (user, neighbour, strength) rows.
- ``live/epoch=e`` holds what a micro-batch added: per user, neighbour and 10-second arrival
  window, the messages counted. A window can arrive over several micro-batches, so readers sum
  it. A micro-batch writes rows only for users it touches, and a second attempt replaces them.
- ``folds/generation=g`` says which epochs generation g has taken in. It is written last, so
  readers see the old generation or the new one, never half of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edgeflow.operators.connections import both_directions
from edgeflow.operators.deltas import connection_deltas
from edgeflow.operators.messages import edge_endpoints, parse_edges, with_arrival_window

ANSWER = ["user_id", "connected_to", "connection_strength"]
SETTLED = "user_id bigint, connected_to bigint, connection_strength bigint, generation bigint"
LIVE = "user_id bigint, connected_to bigint, batch_id bigint, side int, n bigint, epoch bigint"
FOLDS = "last_epoch bigint, generation bigint"
#: Bytes of a Parquet row group, the smallest part that a lookup can skip within a file.
ROW_GROUP_BYTES = 4 << 20


@dataclass
class AnswerTable:
    """The folder that holds the stored answers."""

    root: str

    def _read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])

    def _write(self, rows: DataFrame, part: str, by: str, number: int) -> None:
        """Write one folder, sorted by user; an earlier attempt at it is replaced."""
        sorted_rows = rows.repartitionByRange("user_id", "connected_to").sortWithinPartitions("user_id", "connected_to")
        writer = sorted_rows.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(f"{self.root}/{part}/{by}={number}")

    def _current(self, spark: SparkSession) -> tuple[int, int]:
        """The newest finished generation and the last epoch in it; both -1 at the start."""
        newest = self._read(spark, "folds", FOLDS).agg(F.max(F.struct("generation", "last_epoch")).alias("fold")).first().fold
        return (newest.generation, newest.last_epoch) if newest else (-1, -1)

    def _settle(self, rows: DataFrame, generation: int, last_epoch: int) -> None:
        self._write(rows, "settled", "generation", generation)
        entry = rows.sparkSession.range(1).select(F.lit(last_epoch).cast("bigint").alias("last_epoch"))
        entry.write.mode("overwrite").parquet(f"{self.root}/folds/generation={generation}")

    def start_from(self, log: DataFrame) -> None:
        """Store the answers of an existing connection log, before the first message arrives."""
        self._settle(both_directions(log).distinct(), 0, -1)

    def add(self, messages: DataFrame, epoch_id: int) -> None:
        """Add one micro-batch's messages (``foreachBatch`` target)."""
        valid = edge_endpoints(parse_edges(with_arrival_window(messages), keep=["batch_id"]), "drop", keep=["batch_id"])
        counts = connection_deltas(valid)
        a, b, n = F.col("source_user"), F.col("friend"), F.col("connection_strength").alias("n")
        ends = F.array(F.struct(a.alias("user_id"), b.alias("connected_to")), F.struct(b.alias("user_id"), a.alias("connected_to")))
        # The side keeps (a, b) apart from (b, a), which are separate rows of the log. A self-loop has one end.
        sides = counts.select("batch_id", n, F.posexplode(F.when(a == b, F.slice(ends, 1, 1)).otherwise(ends)).alias("side", "end"))
        rows = sides.select("end.*", "batch_id", "side", "n")
        self._write(rows, "live", "epoch", epoch_id)

    def read(self, spark: SparkSession, user_id: int | None = None) -> DataFrame:
        """The stored answers of all users, or of one: distinct ``user_id, connected_to, connection_strength``."""
        generation, last_epoch = self._current(spark)
        settled = self._read(spark, "settled", SETTLED).where(F.col("generation") == generation)
        live = self._read(spark, "live", LIVE).where(F.col("epoch") > last_epoch)
        if user_id is not None:
            settled, live = (x.where(F.col("user_id") == F.lit(user_id).cast("bigint")) for x in (settled, live))
        added = live.groupBy("user_id", "connected_to", "batch_id", "side").agg(F.sum("n").alias("connection_strength"))
        return settled.select(*ANSWER).unionByName(added.select(*ANSWER)).distinct()

    def fold(self, spark: SparkSession) -> None:
        """Take all live rows into a new generation, so that reads stay fast on a long-running stream.

        Call it while the stream is stopped and no message of a window already
        counted is still to come, since a window is summed for good here. Old folders stay for a later clean-up.
        """
        last_epoch = self._read(spark, "live", LIVE).agg(F.max("epoch")).first()[0]
        generation, folded = self._current(spark)
        if last_epoch is not None and last_epoch > folded:
            self._settle(self.read(spark), generation + 1, last_epoch)


def run_answer_stream(messages: DataFrame, table: AnswerTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the stored answers current; ``trigger=None`` processes what is there, then stops."""
    writer = messages.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
