"""Running totals of events per unordered user pair, kept by a streaming aggregate.

The totals live in Spark's checkpointed state store, so a restart continues
them. Each micro-batch emits the pairs it changed (update mode) with their new
totals; those rows are written to a folder partitioned by epoch, replacing an
earlier attempt of the same epoch. Totals only grow, so the current total of a
pair is the largest value written for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeflow.operators.messages import edge_endpoints, parse_edges
from edgeflow.session import state_on_disk


def pair_counts(messages: DataFrame) -> DataFrame:
    """Counted messages per unordered pair (``user_a <= user_b``)."""
    ends = edge_endpoints(parse_edges(messages, keep=[]), "drop", keep=[])
    a, b = F.col("user_id_1"), F.col("user_id_2")
    return ends.select(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b")).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("total_strength")
    )


def run_totals_stream(messages: DataFrame, output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start the running-totals stream writing changed totals under ``output``."""

    def write(changed: DataFrame, epoch_id: int) -> None:
        (
            changed.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(output)
        )

    writer = pair_counts(messages).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    with state_on_disk(messages.sparkSession):
        return writer.start()


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest total of every pair written so far."""
    return (
        spark.read.schema("user_a bigint, user_b bigint, total_strength bigint, epoch bigint")
        .parquet(output)
        .groupBy("user_a", "user_b")
        .agg(F.max("total_strength").cast("bigint").alias("total_strength"))
    )
