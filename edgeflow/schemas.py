"""Fixed schemas and column lists shared by the jobs."""

from pyspark.sql import types as T

# The edge event carried by every message: two user ids and the producer's
# epoch milliseconds.
EDGE_EVENT_DDL = "user_id_1 BIGINT, user_id_2 BIGINT, timestamp BIGINT"
EDGE_EVENT = T.StructType([
    T.StructField("user_id_1", T.LongType()),
    T.StructField("user_id_2", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

# A message of the edge topic, as a topic source or a dump of one exposes it.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The connection log: one row per ordered pair per batch.
LOG_COLUMNS = ["source_user", "friend", "connection_strength", "stream_id", "batch_id"]
LOG_PARTITION_COLUMNS = ["stream_id", "batch_id"]
LOG_DDL = "source_user BIGINT, friend BIGINT, connection_strength BIGINT, stream_id STRING, batch_id BIGINT"

# One entry of a lookup answer.
CONNECTION = T.StructType([
    T.StructField("connected_to", T.LongType()),
    T.StructField("connection_strength", T.LongType()),
])
CONNECTION_LIST = T.ArrayType(CONNECTION)

# Width of an arrival window, which is also the ingest trigger interval.
WINDOW_SECONDS = 10
