"""The connection log as a catalog table partitioned by ``stream_id, batch_id``.

Writes replace whole partitions: a batch written again (a replay after a
failure, or a deliberate reprocess) overwrites its own partition and leaves
every other partition alone, so the log never holds a batch twice. A new run
of the ingest stream must use a new ``stream_id``; batch ids of a fresh
checkpoint restart at 0 and would otherwise replace history.
"""

from __future__ import annotations

import contextlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from edgeflow.schemas import LOG_COLUMNS, LOG_DDL, LOG_PARTITION_COLUMNS
from edgeflow.session import checkpoint_root, shuffle_partitions

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextlib.contextmanager
def _dynamic_overwrite(spark: SparkSession):
    previous = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, previous)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def create_log_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the partitioned log table unless it exists (first write creates it)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({LOG_DDL}) USING parquet "
        f"PARTITIONED BY ({', '.join(LOG_PARTITION_COLUMNS)}){where}"
    )


ROWS_PER_FILE = 2_000_000
#: Partition entries that compaction changes in the catalog at the same time.
SWITCHES_AT_ONCE = 16


def write_log_batches(deltas: DataFrame, name: str, location: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the batches present in ``deltas``, each replacing its own partition.

    Columns are matched by name: the frame is re-selected in the table's
    column order before the positional insert. Rows are clustered by partition
    first, so a batch is written as one file; a batch of more than ``rows_per_file``
    rows is split by a hash of the pair over as many tasks and files as it needs.
    """
    spark = deltas.sparkSession
    create_log_table(spark, name, location)
    ordered = spark.table(name).columns
    keys = [F.col(c) for c in LOG_PARTITION_COLUMNS]
    sizes = deltas.groupBy(*LOG_PARTITION_COLUMNS).count().where(F.col("count") > rows_per_file)
    large = sizes.select(*LOG_PARTITION_COLUMNS, F.ceil(F.col("count") / rows_per_file).cast("int").alias("_files"))
    rows = deltas.select(*ordered)
    # At most one batch in rows_per_file rows is large, so the list of them is small enough to broadcast.
    files = F.coalesce("_files", F.lit(1))
    split = F.pmod(F.xxhash64("source_user", "friend"), files)
    # An explicit partition count keeps the write spread over all cores even
    # when the rows are few and the batches many.
    rows = rows.join(F.broadcast(large), LOG_PARTITION_COLUMNS, "left").repartition(shuffle_partitions(spark), *keys, split).select(*ordered)
    view = f"_edgeflow_batches_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        with _dynamic_overwrite(spark):
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({', '.join(LOG_PARTITION_COLUMNS)}) "
                f"SELECT {', '.join(ordered)} FROM {view}"
            )
    finally:
        spark.catalog.dropTempView(view)


def drop_log_batches(spark: SparkSession, name: str, batches: list[tuple[str, int]]) -> None:
    """Remove batches from the table's partition list (files stay in place)."""
    for start in range(0, len(batches), 500):
        specs = ", ".join(
            f"PARTITION (stream_id={_sql_literal(s)}, batch_id={_sql_literal(b)})" for s, b in batches[start : start + 500]
        )
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def log_partitions(spark: SparkSession, name: str, stream_id: str | None = None) -> DataFrame:
    """``stream_id, batch_id`` of the table's partitions as a frame, from catalog metadata only."""
    spec = f" PARTITION (stream_id={_sql_literal(stream_id)})" if stream_id is not None else ""
    parts = spark.sql(f"SHOW PARTITIONS {name}{spec}")
    return parts.select(
        # Folder names escape as %XX only, so a literal "+" must survive decoding.
        F.url_decode(F.regexp_replace(F.regexp_extract("partition", r"stream_id=([^/]*)", 1), r"\+", "%2B")).alias("stream_id"),
        F.regexp_extract("partition", r"batch_id=(-?[0-9]+)", 1).cast("bigint").alias("batch_id"),
    )


def log_batches(spark: SparkSession, name: str, stream_id: str | None = None) -> list[tuple[str, int]]:
    """``(stream_id, batch_id)`` of the table's partitions, from catalog metadata only.

    No data file is opened; the list has one entry per partition.
    """
    spec = f" PARTITION (stream_id={_sql_literal(stream_id)})" if stream_id is not None else ""
    out = []
    for r in spark.sql(f"SHOW PARTITIONS {name}{spec}").collect():
        values = dict(part.split("=", 1) for part in r.partition.split("/"))
        out.append((_path_unescape(values["stream_id"]), int(values["batch_id"])))
    return out


def repair_log(spark: SparkSession, name: str) -> int:
    """Rewrite only the partitions holding exact repeats, keeping each row once.

    Returns the number of partitions rewritten. The distinct rows are
    checkpointed to the session's checkpoint folder before the overwrite, so
    the rewrite never reads files it is replacing.
    """
    checkpoint_root(spark)
    spark.catalog.refreshTable(name)
    log = spark.table(name)
    per_batch = log.groupBy(*LOG_PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(*[c for c in LOG_COLUMNS if c not in LOG_PARTITION_COLUMNS]).alias("_distinct"),
    )
    replayed = per_batch.where(F.col("_rows") > F.col("_distinct"))
    rewritten = replayed.count()
    if not rewritten:
        return 0
    fixed = log.join(replayed.select(*LOG_PARTITION_COLUMNS), LOG_PARTITION_COLUMNS, "left_semi").distinct()
    write_log_batches(fixed.checkpoint(eager=True), name)
    return rewritten


# Characters a partition folder name writes as %XX (Hive-style path escaping).
_PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(0x20)}


def _path_value(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPED else ch for ch in value)


def _path_unescape(value: str) -> str:
    return unquote(value)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type.rstrip("/")
    raise ValueError(f"table {name} has no location")


def compact_log(spark: SparkSession, name: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrite each multi-file partition into fewer files, rows unchanged.

    Each rewritten partition goes to a new folder and the table's partition
    entry is then pointed at it, each partition in one step. A reader resolves a
    partition's folder when it plans, so it sees either the old files or the
    new ones, never a mix; as both hold the same rows, answers do not change.
    Large partitions are split into files of about ``rows_per_file`` rows by a
    hash of the row, so the rewrite is deterministic on retry. Old folders are
    left for a later clean-up. Returns the number of partitions rewritten.
    """
    spark.catalog.refreshTable(name)
    log = spark.table(name)
    files = (
        log.select(*LOG_PARTITION_COLUMNS, F.input_file_name().alias("_file"))
        .groupBy(*LOG_PARTITION_COLUMNS)
        .agg(F.count_distinct("_file").alias("_files"), F.count(F.lit(1)).alias("_rows"))
    )
    target = files.where(
        F.col("_files") > F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
    ).withColumn("_splits", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("bigint"))
    target = target.select(*LOG_PARTITION_COLUMNS, "_splits").persist()
    todo = log.join(target, LOG_PARTITION_COLUMNS)
    split = F.pmod(F.xxhash64(*LOG_COLUMNS), F.col("_splits"))
    root = f"{table_location(spark, name)}/_compacted-{uuid.uuid4().hex[:12]}"
    (
        todo.withColumn("_split", split)
        # With an explicit count, many small partitions are written by all cores and not by a few tasks.
        .repartition(shuffle_partitions(spark), *[F.col(c) for c in LOG_PARTITION_COLUMNS], F.col("_split"))
        .drop("_split", "_splits")
        .select(*LOG_COLUMNS)
        .write.partitionBy(*LOG_PARTITION_COLUMNS)
        .parquet(root)
    )
    rewritten = target.select(*LOG_PARTITION_COLUMNS).collect()
    target.unpersist()

    def switch(r: Row) -> None:
        spec = f"stream_id={_sql_literal(r.stream_id)}, batch_id={_sql_literal(r.batch_id)}"
        folder = f"{root}/stream_id={_path_value(r.stream_id)}/batch_id={r.batch_id}"
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}'")

    with ThreadPoolExecutor(SWITCHES_AT_ONCE) as pool:
        for _ in pool.map(switch, rewritten):
            pass
    spark.catalog.refreshTable(name)
    return len(rewritten)


def merge_history_into_log(history: DataFrame, name: str) -> None:
    """Write the historical edges into the log as its own batch (history, 0).

    A rerun replaces that partition only, so merging twice gives the same table.
    """
    from edgeflow.operators.log import history_batch

    write_log_batches(history_batch(history), name)
