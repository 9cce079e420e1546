"""Batch sources: table folders, external tables, cached snapshots, the catalog log."""

from __future__ import annotations

import logging
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_FETCH_SIZE = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    fetchsize: int = DEFAULT_FETCH_SIZE,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table over JDBC, fetching ``fetchsize`` rows per round trip.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` ranges read in parallel. The bounds only shape the
    ranges: rows outside them fall into the first or last range, and rows whose
    column is null are read by the first range, so the split read returns the
    same rows as the single one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def _location_of(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r.col_name == "Location":
            return r.data_type
    return None


def register_external_table(spark: SparkSession, name: str, location: str, source: str = "parquet") -> DataFrame:
    """Register files as an external catalog table (schema from the files).

    An existing entry of that name pointing elsewhere is re-pointed; dropping an
    external entry removes metadata only, never the files.
    """
    current = _location_of(spark, name)
    if current is not None and current.removeprefix("file:").rstrip("/") != location.removeprefix("file:").rstrip("/"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {source} LOCATION '{location}'")
    return spark.table(name)


def read_external_table(
    spark: SparkSession,
    source: str,
    table: str,
    fetchsize: int = DEFAULT_FETCH_SIZE,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """An external table with its own schema, from a JDBC URL or a file location.

    ``source`` starting with ``jdbc:`` reads ``table`` over JDBC (see
    ``read_jdbc_table``). Otherwise ``source`` is a file location registered
    under the catalog name ``table``; files are split into parallel tasks by
    size, and a range split of a numeric column is applied as disjoint filters
    whose union, with the null rows, is the whole table.
    """
    if source.startswith("jdbc:"):
        return read_jdbc_table(spark, source, table, fetchsize, partition_column, lower_bound, upper_bound, num_partitions)
    df = register_external_table(spark, table, source)
    if partition_column is None:
        return df
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
    return _range_split(df, partition_column, lower_bound, upper_bound, num_partitions)


def _range_split(df: DataFrame, column: str, lower: int, upper: int, parts: int) -> DataFrame:
    # Same stride rule as a JDBC split: the first range is open below and also
    # takes nulls, the last is open above.
    stride = max(1, (upper - lower) // parts)
    bounds = [lower + i * stride for i in range(1, parts)]
    c = F.col(column)
    pieces = []
    for i in range(parts):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < len(bounds) else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
        if i == 0:
            cond = cond | c.isNull()
        pieces.append(df.where(cond))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def load_snapshots(tables: dict[str, DataFrame], print_schema_of: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cache each table once and describe it: ``table_name, row_count, column_count, schema``.

    The cached frames are returned for later use; the summary counts every row
    (repeats and partly null rows included) from the cached copies.
    """
    cached = {name: df.persist() for name, df in tables.items()}
    if print_schema_of is not None and print_schema_of in cached:
        print(cached[print_schema_of].schema.treeString())
    parts = []
    for name, df in cached.items():
        schema_text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(schema_text).alias("schema"),
            )
        )
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return cached, summary


def snapshot_name(source: str, table: str) -> str:
    """The session-wide name of the cached copy of an external table."""
    return f"snapshot_{table}_{zlib.crc32(source.encode()):08x}"


def read_snapshot(spark: SparkSession, source: str, table: str, refresh: bool = False) -> DataFrame:
    """The cached copy of an external table, read from ``source`` on first use.

    ``source`` is a JDBC URL or a file location. Later calls in the session return the same copy
    without reading the store again. ``refresh`` drops it and reads the store anew.
    """
    name = snapshot_name(source, table)
    if refresh and spark.catalog.tableExists(name):
        spark.table(name).unpersist()
        spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        whole = read_jdbc_table(spark, source, table) if source.startswith("jdbc:") else spark.read.parquet(source)
        whole.persist().createOrReplaceTempView(name)
    return spark.table(name)


def list_tables(spark: SparkSession) -> list[str]:
    """Names of the catalog's tables, as a service lists them at start-up."""
    names = [t.name for t in spark.catalog.listTables()]
    log.info("catalog tables: %s", names)
    return names


def read_connections(spark: SparkSession, table: str) -> DataFrame:
    """The connection log by catalog name, refreshed first.

    Refreshing drops the cached file listing, so batches appended by another
    application since the last read are visible.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)
